"""Toxic passages as maximal-scoring segments of word log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.columns import append_columns, map_batches
from payscope.llm.labelled import labelled_sample

MOST_LABELLED = 4000
PRIOR_SHARE = 0.05
LEAST_Z = 2.0
# What a word without evidence takes from a passage's score: passages join over up to a few dozen such words.
DRIFT = 0.1
MOST_EVIDENCE = 10.0

WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return WORDS.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Log-odds of telling words, the extreme-value law of clean texts, and the final scale."""

    scores: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0  # of the chance that a clean text reaches a score
    rate: float = 1.0  # expected chance passages per word at score 0
    slopes: tuple[float, float] = (0.0, 0.0)  # of the evidence and of the best passage's score
    offset: float = -2.0

    def passages(self, words: Sequence[str]) -> list[tuple[int, int, float]]:
        """All maximal-scoring passages (first word, end, score), in one pass."""
        return maximal_segments([(i, s) for i, s in enumerate(map(self.scores.get, words)) if s is not None], DRIFT)

    def evidence(self, words: Sequence[str], found: list[tuple[int, int, float]]) -> float:
        """Minus the log of the chance that a clean text as long holds a passage scoring as high; 0 without one."""
        if not found:
            return 0.0
        expected = self.rate * len(words) * exp(-self.decay * max(s for *_, s in found))
        return -log(-np.expm1(-expected)) if expected > 1e-12 else -log(expected + 1e-300)

    def probability(self, evidence: float, best: float) -> float:
        """Chance that the text is toxic; the two figures are capped where more of them proves nothing new."""
        level = self.slopes[0] * min(evidence, MOST_EVIDENCE) + self.slopes[1] * min(best, MOST_EVIDENCE) + self.offset
        return 1 / (1 + exp(-max(-30.0, min(30.0, level))))


def maximal_segments(hits: Sequence[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment of a sequence in which all but ``hits`` score ``-drift``.

    Keeps candidate segments with the running total before and after each. A
    new positive hit is merged with the nearest earlier candidate that started
    lower, as long as that one also ended lower (Ruzzo and Tompa, 1999). Each
    candidate knows its nearest earlier one that started lower (-1: none), so
    the search passes over each candidate once and the time is linear.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    gained = 0.0
    for at, score in hits:
        left = gained - drift * at
        gained += score + drift
        if score <= 0:
            continue
        start, right = at, left + score
        j = len(kept) - 1
        while True:
            while j >= 0 and kept[j][2] >= left:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= right:
                break
            start, _, left, _, lower = kept[j]
            del kept[j:]
            j = lower
        kept.append((start, at + 1, left, right, j))
    return [(a, b, right - left) for a, b, left, right, _ in kept]


def _words_by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words, with the text's smallest three-word hash, which near copies mostly share."""
    from xxhash import xxh64_intdigest

    for batch in batches:
        seen = set()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = words_of(text)
            least = min((xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))), default=0) >> 1
            seen.update((w, least, label) for w in set(words))
        columns = list(zip(*seen)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.int32())], names=["word", "least", "label"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most about ``most`` documents of each class are read. A word's count
    is the number of texts that hold it, near copies taken as one, so a text
    copied a thousand times proves no more than one. Its log-odds carry a
    Dirichlet prior in proportion to the word's overall count; only words
    whose log-odds are ``LEAST_Z`` standard errors from zero score, and they
    score one standard error less. Without labels of both classes no word
    scores and every text gets a low score.
    """
    sample, sizes = labelled_sample(docs, labels, "toxic", most)
    counts = (sample.select("text", "label").transform(map_batches, _words_by_text, "word string, least long, label int").distinct()
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")))
    totals = counts.agg(F.sum("toxic").alias("t"), F.sum("n").alias("n")).first()
    if not totals["n"] or not 0 < totals["t"] < totals["n"]:
        return ToxicityModel()
    n1, n0 = float(totals["t"]), float(totals["n"] - totals["t"])
    prior = PRIOR_SHARE * (n1 + n0)
    # A word needs several texts to stand out, which bounds the rows by the sample's size.
    a = F.col("n") * PRIOR_SHARE
    y1, y0 = F.col("toxic") + a, F.col("n") - F.col("toxic") + a
    odds = F.log(y1 / (F.lit(n1 + prior) - y1)) - F.log(y0 / (F.lit(n0 + prior) - y0))
    telling = (counts.select("word", odds.alias("odds"), F.sqrt(1 / y1 + 1 / y0).alias("error"), (y0 / (n0 + prior)).alias("clean"))
               .where(F.abs("odds") > LEAST_Z * F.col("error"))
               .select("word", (F.col("odds") - F.signum("odds") * F.col("error")).alias("odds"), "clean").collect())
    model = ToxicityModel({r["word"]: r["odds"] for r in telling})
    model.decay = _decay([(r["odds"], r["clean"]) for r in telling])

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(w), max((s for *_, s in model.passages(w)), default=0.0)) for w in map(words_of, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.float64()),
                                              batch.column(1)], names=["n", "best", "label"])

    rows = sample.select("text", "label").transform(map_batches, best, "n long, best double, label int").toPandas()
    n, top, label = (rows[c].to_numpy() for c in ("n", "best", "label"))
    clean = label == 0
    # Most likely rate of a Gumbel law with the given decay.
    model.rate = float(clean.sum() / max(1.0, np.sum(n[clean] * np.exp(-model.decay * top[clean]))))
    seen = np.array([model.evidence(range(int(k)), [(0, 1, s)] if s > 0 else []) for k, s in zip(n, top)])
    weight = np.where(clean, sizes.get(0, 0) / max(1, clean.sum()), sizes.get(1, 0) / max(1, (~clean).sum()))
    *slopes, model.offset = _logistic(np.minimum(np.stack([seen, top], 1), MOST_EVIDENCE), label, weight / weight.mean())
    model.slopes = tuple(slopes)
    return model


def _decay(odds: list[tuple[float, float]]) -> float:
    """The positive x at which clean words' mean of exp(x * score) is 1; scores then rarely exceed s more than exp(-x s) says."""
    rest = 1 - sum(p for _, p in odds)

    def mean(x: float) -> float:
        return rest * exp(-x * DRIFT) + sum(p * exp(min(700.0, x * s)) for s, p in odds)

    low, high = 1e-3, 5.0
    if mean(low) >= 1 or mean(high) <= 1:
        return 1.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if mean(mid) < 1 else (low, mid)
    return low


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[float]:
    """Slopes and offset of a slightly damped logistic regression, by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    damping = 0.1 * np.eye(design.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + damping
        step = np.linalg.solve(curve, design.T @ (weight * (y - p)) - damping @ beta)
        beta += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return beta.tolist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score",
                   passages: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """Add to every document the chance that it is toxic, and if asked its significant passages.

    ``passages`` names a column for their character ranges: passages that a
    clean text as long would hold with a chance below one in a hundred. Null
    and empty texts hold no passage and get the score of texts without any.
    Repeated rows each get their result; columns with the new names are
    replaced.
    """
    def make():
        def compute(texts: list[str | None]):
            scores, spans = [], []
            for t in texts:
                words = words_of(t)
                found = model.passages(words)
                scores.append(model.probability(model.evidence(words, found), max((s for *_, s in found), default=0.0)))
                if passages:
                    found = [f for f in found if model.evidence(words, [f]) > log(100)]
                    places = [m.span() for m in WORDS.finditer(t.lower())] if found else []
                    spans.append([(places[a][0], places[b - 1][1]) for a, b, _ in found])
            return (scores, spans) if passages else (scores,)

        return compute

    new: list[tuple[str, T.DataType]] = [(score, T.DoubleType())]
    if passages:
        new.append((passages, T.ArrayType(T.ArrayType(T.IntegerType()))))
    return append_columns(docs, new, make, [text], carry)
