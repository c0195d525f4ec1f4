"""Document quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.columns import append_columns, map_batches
from payscope.llm.labelled import labelled_sample

SLOTS, DIMS, SIGNS = 1 << 14, 32, 4
WINDOW = 2
BLOCKS = 256
MOST_LABELLED = 8000
HIDDEN = 32
TOKENS_AT_ONCE = 1 << 17

TOKENS = re.compile(r"\w+|[^\w\s]+")
_SLOT_OF: dict[str, int] = {}


def slots_of(text: str | None) -> np.ndarray:
    """The text's words and runs of other signs, each as the number of its slot.

    All words have a place in ``SLOTS`` slots, whatever the corpus. With far more words than slots nearly all share
    theirs, and only the most frequent ones make up most of it.
    """
    tokens = TOKENS.findall(text or "")
    if len(_SLOT_OF) > 1_000_000:
        _SLOT_OF.clear()
    for t in set(tokens).difference(_SLOT_OF):
        _SLOT_OF[t] = zlib.crc32(t.encode()) % SLOTS
    return np.fromiter(map(_SLOT_OF.__getitem__, tokens), np.int64, len(tokens))


def index_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """For every slot ``SIGNS`` random places among ``DIMS``, and +1 or -1 for each."""
    draw = np.random.default_rng(seed)
    places = np.argsort(draw.random((SLOTS, DIMS)), axis=1)[:, :SIGNS]
    return places, draw.choice([-1.0, 1.0], (SLOTS, SIGNS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all slots over all texts: the sum of the index vectors of near words.

    Each task adds up its own texts; the tables, of fixed size, are summed
    block by block. What reaches the driver is one such table.
    """
    places, signs = index_vectors()
    block = SLOTS * DIMS // BLOCKS

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * DIMS)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                # Texts are set apart by a gap as wide as the window.
                texts = batch.column(0).slice(start, 200).to_pylist()
                gap = np.full(WINDOW, -1)
                s = np.concatenate([x for t in texts for x in (slots_of(t), gap)])
                for i in range(0, len(s), TOKENS_AT_ONCE):
                    part = s[i:i + TOKENS_AT_ONCE + WINDOW]
                    for d in range(1, WINDOW + 1):
                        a, b = part[:-d][:TOKENS_AT_ONCE], part[d:][:TOKENS_AT_ONCE]
                        both = (a >= 0) & (b >= 0)
                        a, b = a[both], b[both]
                        for j in range(SIGNS):
                            total += np.bincount(a * DIMS + places[b, j], signs[b, j], SLOTS * DIMS)
                            total += np.bincount(b * DIMS + places[a, j], signs[a, j], SLOTS * DIMS)
        yield blocks_of(total, range(BLOCKS))

    def blocks_of(total: np.ndarray, which: Iterable[int]) -> pa.RecordBatch:
        which = list(which)
        return pa.RecordBatch.from_arrays([pa.array(which, pa.int32()), pa.array(
            [total[k * block:(k + 1) * block].astype("<f4").tobytes() for k in which], pa.binary())], names=["block", "sums"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(raw.as_py(), "<f4").astype(float)
                sums[k] = sums[k] + part if k in sums else part
        for k, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([total.astype("<f4").tobytes()], pa.binary())],
                                             names=["block", "sums"])

    parts = docs.select("text").transform(map_batches, gather, "block int, sums binary")
    summed = parts.repartition("block").transform(map_batches, add, "block int, sums binary").collect()
    out = np.zeros(SLOTS * DIMS, np.float32)
    for r in summed:
        out[r["block"] * block:(r["block"] + 1) * block] = np.frombuffer(r["sums"], "<f4")
    vectors = out.reshape(SLOTS, DIMS)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors / np.maximum(length, 1e-9)
    return (vectors - vectors[length[:, 0] > 0].mean(axis=0) if (length > 0).any() else vectors).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the text's word vectors, and the log of its length; zeros for a text without words."""
    slots = slots_of(text)
    if not len(slots):
        return np.zeros(2 * DIMS + 1, np.float32)
    total, squares = np.zeros(DIMS), np.zeros(DIMS)
    for i in range(0, len(slots), TOKENS_AT_ONCE):
        part = vectors[slots[i:i + TOKENS_AT_ONCE]]
        total += part.sum(axis=0, dtype=float)
        squares += np.einsum("ij,ij->j", part, part, dtype=float)
    mean = total / len(slots)
    spread = np.sqrt(np.maximum(squares / len(slots) - mean ** 2, 0))
    return np.concatenate([mean, spread, [np.log1p(len(slots))]]).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors and a two-layer network; ``temperature`` calibrates its probabilities."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None, most: int = MOST_LABELLED) -> QualityModel:
    """Learn from documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    Word vectors come from all texts of ``corpus`` (default: ``docs``); the
    network from at most about ``most`` documents of each class, of which a
    fifth sets the temperature. Without labels of both classes the score is
    the known class's share, or one half without any labels.
    """
    vectors = word_vectors(corpus if corpus is not None else docs)
    sample, sizes = labelled_sample(docs, labels, "quality", most)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(t, vectors).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)],
                                             names=["doc_id", "features", "label"])

    rows = sorted(sample.select("doc_id", "text", "label").transform(map_batches, features, "doc_id long, features binary, label int").collect(), key=lambda r: r["doc_id"])
    width = 2 * DIMS + 1
    x = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(-1, width).astype(float)
    y = np.array([r["label"] for r in rows], float)
    share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    if not 0 < y.sum() < len(y):
        flat = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat)
    weight = np.where(y == 1, sizes[1] / y.sum(), sizes[0] / (len(y) - y.sum()))
    weight /= weight.mean()
    hold = np.array([zlib.crc32(str(r["doc_id"]).encode()[::-1]) % 5 == 0 for r in rows])
    hold = hold if 0 < y[hold].sum() < hold.sum() else np.ones(len(y), bool)
    fit = ~hold if not hold.all() else hold
    model = QualityModel(vectors, x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3, _train(
        (x[fit] - x[fit].mean(axis=0)) / (x[fit].std(axis=0) + 1e-3), y[fit], weight[fit]))
    z = model.logits(x[hold])
    choices = np.geomspace(0.3, 10, 60)
    model.temperature = float(min(choices, key=lambda t: np.sum(weight[hold] * (np.logaddexp(0, z / t) - y[hold] * z / t))))
    return model


def _train(x: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int = 60, rate: float = 3e-3) -> tuple[np.ndarray, ...]:
    """Weights of the network after gradient descent with adaptive moments on the weighted log loss."""
    draw = np.random.default_rng(1)
    w = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    m, v, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(epochs):
        order = draw.permutation(len(x))
        for rows in np.array_split(order, max(1, len(x) // 128)):
            hidden = np.maximum(x[rows] @ w[0] + w[1], 0)
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * w[0], back.sum(axis=0), hidden.T @ error + 1e-4 * w[2], error.sum()]
            step += 1
            for i, g in enumerate(slopes):
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.999 * v[i] + 0.001 * g * g
                w[i] = w[i] - rate * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(w)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score",
                  carry: list[str] | None = None) -> DataFrame:
    """Add to every document the chance that it is of good quality.

    Null and empty texts have all-zero features and get the network's score
    for them. Repeated rows each get their result; a column named ``score`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB whatever the corpus

    def make():
        own = shared.value
        return lambda texts: [own.probability(np.stack([pooled(t, own.vectors) for t in texts])).tolist()]

    return append_columns(docs, [(score, T.DoubleType())], make, [text], carry)
