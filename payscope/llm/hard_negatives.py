"""Mine hard negatives for contrastive training: rows of another label that score just below an anchor's best matches.

Rows are dealt over shards of bounded size. Each shard is an inverted
multi-index: the two halves of a vector have a codebook each, and a cell holds
the rows with one code of either. No row of a cell scores higher than the sum
of two bounds, each the anchor's score with a code plus its length times the
code's radius. Cells are visited from the highest bound down, and the search
stops when no later cell can hold a wanted row, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.columns import quoted
from payscope.llm.storage import new_folder, stored
from payscope.session import share_package

SHARD_ROWS = 50_000
ANCHOR_ROWS = 20_000
CELL_ROWS = 128
CELLS_AT_ONCE = 64


def _codebook(half: np.ndarray, codes: int, rounds: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres found by k-means from evenly spaced rows, each row's code, and the codes' radii."""
    centres = half[np.linspace(0, len(half) - 1, codes).astype(int)]
    for turn in range(rounds + 1):
        code = np.argmin((centres * centres).sum(1) - 2 * half @ centres.T, axis=1)
        if turn < rounds:
            sums = np.zeros_like(centres)
            np.add.at(sums, code, half)
            count = np.bincount(code, minlength=codes)[:, None]
            centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    radius = np.zeros(codes)
    np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
    return centres, code, radius


class MultiIndex:
    """The rows of one shard by cell."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        codes = max(1, int((len(vectors) / CELL_ROWS) ** 0.5))
        self.middle = vectors.shape[1] // 2
        (self.c1, code1, self.r1), (self.c2, code2, self.r2) = (
            _codebook(h, codes) for h in (vectors[:, :self.middle], vectors[:, self.middle:]))
        cell = code1 * codes + code2
        order = np.lexsort((ids, cell))
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(codes * codes + 1)).tolist()
        self.codes = codes

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Every cell with the highest score that a row in it can have, highest first."""
        a, b = anchor[:self.middle], anchor[self.middle:]
        u1 = self.c1 @ a + np.linalg.norm(a) * self.r1
        u2 = self.c2 @ b + np.linalg.norm(b) * self.r2
        o1, o2 = np.argsort(-u1).tolist(), np.argsort(-u2).tolist()
        s1, s2 = u1[o1].tolist(), u2[o2].tolist()
        slack = 1 + 1e-9 * (abs(s1[0]) + abs(s2[0]))  # for rounding in the bounds
        heap = [(-s1[0] - s2[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield slack - bound, o1[i] * self.codes + o2[j]
            if j + 1 < self.codes:
                heapq.heappush(heap, (-s1[i] - s2[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.codes:
                heapq.heappush(heap, (-s1[i + 1] - s2[0], i + 1, 0))

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[float, float]],
             count: int) -> list[list[tuple[float, int]]]:
        """Per window of scores (both ends included) the first ``count`` allowed rows (score, id), ties by id."""
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        scores, spans, lowest = np.empty(len(self.ids)), [], min(lo for lo, _ in windows)

        def settle() -> None:
            rows = np.concatenate([np.arange(a, b) for a, b in spans])
            rows = rows[allowed[rows] & (scores[rows] >= lowest)]
            for k, (lo, hi) in enumerate(windows):
                low = max(lo, found[k][-1][0]) if len(found[k]) == count else lo
                some = rows[(scores[rows] >= low) & (scores[rows] <= hi)]
                if len(some):
                    some = some[np.lexsort((self.ids[some], -scores[some]))[:count]]
                    merged = found[k] + list(zip(scores[some].tolist(), self.ids[some].tolist()))
                    found[k] = sorted(merged, key=lambda r: (-r[0], r[1]))[:count]
            spans.clear()

        for bound, cell in self.cells(anchor):
            a, b = self.starts[cell], self.starts[cell + 1]
            if a == b:
                continue
            if len(spans) == CELLS_AT_ONCE:
                settle()
                if all(bound < lo or (len(f) == count and bound < f[-1][0]) for (lo, _), f in zip(windows, found)):
                    return found
            np.dot(self.vectors[a:b], anchor, out=scores[a:b])
            spans.append((a, b))
        if spans:
            settle()
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _search(rows: DataFrame, anchors: DataFrame, shards: int, blocks: int, find, schema: str) -> DataFrame:
    """Run ``find`` for every anchor on every shard's index; blocks of anchors meet shards of rows."""
    share_package(rows.sparkSession)

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if shard.num_rows and block.num_rows:
            index = MultiIndex(_matrix(shard), shard["id"].to_numpy(), shard["label"].to_numpy())
            vectors, others = _matrix(block), block.drop_columns(["vector", "shard", "block"]).to_pylist()
            for vector, anchor in zip(vectors, others):
                out += find(index, vector, anchor)
        columns = list(zip(*out)) or [[]] * len(names)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    names = [part.split()[0] for part in schema.split(", ")]
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Anchors come from the same table; new names for their columns keep the two sides apart.
    asked = anchors.select(*[F.col(c).alias(c) for c in anchors.columns]).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    return dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, low_pct: int = 50, high_pct: int = 95, scale: int = 256) -> DataFrame:
    """The best ``negatives`` hard negatives for each anchor and each of its best ``positives``.

    Scores are inner products of the components times ``scale``, rounded down,
    and therefore exact whole numbers below 2**53. An anchor's positives are
    the other rows of its label with the highest scores; a negative has
    another label and between ``low_pct`` and ``high_pct`` percent of the
    positive's score. Ties go to the smaller key. Anchors or positives with
    fewer partners return what there is. Rows with a null key, label or vector
    or with a component that is null or not finite take no part; rows with
    equal keys count as one, the smallest; shorter vectors are filled up with
    zeros. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    folder = new_folder(vectors.sparkSession, "hard-negatives")
    real = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(label)).cast("long").alias("label"),
                          F.col(quoted(vector)).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & real)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), f"{folder}/rows")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("length"),
                    F.min(F.size("vector")).alias("shortest")).first()
    length = max(size["length"] or 0, 2)
    if size["shortest"] != length:
        rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), length)), 1, length))
    shards = max(-(-size["n"] // SHARD_ROWS), min(16, -(-size["n"] // 2048)), 1)
    blocks = max(-(-size["anchors"] // ANCHOR_ROWS), 1)
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def find_positives(index: MultiIndex, vector: np.ndarray, anchor: dict) -> list[tuple]:
        allowed = (index.labels == anchor["label"]) & (index.ids != anchor["id"])
        return [(anchor["id"], i, int(s)) for s, i in index.best(vector, allowed, [(-np.inf, np.inf)], positives)[0]]

    found = _search(rows, anchors, shards, blocks, find_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    chosen = stored(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), f"{folder}/positives")

    def find_negatives(index: MultiIndex, vector: np.ndarray, anchor: dict) -> list[tuple]:
        # Whole-number ends of each window; a negative positive score leaves it empty.
        scores = [p["positive_score"] for p in anchor["positives"]]
        windows = [(-(-low_pct * s // 100), high_pct * s // 100) for s in scores]
        nearest = index.best(vector, index.labels != anchor["label"], windows, negatives)
        return [(anchor["id"], p["positive_id"], i, p["positive_score"], int(s))
                for p, rows in zip(anchor["positives"], nearest) for s, i in rows]

    grouped = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _search(rows, anchors.join(grouped, "id"), shards, blocks, find_negatives,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
