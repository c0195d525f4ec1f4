"""Hard negatives against brute force over all rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from payscope.llm.hard_negatives import MultiIndex, mine_hard_negatives


def brute_force(rows: dict[int, tuple[list[int], int]], anchors: list[int]) -> set[tuple]:
    out = set()
    for a in anchors:
        vector, label = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in rows.items() if i != a)
        for score, positive, _ in [r for r in scored if r[2] == label][:5]:
            near = [(-s, i) for s, i, other in scored if other != label and -50 * score <= -100 * s <= -95 * score][:3]
            out |= {(a, positive, k + 1, i, -score, s) for k, (s, i) in enumerate(near)}
    return out


def test_equal_to_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    data = centres[rng.integers(12, size=2500)] + 0.3 * rng.normal(size=(2500, 6))
    data[100:160] = data[100]  # many equal vectors
    labels = rng.integers(4, size=2500)
    rows = [(i, [float(x) for x in v], int(y), "x") for i, (v, y) in enumerate(zip(data, labels))]
    known = {i: ([math.floor(256 * x) for x in v], y) for i, v, y, _ in rows}
    rows += [(3000, None, 1, "x"), (3050, [1.0, None] * 3, 1, "x"), (3100, [math.nan] * 6, 1, "x"), (3150, [math.inf] * 6, 1, "x"),
             (3200, [0.5] * 6, None, "x"), (None, [9.0] * 6, 1, "x"), rows[50], rows[51], (3250, [0.5, 1.5], 2, "x"), (3300, [], 2, "x")]
    known |= {3250: ([128, 384, 0, 0, 0, 0], 2), 3300: ([0] * 6, 2)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, vector string")
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    want = brute_force(known, [i for i in known if i % 50 == 0])
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_search_stops_early_on_clustered_rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8)) * 1000
    vectors = np.floor(centres[rng.integers(40, size=20_000)] + rng.normal(size=(20_000, 8)))
    index = MultiIndex(vectors, np.arange(20_000), np.zeros(20_000, int))
    scores = vectors @ vectors[5]
    visited = [bound for bound, _ in index.cells(vectors[5])]
    assert visited == sorted(visited, reverse=True) and len(visited) == index.codes ** 2
    want = np.lexsort((np.arange(20_000), -scores))[:5].tolist()
    assert [i for _, i in index.best(vectors[5], np.ones(20_000, bool), [(-np.inf, np.inf)], 5)[0]] == want
    assert sum(bound >= scores[want[-1]] for bound in visited) < len(visited) / 4
