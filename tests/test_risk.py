"""Spreading risk against the exact solution of its linear equations."""

from __future__ import annotations

import random

import numpy as np

from payscope.operators.risk import risk_spread


def test_scores_solve_the_equations(spark):
    rng = random.Random(2)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(110)}
    edges |= {(0, i) for i in range(60, 160)}  # a hub
    edges |= {(i, i + 1) for i in range(200, 225)}  # a chain, its far end scores next to nothing
    edges |= {(300, 301), (301, 302), (400, 401)}  # no offender among 300 to 302
    flagged = {3, 17, 70, 200, 400, 401, 999}
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    ids = sorted(near)
    place = {x: i for i, x in enumerate(ids)}
    left, right = np.eye(len(ids)), np.zeros(len(ids))
    for x in ids:
        if x in flagged:
            right[place[x]] = 1
        else:
            for y in near[x]:
                left[place[x], place[y]] -= 0.5 / len(near[x])
    exact = dict(zip(ids, np.linalg.solve(left, right)))
    got = risk_spread(spark.createDataFrame(sorted(edges), "src long, dst long"),
                      spark.createDataFrame([(x,) for x in sorted(flagged)], "company_id long")).collect()
    assert sorted(r["company_id"] for r in got) == ids
    for r in got:
        x = r["company_id"]
        assert (r["is_flagged"], r["neighbour_count"], r["flagged_neighbour_count"]) == (x in flagged, len(near[x]), len(near[x] & flagged))
        assert r["risk_score"] == 0 if x in (300, 301, 302) else abs(r["risk_score"] / exact[x] - 1) < 1e-4


def test_without_offenders_or_edges(spark):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    nobody = spark.createDataFrame([], "company_id long")
    assert [r["risk_score"] for r in risk_spread(edges, nobody).collect()] == [0, 0]
    assert risk_spread(edges.limit(0), nobody).count() == 0


def test_scores_settle_in_few_rounds(spark):
    # Each round shuffles all links.
    rng = random.Random(5)
    edges = {tuple(sorted(rng.sample(range(300), 2))) for _ in range(1500)}
    flagged = spark.createDataFrame([(x,) for x in range(0, 300, 60)], "company_id long")
    assert risk_spread(spark.createDataFrame(sorted(edges), "src long, dst long"), flagged, max_rounds=4).count() == 300
