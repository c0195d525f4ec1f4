"""Circular payments and communities on made-up graphs."""

from __future__ import annotations

import random

from payscope.operators.ordered import merge_join


def modularity(edges, group):
    total, inside, weight = sum(w for *_, w in edges), {}, {}
    for a, b, w in edges:
        for x in (a, b):
            weight[group[x]] = weight.get(group[x], 0) + w
        if group[a] == group[b]:
            inside[group[a]] = inside.get(group[a], 0) + w
    return sum(inside.get(c, 0) / total - (k / (2 * total)) ** 2 for c, k in weight.items())


def test_merge_join_shuffles_small_tables_too(spark):
    ids = spark.range(100)
    joined = merge_join(ids, ids.withColumn("n", ids["id"] + 1), ["id"])
    assert joined.count() == 100 and "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
