"""Graph jobs against brute force: union-find components and dense eigenvectors."""

from __future__ import annotations

import numpy as np

from payscope.operators import graph as G
from payscope.plans import graphs


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_match_union_find(spark, sf001):
    for edges in (graphs.transaction_graph_edges(spark, sf001), graphs.fraud_graph_edges(spark, sf001)):
        pairs = [(r.src, r.dst) for r in edges.collect()]
        want = _union_find(pairs)
        got = {r.id: r.component for r in G.connected_components(edges).collect()}
        assert got == want


def test_long_path_converges(spark):
    # A path 0-1-...-199 in shuffled id order needs several star rounds.
    order = np.random.default_rng(3).permutation(200)
    pairs = [(int(min(a, b)), int(max(a, b))) for a, b in zip(order[:-1], order[1:])]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.id: r.component for r in G.connected_components(edges).collect()}
    assert set(got.values()) == {0} and len(got) == 200


def test_eigenvector_matches_dense(spark, sf001):
    edges = graphs._largest_subgraph(graphs.fraud_graph_edges(spark, sf001))
    pairs = [(r.src, r.dst) for r in edges.collect()]
    ids = sorted({v for p in pairs for v in p})
    index = {v: i for i, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    for s, d in pairs:
        a[index[s], index[d]] = a[index[d], index[s]] = 1.0
    w, v = np.linalg.eigh(a)
    exact = np.abs(v[:, -1])
    got = {r.id: r.eigenvector_centrality for r in G.eigenvector_centrality(edges).collect()}
    for vid, score in got.items():
        assert abs(score - exact[index[vid]]) <= 1e-6 + 1e-4 * exact[index[vid]]
