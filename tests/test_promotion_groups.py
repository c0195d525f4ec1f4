"""Promotion rings and dense blocks against brute force on made-up promotion use."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from payscope.operators import promotion_groups
from payscope.operators.promotion_groups import densest_block, promotion_rings


def rings_by_brute_force(use, least):
    sets = {}
    for buyer, promotion in use:
        sets.setdefault(buyer, set()).add(promotion)
    pairs = {(a, b): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in combinations(sorted(sets), 2)}
    pairs = {k: v for k, v in pairs.items() if v[0] >= 2 and v[1] >= least}
    ring = {x: x for pair in pairs for x in pair}
    for _ in ring:
        for a, b in pairs:
            ring[a] = ring[b] = min(ring[a], ring[b])
    return {(ring[a], a, b, *v) for (a, b), v in pairs.items()}


@pytest.mark.parametrize("least", [0.5, 0.7])
def test_rings_equal_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(promotion_groups, "PAIRED_ROWS", 7)  # large groups are dealt over several parts
    rng = random.Random(5)
    use = {(b, f"P{min(int(rng.expovariate(0.25)), 30)}") for b in range(90) for _ in range(rng.randrange(1, 9))}
    use |= {(b, p) for b in range(100, 140) for p in ("P0", "P1", "hot")}  # one set that many buyers share
    use |= {(b, p) for b in range(200, 204) for p in ("Q0", "Q1", f"own{b}", f"more{b}")}  # alike but for promotions of their own
    use |= {(300, f"P{i}") for i in range(31)}
    table = spark.createDataFrame(sorted(use), "buyer_id long, dpt_promotion_id string")
    got = [tuple(r) for r in promotion_rings(table, least).collect()]
    assert len(got) == len(set(got)) and set(got) == rings_by_brute_force(use, least)


def test_no_promotions_no_rings(spark):
    empty = spark.createDataFrame([], "buyer_id long, dpt_promotion_id string")
    assert promotion_rings(empty).count() == 0
    assert densest_block(empty.toDF("src", "dst")).count() == 0


def block_density(spark, links, precision=0.9):
    """Density of the block found, after checking its rows against the links."""
    rows = densest_block(spark.createDataFrame(sorted(links), "src string, dst string"), precision).collect()
    inside = {r["id"] for r in rows}
    kept = [link for link in links if set(link) <= inside]
    assert len(inside) == len(rows) and {r["density"] for r in rows} == {len(kept) / len(rows)}
    assert all(r["degree"] == sum(r["id"] in link for link in kept) for r in rows)
    return len(kept) / len(rows), inside


@pytest.mark.parametrize("seed", [1, 2])
def test_block_is_nearly_the_densest(spark, seed):
    rng = random.Random(seed)
    links = {(f"b{rng.randrange(9)}", f"p{rng.randrange(5)}") for _ in range(22)}
    names = sorted({x for link in links for x in link})
    densest = max(sum(a in block and b in block for a, b in links) / n for n in range(1, len(names) + 1) for block in map(set, combinations(names, n)))
    assert block_density(spark, links, 0.97)[0] >= 0.97 * densest


def test_planted_block_beside_a_hub(spark):
    rng = random.Random(7)
    links = {(f"b{i}", "popular") for i in range(3000)} | {(f"b{rng.randrange(3000)}", f"p{rng.randrange(200)}") for _ in range(2500)}
    planted = {(f"b{i}", f"p{j}") for i in range(40) for j in range(12)}
    density, inside = block_density(spark, links | planted)
    assert density >= 0.9 * len(planted) / 52 and {x for link in planted for x in link} <= inside
