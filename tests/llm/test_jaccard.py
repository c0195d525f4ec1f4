"""Similar documents against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from payscope.llm import jaccard
from payscope.llm.jaccard import SignatureTree, bitmap, part_keys, similar_documents, similar_sets


def plain(text: str | None) -> set[str]:
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def roots(sets: dict, similar) -> dict:
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and similar(sets[a], sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 90 * len(a | b)


def changed(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + rng.randrange(2)] = [f"n{rng.randrange(10**6)}"] * rng.randrange(2)
    return out


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(1)
    for size in [1, 2, 9, 10, 11, 38, 57, 58, 100, 400, 1000] * 5:
        whole = rng.integers(2**63, size=size, dtype=np.uint64)
        less = np.unique(whole[:max(1, -(-size * 90 // 100))])  # the smallest set that is similar
        assert set(part_keys(np.unique(whole), 90)) & set(part_keys(less, 90))


def test_trees_connect_all_similar_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(2**63, size=200, dtype=np.uint64)
    sets = []
    for i in range(300):
        s = base if i % 3 else rng.integers(2**63, size=50, dtype=np.uint64)
        drop = rng.random(len(s)) < rng.choice([0.01, 0.05, 0.2])
        sets.append(np.unique(np.concatenate([s[~drop], rng.integers(2**63, size=rng.integers(6), dtype=np.uint64)])))
    want = roots(dict(enumerate(map(lambda s: set(s.tolist()), sets))), similar)
    whole, left, right = (SignatureTree([bitmap(s) for s in part], list(map(len, part)), 2) for part in (sets, sets[:90], sets[90:]))

    def common(left: int, right: int):
        return lambda a, b: len(np.intersect1d(sets[a + left], sets[b + right]))

    together = similar_sets(whole, whole, 90, common(0, 0))
    apart = similar_sets(left, left, 90, common(0, 0)) + [(a, b + 90) for a, b in similar_sets(left, right, 90, common(0, 90))]
    apart += [(a + 90, b + 90) for a, b in similar_sets(right, right, 90, common(90, 90))]
    for links in (together, apart):
        root = {i: i for i in want}
        for a, b in links:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
        assert root == want
    assert 1 < len(set(want.values())) < 290


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 20_000)  # so the large family takes several blocks
    rng = random.Random(3)
    rows = []
    for length, copies in ((12, 30), (40, 30), (150, 120), (5000, 4)):
        words = [f"w{rng.randrange(10**5)}" for _ in range(length)]
        rows += [" ".join(changed(rng, words, rng.randrange(1 + length // 25))) for _ in range(copies)]
    rows += ["two Words", "TWO  words", "one", None, "", " \n", rows[0], rows[0].upper(), "É x y"]
    rows = [(500 - i, t, "x") for i, t in enumerate(rows)] + [(999, rows[40], "x")] * 2
    want = roots({i: plain(t) for i, t, _ in rows}, similar)
    table = spark.createDataFrame(rows, "doc_id long, text string, set string")
    got = similar_documents(table).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(plain(t)), want[i]) for i, t, _ in rows)
    assert similar_documents(table.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e f g"), (None, "")], "doc_id long, text string")
    assert {tuple(r) for r in similar_documents(nulls).collect()} == {(None, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)}
