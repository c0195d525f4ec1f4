"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from payscope.llm.spelling import group_variants, near_words, words_of


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(7)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "ababab", "bababa"}
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if near(a, b)} and len(got) > 500
    assert near_words(spark.createDataFrame([], "word string")).count() == 0


def test_groups_of_texts(spark):
    rng = random.Random(8)
    words = ["Because", "becausé", "separate", "seperate", "separated", "ÉTUDE-short", "definitely", "abcdefgh", "abcdefghi", "abcdefghij"]
    weights = [400, 5, 300, 30, 60, 5, 200, 300, 30, 4]
    rows = [(i % 90 if i % 50 else None, " ".join(rng.choices(words, weights, k=30)) + " 1", "x") for i in range(100)] + [(1, None, ""), (2, "", "")]
    counts = Counter(lower(run) for _, t, _ in rows for run in re.findall("[A-Za-z\\u00C0-\\u00FF]+", t or ""))
    table = spark.createDataFrame(rows, "doc_id long, text string, word string")
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms = {}
    for w, n in known.items():
        best = min(((-known[b], b) for b in known if near(w, b)), default=None)
        forms[w] = best[1] if best and -best[0] >= 5 * n else None
    want = set()
    for w, n in known.items():
        root = w
        while forms[root]:
            root = forms[root]
        want.add((w, forms[w], root, n, sum(near(w, b) for b in known), known.get(forms[w])))
    assert {tuple(r) for r in group_variants(words_of(table)).collect()} == want
    assert any(r != f and f for _, f, r, *_ in want)
    assert group_variants(words_of(table.limit(0))).count() == 0
