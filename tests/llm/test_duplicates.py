"""Line dedup, near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import xxhash

from payscope.llm.decontaminate import find_benchmark_passages
from payscope.llm.line_dedup import drop_shared_lines
from payscope.llm.simhash import CROWD, covering_masks, near_duplicates, near_links

WHITE = "[\\x20\\x09-\\x0D]"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shared_lines_go_from_all_but_one(spark):
    long = "a line of text that many pages share, with É"
    rows = [(i, f"own {i}\n  {long.upper() if i % 2 else long}\t\nend\n", "x") for i in range(6)]
    rows += [(10, f"{long}\n{long}", "x"), (11, None, "x"), (12, "", None), (13, "short\nshort", "x"), (None, long, "x"), (4, long, "x")]
    rows += [(20 + i, "four pages hold this line, which is one too few", "x") for i in range(4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, drop string")
    holders = defaultdict(list)
    key = lambda line: lower(re.sub(f"^{WHITE}+|{WHITE}+$", "", line))
    for d, t, _ in rows:
        for k in {key(x) for x in (t or "").split("\n")}:
            if len(k) >= 40:
                holders[k].append(-1 if d is None else d)
    want = []
    for d, t, extra in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == d]
        want.append((d, None if t is None else "\n".join(kept), extra, len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in drop_shared_lines(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r[4] for r in got) > 5
    assert drop_shared_lines(df.limit(0)).count() == 0


def components(values: list[int], radius: int) -> dict[int, int]:
    root = {v: v for v in values}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_masks_cover_every_pair_in_reach():
    masks = covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_links_find_all_near_values(spark):
    rng = random.Random(5)
    signed = lambda v: v - 2**64 if v >> 63 else v
    values = {rng.getrandbits(64) for _ in range(50)}
    for v in list(values):
        for _ in range(3):
            values.add(v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    crowd = rng.getrandbits(64)  # more near values than one bucket compares
    values |= {crowd ^ 1 << i ^ 1 << rng.randrange(16) for i in range(64) for _ in range(3)}
    assert len(values) > CROWD
    values = [signed(v) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    for radius in (1, 2):
        links = [(r["src"], r["dst"]) for r in near_links(df, radius).collect()]
        want = components(values, radius)
        assert all(want[a] == want[b] for a, b in links)
        root = {v: v for v in values}
        for _ in range(len(values)):
            before = dict(root)
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                break
        assert len(set(root.values())) == len(set(want.values()))


def test_near_duplicates_of_texts(spark):
    def plain(text: str | None) -> int:
        words = re.findall("[^\\x20\\x09-\\x0D]+", lower(text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = " ".join(f"word{i % 97}x{i}" for i in range(400))
    texts = [base, base + " more", base.upper(), "other text here now", "two words", None, "", " \n", "É Two words", "two  WORDS"]
    rows = [(30 - i, t) for i, t in enumerate(texts)] + [(99, base), (99, base)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    prints = {d: plain(t) for d, t in rows}
    groups = components(list(set(prints.values())), 2)
    first = defaultdict(list)
    for d, p in prints.items():
        first[groups[p]].append(d)
    for r in got:
        assert r["fingerprint"] & (2**64 - 1) == prints[r["doc_id"]]
        assert r["component"] == min(first[groups[prints[r["doc_id"]]]])
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["Alpha", "beta,", "it's", "9th", "Été", "x-y", "(q)", " z"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 5, 9, 10, 14]))) for i in range(30)] + [(None, text(12)), (3, text(11)), (90, None)]
    docs = [(i, text(rng.choice([0, 1, 8, 40]))) for i in range(40)] + [(50, None), (51, f"x {items[30][1]} y"), (51, f"{items[31][1]}")]
    split = lambda t: re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower(t or ""))
    got = {}
    bench, table = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    for blocks in (10**6, 200):  # one automaton, then several
        rows = find_benchmark_passages(table, bench, block_chars=blocks).collect()
        got[blocks] = sorted((r["doc_id"], r["text"] or "", r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in rows)
        for r in rows:
            assert sum(len(split(r["text"][a:b])) for a, b in r["spans"]) == r["n_hit"]
    want = []
    for d, t in docs:
        w, hit, found = split(t), set(), set()
        for i, x in items:
            x = split(x)
            for k in range(max(1, len(x) - 9)) if x else ():
                window = x[k:k + 10]
                for p in range(len(w) - len(window) + 1):
                    if w[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        found.add(i)
        want.append((d, t or "", len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    assert got[10**6] == sorted(want) and got[200] == sorted(want)
    assert find_benchmark_passages(table.limit(0), bench).count() == 0
    assert {r["n_hit"] for r in find_benchmark_passages(table, bench.limit(0)).collect()} == {0}
