"""The jobs over a folder of tables against plain Python, down to hashes, thresholds and the held-out split."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from payscope.llm import queries

BLANK = "\x20\x09-\x0d"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{BLANK}]+", text or "")


def smallest_reachable(ids, linked) -> dict[int, int]:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared lines, a leaked passage, a very long text and odd characters."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvÉß", k=rng.randrange(2, 9))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    shared = "This line stands at the foot of every page, with an É in it"
    out = {i: "\n".join(" ".join(prose(rng.randrange(3, 30))) for _ in range(4)) for i in range(1, 25)}
    for i in range(3, 10):
        out[i] += f"\n\t{shared.upper() if i % 2 else shared}  \n{shared}"
    out[30], out[31] = out[1], out[1].replace("a", "A", 3)
    long = prose(400)
    out[32], out[33] = " ".join(long), " ".join([*long[:-1], "changed"])
    out[40] = "Before it. " + " ".join(LEAKED).title() + " " + out[2]
    out[41] = "Short, QUESTION! " * 3 + "<#> $ % & |"
    out[50], out[51], out[52], out[53], out[54] = None, "", " \n\x0b ", "one", "\U0001f600\x00 é\r\nx"
    out[60] = " ".join(prose(30_000))
    return out


LEAKED = [f"leaked{i}" for i in range(14)]
ITEMS = [("q10", " ".join(LEAKED)), ("q9", "short question"), ("q8", "!?"), ("q7", None), ("q6", "words that no document holds anywhere at all here or there")]


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    pq.write_table(pa.table({"doc_id": pa.array(list(texts), pa.int64()), "text": list(texts.values())}), path / "documents.parquet")
    pq.write_table(pa.table({"item_id": [i for i, _ in ITEMS], "text": [t for _, t in ITEMS]}), path / "benchmark.parquet")
    urls = [f"http://site{i % 5}.example/{i}" for i in texts]
    pq.write_table(pa.table({"page_id": pa.array(list(texts), pa.int64()), "url": urls, "html": list(texts.values())}), path / "pages.parquet")
    return str(path)


def rows(df) -> dict[int, tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len({r[0] for r in found})
    return {r[0]: r[1:] for r in found}


def test_page_archive(spark, folder, texts):
    payloads = {i: (t or "").encode() for i, t in texts.items()}
    last = {p: i for i, p in sorted(payloads.items())}
    want = {}
    for i, p in payloads.items():
        refers_to = last[p] if len(p) >= 1000 and last[p] != i else None
        want[i] = (len(p), hashlib.sha1(p).hexdigest(), "revisit" if refers_to else "response", refers_to)
    got = rows(queries.page_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    assert got == want


def test_line_dedup(spark, folder, texts):
    def key(line):
        return lower(re.sub(f"^[{BLANK}]+|[{BLANK}]+$", "", line))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert rows(queries.document_line_dedup(spark, folder)) == want and sum(w[1] for w in want.values()) == 12


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        found = words(lower(t or ""))
        shingles = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert rows(queries.document_near_duplicates(spark, folder)) == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_similar_documents(spark, folder, texts):
    sets = {}
    for i, t in texts.items():
        found = words(lower(t or ""))
        sets[i] = {tuple(found[k:k + 3]) for k in range(max(1, len(found) - 2))} if found else set()
    root = smallest_reachable(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]))
    got = rows(queries.document_similarity(spark, folder).select("doc_id", "n_shingles", "component_id"))
    assert got == {i: (len(s), root[i]) for i, s in sets.items()} and root[33] == 32


def test_benchmark_passages(spark, folder, texts):
    def tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows = defaultdict(set)
    for item, text in ITEMS:
        found = tokens(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[k:k + 10])].add(item)
    want = {}
    for i, t in texts.items():
        found, hit, items = tokens(t), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(found) - n + 1):
                if tuple(found[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    items |= windows[tuple(found[k:k + n])]
        want[i] = (len(found), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    got = rows(queries.document_benchmark_passages(spark, folder).drop("spans"))
    assert got == want and want[40][1:3] == (14, 1) and want[41][1:3] == (6, 1)


def test_quality_rules(spark, folder, texts):
    want = {}
    for i, t in texts.items():
        found, lines = words(t), (t or "").split("\n")
        three = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        often = Counter(three)
        repeated = {k + d for k, w in enumerate(three) if often[w] > 1 for d in range(3)}
        again = sum(bool(words(line)) and line in lines[:k] for k, line in enumerate(lines))
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        want[i] = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", t or "")), again, len(repeated), failed)
    got = rows(queries.document_quality_rules(spark, folder).drop("failures"))
    assert {i: r[:6] for i, r in got.items()} == want
    assert not any(r[6] for r in got.values() if r[5])


def test_token_counts_and_shards(spark, folder, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counts = rows(queries.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit"))
    assert counts == {i: (len((texts[i] or "").encode()), len(x), len(x) > 1024) for i, x in ids.items()}
    want, start = {}, 0
    for i in sorted(ids):
        stored = [*ids[i], 0]
        want[i] = (start, len(stored), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in stored)))
        start += len(stored)
    assert rows(queries.document_token_shards(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")) == want


@pytest.mark.parametrize("job, label, threshold", [(queries.document_toxicity, "toxic", 0.5), (queries.document_quality, "quality", 0.3)])
def test_scores_never_depend_on_held_out_labels(spark, sf0001, tmp_path, job, label, threshold):
    labels = pq.read_table(f"{sf0001}/labels.parquet").to_pandas()
    held_out = labels["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)
    assert held_out.any()
    labels.loc[held_out, label] = 1 - labels.loc[held_out, label]
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(pq.read_table(f"{sf0001}/documents.parquet"), tmp_path / "documents.parquet")
    got, other = rows(job(spark, sf0001)), rows(job(spark, str(tmp_path)))
    assert set(got) == set(other)
    for i, (out, score, predicted) in got.items():
        assert out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= threshold)
        assert other[i][1] == pytest.approx(score, abs=1e-6)
