"""Quality rules against brute force; classifiers by held-out accuracy; archives by round trip."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from payscope.llm import warc
from payscope.llm.quality_model import fit_quality, score_quality
from payscope.llm.quality_rules import ablation, keeps, rule_ledger
from payscope.llm.storage import new_folder
from payscope.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity


def test_rule_measurements(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b", "a b c a b c", "x x x x x", "$$$ é# line\nline\n line\nline\n\n", "  nbsp is no space"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in (3, 10, 60)] + [" ".join(f"w{i}" for i in range(80))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b", "clash"), (3, "a b", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = {(r["doc_id"], r["n_words"]): r for r in rule_ledger(df).withColumn("ok", keeps("base")).collect()}
    for d, t, _ in rows:
        words = re.findall("[^\\x20\\x09-\\x0D]+", t or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        n = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
        r = got[d, len(words)]
        assert (r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            sum(map(len, words)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated)), t
        assert r["ok"] == (len(words) >= 50 and 2 * len(repeated) <= len(words))
    counts = {r["rule"]: (r["failed"], r["only_this"]) for r in ablation(rule_ledger(df), "base").collect()}
    assert counts["too_few_words"][0] == len(rows) - 2
    assert {tuple(r)[1:] for r in ablation(rule_ledger(df.limit(0)), "v1").collect()} == {(0, 0)}


def brute_segments(scores: list[float]) -> list[tuple[int, int]]:
    """Maximal segments by their definition: take the best, then look left and right of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    right = [(x + b, y + b) for x, y in brute_segments(scores[b:])]
    return brute_segments(scores[:a]) + [(a, b)] + right


def test_segments_equal_their_definition():
    rng = random.Random(9)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, 1.5, 2.25, 3.125, -4.0625]) + rng.random() / 1000 for _ in range(rng.randrange(12))]
        scores = [-1.0 if -1.1 < s < -0.9 else s for s in scores]
        hits = [(i, s) for i, s in enumerate(scores) if s != -1.0]
        assert [(a, b) for a, b, _ in maximal_segments(hits, 1.0)] == brute_segments(scores)


def test_segments_of_a_long_falling_total_take_linear_time():
    hits = [(10 * i, 1.5) for i in range(20_000)]
    start = time.process_time()
    assert [a for a, _, _ in maximal_segments(hits, 1.0)] == [a for a, _ in hits]
    assert time.process_time() - start < 1


def labelled_texts(n: int):
    """Made-up documents: the bad ones hold a word that marks them, or are full of signs."""
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 80))]
        words = [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in words]
        bad = i % 3 == 0
        if bad:
            words[rng.randrange(len(words))] = "mudblood"
        docs.append((i, " ".join(w + "$$$" if bad else w for w in words)))
        labels.append((i, int(bad), int(not bad)))
    odd = [(9000, None), (9001, ""), (None, "text"), (1, docs[1][1])]
    return docs + odd, labels + [(9000, None, None), (9002, 1, 1)]


def test_classifiers_on_held_out_texts(spark):
    docs, labels = labelled_texts(600)
    truth = {i: t for i, t, _ in labels[:600]}
    df = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    train = known.where(F.col("doc_id") % 5 != 0)
    toxic = {r["doc_id"]: r for r in score_toxicity(df, fit_toxicity(df, train), passages="passages").collect()}
    good = {r["doc_id"]: r["score"] for r in score_quality(df, fit_quality(df, train)).collect()}
    held = [i for i in truth if i % 5 == 0]
    assert sum((toxic[i]["score"] >= 0.5) == truth[i] for i in held) > 0.97 * len(held)
    assert sum((good[i] < 0.5) == truth[i] for i in held) > 0.97 * len(held)
    a, b = toxic[0]["passages"][0]
    assert "mudblood" in toxic[0]["text"][a:b] and toxic[9000]["score"] < 0.5 and 0 <= good[9001] <= 1
    none = known.limit(0)
    assert all(r["score"] < 0.5 for r in score_toxicity(df, fit_toxicity(df, none)).collect())
    assert all(r["score"] == 0.5 for r in score_quality(df, fit_quality(df.limit(0), none)).collect())


def test_archive_round_trip(spark):
    big = "<p>é</p>" * 200
    rows = [(1, "http://A.example.org/x?q=1#f", big), (2, "https://a.example.org/x?q=1", big), (9, None, big), (3, "http://b.org", "small"),
            (4, "http://b.org/", "small"), (5, "ftp://u@h.net:21/ä b\r\nX: y", None), (6, "", ""), (9, "http://twice.org/", big), (None, "http://n.org/", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_folder(spark, "warc-test")
    captures = warc.write_archive(pages, folder, "2024-01-01T00:00:00Z")
    index = warc.build_index(captures, f"{folder}/index", block_lines=2)
    keys = pages.select(warc.url_key(F.col("url")).alias("key"))
    got = warc.read_records(warc.lookup(index, f"{folder}/index", keys), folder).collect()
    want = []
    for i, _, html in rows:
        raw = (html or "").encode()
        again = len(raw) >= 1000 and i != 9
        want.append((i, "revisit" if again else "response", 9 if again else None, hashlib.sha1(raw).hexdigest(), len(raw), None if again else raw))
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"],
                    None if r["payload"] is None else bytes(r["payload"])) for r in got), key=repr) == sorted(want, key=repr)
    one = spark.createDataFrame([("org,example,a)/x?q=1",), ("org,none)/",), (None,)], "key string")
    assert {int(r["record_id"]) for r in warc.lookup(index, f"{folder}/index", one).collect()} == {1, 2}
    folder = new_folder(spark, "warc-test")
    index = warc.build_index(warc.write_archive(pages.limit(0), folder, ""), f"{folder}/index")
    assert warc.lookup(index, f"{folder}/index", keys).count() == 0
