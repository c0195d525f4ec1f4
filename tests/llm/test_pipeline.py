"""The pipeline's stages on a small made-up corpus."""

from __future__ import annotations

import os
import re
import tempfile

import corpus_pipeline


def test_stages_remove_what_they_should(spark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    letters = str.maketrans("0123456789", "abcdefghij")
    text = lambda i: " ".join(re.findall("...", str(7 ** (150 + i)))).translate(letters)
    shared = "this long line stands on top of many pages of one site"
    docs = [(i, text(i)) for i in range(40)] + [(50, text(3)), (51, f"start {text(99)} end"), (52, None), (53, "")]
    docs += [(60 + i, f"{shared}\n{text(200 + i)}") for i in range(6)] + [(80 + i, f"{text(300 + i)} mudblood {text(400 + 7 * i)}") for i in range(40)]
    rows = [(i, t, "en", "site", len(t or ""), "clash") for i, t in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_hit string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, text(99))], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    labels = [(i, int(i >= 80), 1) for i, _ in docs]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(out) == {*range(40), 52, *range(60, 66)}
    assert [i for i in range(60, 66) if shared in out[i]["text"]] == [65]
    assert out[1]["n_hit"] == "clash" and out[60]["n_chars"] == len(out[60]["text"]) and len(out[1]["piece_ids"]) > 10


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("red", "green", "blue"))
    rows = [(7, one), (7, one), (7, one), (None, one), (9, two), (None, two), (None, three), (None, three), (8, None), (8, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    out = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(str, out.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(7, one), (9, two), (None, three), (8, None)])
