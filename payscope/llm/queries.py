"""Jobs over a folder of tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import warc
from payscope.llm.decontaminate import find_benchmark_passages
from payscope.llm.jaccard import similar_documents
from payscope.llm.line_dedup import drop_shared_lines
from payscope.llm.quality_model import fit_quality, score_quality
from payscope.llm.quality_rules import keeps, policy_mask, rule_ledger
from payscope.llm.simhash import near_duplicates
from payscope.llm.storage import new_folder
from payscope.llm.token_counts import add_token_counts
from payscope.llm.token_shards import read_token_shards, write_token_shards
from payscope.llm.toxicity import fit_toxicity, score_toxicity
from payscope.llm.unigram import add_pieces

CRAWL_DATE = "2024-01-01T00:00:00Z"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the fifth of all documents whose labels no model may learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, index the records by URL, and read every page's record back through the index."""
    pages = table(spark, data_dir, "pages")
    folder = new_folder(spark, "archive")
    captures = warc.write_archive(pages, folder, CRAWL_DATE)
    index = warc.build_index(captures, f"{folder}/index")
    urls = pages.select(warc.url_key(F.col("url")).alias("key"))
    found = warc.lookup(index, f"{folder}/index", urls)
    return (warc.read_records(found, folder, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into pieces and check that decoding gives the text back."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    out = add_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decoded="decoded")
    return out.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                      (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return add_token_counts(docs, tokenizer_file("byte_bpe_50k.json"), carry=["doc_id"])


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id shards in id order and list every document's ids as read back."""
    folder = new_folder(spark, "token-shards")
    docs = table(spark, data_dir, "documents")
    shards = write_token_shards(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_shards(shards, folder).withColumnRenamed("key", "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model, carry=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that many documents share and describe what is left of each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies."""
    docs = table(spark, data_dir, "documents")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                                        F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model that never saw the held-out labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs, model, carry=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, mark the rules it fails, and decide by the current policy."""
    ledger = rule_ledger(table(spark, data_dir, "documents"))
    base_failed = F.col("failures").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & keeps("v1")).alias("kept"), "failures")


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the group of documents that share nine tenths of their word shingles with each document."""
    return similar_documents(table(spark, data_dir, "documents")).withColumnsRenamed({"component": "component_id"})
