"""Turn raw documents into training text: remove toxic, repeated and leaked documents, then encode the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.columns import free_name
from payscope.llm.decontaminate import find_benchmark_passages
from payscope.llm.line_dedup import MARGINS, drop_shared_lines
from payscope.llm.queries import table, tokenizer_file
from payscope.llm.simhash import near_duplicates
from payscope.llm.storage import new_folder, stored
from payscope.llm.toxicity import fit_toxicity, score_toxicity
from payscope.llm.unigram import add_pieces


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, by a model learnt from the labelled ones."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one; documents left without text go."""
    counts = free_name(docs, "lines_before"), free_name(docs, "lines_dropped")
    out = drop_shared_lines(docs, n_lines=counts[0], n_dropped=counts[1])
    out = out.where((F.col(counts[1]) == 0) | (F.btrim("text", F.lit(MARGINS)) != ""))
    changed = F.when(F.col(counts[1]) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", changed).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, or without id if none has one."""
    folder = new_folder(spark, "near-copies")
    row, rank = free_name(docs, "row"), free_name(docs, "rank")
    # Ids may repeat or be null, so rows go by a number, which is stored because it may differ when computed again.
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), f"{folder}/numbered")
    ranked = docs.select("text", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row).alias(rank))
    keepers = near_duplicates(ranked, key=rank).where(F.col(rank) == F.col("component")).select(f"{rank}.{row}")
    return docs.join(stored(keepers, f"{folder}/keepers").hint("merge"), row, "left_semi").drop(row)


def remove_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without any passage of the benchmark."""
    # The other columns travel as one, so none of them clashes with what the search adds.
    packed = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("other_columns"))
    found = find_benchmark_passages(packed, table(spark, data_dir, "benchmark"))
    return found.where(F.col("n_hit") == 0).select("text", "other_columns.*").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining documents into vocabulary pieces."""
    return add_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_leaked),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written before the next starts."""
    folder = new_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
