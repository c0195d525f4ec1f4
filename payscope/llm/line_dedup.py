"""Drop long lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.columns import free_name, quoted
from payscope.llm.storage import new_folder, stored

MARGINS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(MARGINS)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_docs: int = 5, n_lines: str = "n_lines", n_dropped: str = "n_dropped") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and the line counts ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents stays only in the document with the largest
    ``key`` that holds it, there as often as it stood. Other lines stay in
    place. A null or empty text is one empty line; a null text stays null.
    Every row counts as a document, so of rows with equal keys all keep or all
    lose a line; a null key is smaller than any other. A text that loses all
    its lines becomes empty. Columns named ``n_lines`` or ``n_dropped`` are
    replaced.
    """
    folder = new_folder(docs.sparkSession, "line-dedup")
    body, key_col = F.coalesce(F.col(quoted(text)), F.lit("")), F.col(quoted(key))

    keys = F.filter(F.transform(F.split(body, "\n"), line_key), lambda k: F.length(k) >= min_chars)
    # Two hashes with different seeds: 128 bits keep different lines apart in any corpus.
    hashes = F.array_distinct(F.transform(keys, lambda k: F.struct(F.xxhash64(k).alias("h"),
                                                                    F.xxhash64(F.lit(1), k).alias("g"))))
    lines = docs.select(key_col.alias("doc"), F.explode(hashes).alias("line")).select("doc", "line.h", "line.g")

    shared = stored(lines.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper"))
                    .where(F.col("n") >= min_docs).select("h", "g", "keeper"), f"{folder}/shared")
    dropped = stored(lines.join(shared, ["h", "g"]).where(~F.col("doc").eqNullSafe(F.col("keeper")))
                     .groupBy("doc").agg(F.collect_set("h").alias("drop")), f"{folder}/dropped")

    gone, doc, parts, kept = (free_name(docs, n) for n in ("drop", "doc", "lines", "kept_lines"))
    dropped = dropped.select(F.col("doc").alias(doc), F.col("drop").alias(gone))
    # The hint keeps the plan the same at every size: a table of documents is too large to broadcast anyway.
    out = docs.join(dropped.hint("merge"), key_col.eqNullSafe(F.col(doc)), "left").drop(doc)
    out = out.withColumn(parts, F.split(body, "\n"))
    stays = F.filter(F.col(parts), lambda line: ~((F.length(line_key(line)) >= min_chars)
                                                  & F.array_contains(F.col(gone), F.xxhash64(line_key(line)))))
    out = out.withColumn(kept, F.when(F.col(gone).isNotNull(), stays))
    total, left = F.size(parts).cast("long"), F.size(kept).cast("long")
    out = out.withColumns({
        text: F.when(F.col(gone).isNull(), F.col(quoted(text))).otherwise(F.array_join(kept, "\n")),
        n_lines: total,
        n_dropped: F.when(F.col(gone).isNull(), F.lit(0).cast("long")).otherwise(total - left),
    })
    return out.drop(gone, parts, kept)
