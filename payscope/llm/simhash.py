"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.columns import append_columns, map_batches, quoted
from payscope.llm.storage import new_folder, stored
from payscope.operators.graph import connected_components

BITS = 64
SEED = 42
CROWD = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set when it is set in more than half of the shingles' XXH64
    values, repeats included. A text of fewer words is one shingle.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()  # bytes fold and split by ASCII rules only
    if not found:
        return 0
    shingles = [b" ".join(found)] if len(found) < words else \
        list(map(b" ".join, zip(*(found[i:] for i in range(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE]
        counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides all differing bits of any two values within ``radius`` bits.

    Every bit gets a non-zero vector of radius + 1 bits. The mask for a
    non-zero vector v keeps the bits whose vector has an odd overlap with v.
    Up to ``radius`` differing bits set that many linear conditions on v, which
    has one dimension more, so some v keeps none of them.
    """
    top = 1 << (radius + 1)
    return [sum(1 << i for i in range(BITS) if ((i % (top - 1) + 1) & v).bit_count() % 2) for v in range(1, top)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bucket_links(radius: int):
    """Links between the values of each bucket, as one star per connected group."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for values in batch.column(0).to_pylist():
                v = np.unique(np.array(values, np.int64))
                near = np.bitwise_count((v[:, None] ^ v[None, :]).view(np.uint64)) <= radius
                free = np.ones(len(v), bool)
                for i in range(len(v)):
                    if free[i]:
                        group = new = near[i]
                        while new.any():
                            grown = near[new].any(axis=0)
                            new = grown & ~group
                            group = group | grown
                        free &= ~group
                        members = v[group].tolist()
                        src += members[:1] * (len(members) - 1)
                        dst += members[1:]
            yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return run


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fp`` values within ``radius`` (1 or 2) bits of each other.

    Each value goes to one bucket per covering mask. A bucket of up to
    ``CROWD`` values is compared within itself. The values of fuller buckets
    are also exactly linked, without pairs: two values within two bits of each
    other share a neighbour one bit away from both (or are one), so each value
    joins the groups of itself and of its 64 neighbours. Such a group has at
    most 65 members, all within two bits.
    """
    if radius not in (1, 2):
        raise ValueError("fingerprints link at 1 or 2 bits")
    folder = new_folder(values.sparkSession, "near-links")
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("k"))
                       for i, m in enumerate(covering_masks(radius))])
    rows = values.select("fp", F.explode(tables).alias("b")).select("fp", "b.t", "b.k")
    crowded = stored(rows.groupBy("t", "k").count().where(F.col("count") > CROWD)
                     .select("t", "k", F.lit(True).alias("crowded")), f"{folder}/crowded")
    rows = rows.join(crowded, ["t", "k"], "left")
    # Grouped by a number of their own, so that Spark may split the join above.
    small = (rows.where(F.col("crowded").isNull()).groupBy(F.xxhash64("t", "k").alias("b"), "t")
             .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps"))
    links = small.transform(map_batches, _bucket_links(radius), "src long, dst long")
    crowd = rows.where(F.col("crowded")).select("fp").distinct()
    if radius == 2:
        flips = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(BITS)])
        groups = (crowd.select("fp", F.explode(flips).alias("z")).groupBy("z").agg(F.collect_list("fp").alias("fps"))
                  .where(F.size("fps") > 1).select(F.array_min("fps").alias("src"), F.explode("fps").alias("dst")))
    else:
        flips = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(_signed(~(1 << i) & (2**64 - 1)))).alias("k"))
                          for i in range(BITS)])
        groups = (crowd.select("fp", F.explode(flips).alias("z")).groupBy("z").agg(F.min("fp").alias("src"), F.max("fp").alias("dst"))
                  .select("src", "dst"))
    return stored(links.unionByName(groups.where(F.col("src") != F.col("dst"))).distinct(), f"{folder}/links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``key``, its ``fingerprint`` and its ``component``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; a component is named by the smallest key that links lead to. Null
    and empty texts have fingerprint 0 and are linked like any other. A null
    key names a component only if all its keys are null. Repeated rows each
    get their row. Only distinct fingerprints are compared, so copies cost no
    comparisons.
    """
    folder = new_folder(docs.sparkSession, "simhash")

    def make():
        return lambda texts: [[fingerprint(t, words) for t in texts]]

    prints = append_columns(docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text")),
                            [("fp", T.LongType())], make, ["text"], carry=["key"])
    prints = stored(prints, f"{folder}/prints")
    distinct = stored(prints.groupBy("fp").agg(F.min("key").alias("first")), f"{folder}/distinct")
    groups = connected_components(near_links(distinct.select("fp"), radius)).select(F.col("id").alias("fp"), "component")
    linked = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("component", "fp"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_key"))
    named = stored(linked.select("fp", "root").join(smallest, "root").select("fp", "component_key"), f"{folder}/named")
    return prints.join(named, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"),
                                           F.col("component_key").alias("component"))
