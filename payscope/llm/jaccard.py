"""Link documents whose word shingles are nearly the same set, by signature trees.

Three steps find every link without comparing all pairs:

* The shingles of a set are dealt into so many parts by their hash that two
  similar sets have too few differences to touch all parts. So they share a
  whole part, and only sets that share one are candidates.
* The candidates of a part form a signature tree. A node holds the combined
  bitmap and the size range of its sets. The tree is descended in pairs of
  nodes, and a pair is left as soon as its sets cannot overlap enough. Sets
  connected by pairs that remain form a family.
* The sets of a family are searched once more in the same way, now with their
  shingles, so that each remaining pair is compared exactly, unless earlier
  links connect it already.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.columns import append_columns, quoted
from payscope.llm.storage import new_folder, stored
from payscope.operators.graph import connected_components
from payscope.session import share_package

CLASS_STEP = 1.5
BLOCK_BYTES = 16_000_000
LEAF_SETS = 32
FANOUT = 4


def shingles(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; a text with fewer words is one shingle, one without has none.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()  # bytes fold and split by ASCII rules only
    if not found:
        return np.zeros(0, np.uint64)
    runs = [b" ".join(found)] if len(found) < words else list(map(b" ".join, zip(*(found[i:] for i in range(words)))))
    return np.unique(np.fromiter(map(xxh64_intdigest, runs, repeat(7)), np.uint64, len(runs)))


def set_number(hashes: np.ndarray) -> int | None:
    """A 64-bit number that equal sets share and different ones do not, by all likelihood; None for an empty set."""
    return int((hashes * (hashes | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else None


def size_classes(size: int, pct: int) -> list[tuple[int, int]]:
    """The size classes in which a set of ``size`` shingles can meet similar ones, each with its number of parts.

    Similar sets meet in the class of the larger one. With sizes up to u they
    differ in at most 2u(100 - pct)/(100 + pct) shingles; one part more than
    that stays whole.
    """
    largest = size * 100 // pct
    classes = {max(0, math.ceil(math.log(s, CLASS_STEP) - 1e-9)) for s in (size, largest)}
    return [(c, math.floor(2 * CLASS_STEP ** c * (100 - pct) / (100 + pct) + 1e-6) + 1) for c in sorted(classes)]


def part_keys(hashes: np.ndarray, pct: int) -> list[int]:
    """One 64-bit key for each part of the set in each of its size classes; equal parts have equal keys."""
    out = []
    for c, parts in size_classes(len(hashes), pct):
        part = (hashes >> np.uint64(20)) % np.uint64(parts)
        # Sums of mixed hashes do not depend on order; an empty part sums to its own number.
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        sums = np.arange(parts, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(c * 0x165667B19E3779F9 % 2**64)
        np.add.at(sums, part.astype(np.int64), mixed ^ (mixed >> np.uint64(29)))
        out.append(sums.view(np.int64))
    return np.concatenate(out).tolist()


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit per hash in 64-bit words; the width is a power of two, three to six bits per hash."""
    words = 1 << max(0, (3 * len(hashes) - 1).bit_length() - 6)
    at = hashes % np.uint64(64 * words)
    out = np.zeros(words, np.uint64)
    np.bitwise_or.at(out, (at // np.uint64(64)).astype(np.int64), np.uint64(1) << at % np.uint64(64))
    return out


class SignatureTree:
    """Sets under nodes with combined bitmaps, size ranges and the most hashes a set loses to shared bits."""

    def __init__(self, maps: list[np.ndarray], sizes: list[int], words: int):
        # A wider bitmap folds into one of ``words`` words.
        whole = np.stack([m if len(m) == words else np.bitwise_or.reduce(m.reshape(-1, words)) for m in maps])
        count = np.array(sizes)
        self.levels = [(whole, count, count, count - np.bitwise_count(whole).sum(1, dtype=np.int64))]  # from single sets up to the root
        width = LEAF_SETS
        while len(self.levels[-1][0]) > 1:
            whole, low, high, lost = self.levels[-1]
            starts = np.arange(0, len(whole), width)
            self.levels.append((np.bitwise_or.reduceat(whole, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(lost, starts)))
            width = FANOUT

    def children(self, level: int, node: int) -> range:
        width = LEAF_SETS if level == 1 else FANOUT
        return range(node * width, min((node + 1) * width, len(self.levels[level - 1][0])))


def _similar(overlap: np.ndarray, a: np.ndarray, b: np.ndarray, pct: int) -> np.ndarray:
    return overlap * (100 + pct) >= pct * (a + b)


def similar_sets(left: SignatureTree, right: SignatureTree, pct: int, overlap: Callable[[int, int], int] | None = None) -> list[tuple[int, int]]:
    """Links (position left, position right) that connect all sets with at least ``pct`` percent of their union in common.

    ``overlap`` counts what two sets have in common; without it all pairs count
    whose bitmaps allow that much. Pairs that earlier links connect already are
    passed over. ``left`` and ``right`` may be the same tree.
    """
    same = left is right
    offset = 0 if same else len(left.levels[0][0])
    root = np.arange(offset + len(right.levels[0][0]))
    links: list[tuple[int, int]] = []

    def possible(la: int, a: np.ndarray, lb: int, b: np.ndarray) -> np.ndarray:
        """Whether any sets below the nodes a (rows) and b (columns) can be similar."""
        ma, low_a, high_a, lost_a = (x[a] for x in left.levels[la])
        mb, low_b, high_b, lost_b = (x[b] for x in right.levels[lb])
        most = np.bitwise_count(ma[:, None, :] & mb[None, :, :]).sum(2, dtype=np.int64) + np.minimum(lost_a[:, None], lost_b[None, :])
        most = np.minimum(most, np.minimum(high_a[:, None], high_b[None, :]))
        # The overlap that the smallest sets need; larger ones need more.
        return _similar(most, low_a[:, None], low_b[None, :], pct)

    todo = [(len(left.levels) - 1, 0, len(right.levels) - 1, 0)]
    while todo:
        la, a, lb, b = todo.pop()
        rows = np.array(left.children(la, a) if la else [a])
        columns = np.array(right.children(lb, b) if lb else [b])
        down_a, down_b = max(la - 1, 0), max(lb - 1, 0)
        ok = possible(down_a, rows, down_b, columns)
        if same and down_a == down_b:
            ok &= rows[:, None] < columns[None, :] if down_a == 0 else rows[:, None] <= columns[None, :]
        if down_a or down_b:
            todo += [(down_a, int(rows[i]), down_b, int(columns[j])) for i, j in zip(*np.nonzero(ok))]
            continue
        ok &= root[rows][:, None] != root[columns + offset][None, :]
        for i, j in zip(*np.nonzero(ok)):
            x, y = int(rows[i]), int(columns[j])
            one, other = root[x], root[y + offset]
            if one != other and (overlap is None or _similar(overlap(x, y), left.levels[0][1][x], right.levels[0][1][y], pct)):
                links.append((x, y))
                root[root == max(one, other)] = min(one, other)
    return links


def _block_links(pct: int, exact: bool):
    """Links between the sets of one block, or between those of two blocks; ``data`` holds shingles if ``exact``, else bitmaps."""
    def run(table: pa.Table) -> pa.Table:
        blocks: tuple[dict, dict] = ({}, {})  # by number, as repeated rows bring a set several times
        for i, n, data, right in zip(*(table[c].to_pylist() for c in ("set", "n", "data", "right"))):
            blocks[right][i] = n, np.frombuffer(data, np.uint64)
        # In the order of their first numbers, which similar sets mostly share.
        sides = [sorted(b.items(), key=lambda s: (s[1][1][:3].tolist(), s[0])) for b in blocks if b]
        maps = [[bitmap(d) if exact else d for _, (_, d) in side] for side in sides]
        words = min(len(m) for side in maps for m in side)
        trees = [SignatureTree(m, [n for _, (n, _) in side], words) for m, side in zip(maps, sides)]

        def overlap(x: int, y: int) -> int:
            p, q = sides[0][x][1][1], sides[-1][y][1][1]
            return int((q[np.minimum(np.searchsorted(q, p), len(q) - 1)] == p).sum())

        found = similar_sets(trees[0], trees[-1], pct, overlap if exact else None)
        return pa.table({"src": pa.array([sides[0][i][0] for i, _ in found], pa.int64()),
                         "dst": pa.array([sides[-1][j][0] for _, j in found], pa.int64())})

    return run


def _search(members: DataFrame, pct: int, exact: bool) -> DataFrame:
    """Links within each ``family`` of ``members``, whose sets are dealt over ``blocks`` blocks, by pairs of blocks."""
    share_package(members.sparkSession)
    own = members.withColumn("own", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    # Each set meets every block of its family, on the left side if its own block comes first.
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "set", "n", "data", (F.col("own") > F.col("other")).cast("int").alias("right"))
    return pairs.groupBy("family", "a", "b").applyInArrow(_block_links(pct, exact), "src long, dst long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, pct: int = 90) -> DataFrame:
    """One row per row of ``docs``: ``key``, its number of distinct shingles ``n_shingles`` and its ``component``.

    Two documents are linked when their sets of shingles of ``words`` words
    have at least ``pct`` percent of their union in common. A component is
    named by the smallest key that links lead to. Texts without words are
    linked with nothing; of repeated rows each gets its row, and a null key
    names a component only if all its keys are null. Equal sets are compared
    once, so copies cost nothing, and a large family is searched in pairs of
    bounded blocks.
    """
    folder = new_folder(docs.sparkSession, "jaccard")

    def make():
        def compute(texts):
            sets = [shingles(t, words) for t in texts]
            return [len(s) for s in sets], list(map(set_number, sets)), [bitmap(s).tobytes() for s in sets], [part_keys(s, pct) if len(s) else [] for s in sets]
        return compute

    named = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"))
    marks = stored(append_columns(named, [("n", T.LongType()), ("set", T.LongType()), ("bits", T.BinaryType()), ("parts", T.ArrayType(T.LongType()))],
                                  make, ["text"], carry=["key"]), f"{folder}/marks")

    # Parts that different sets share. Of parts with the same sets, one is enough.
    parts = marks.where(F.col("set").isNotNull()).select("set", F.explode("parts").alias("part"))
    shared = stored(parts.groupBy("part").agg(F.min("set").alias("low"), F.max("set").alias("high")).where(F.col("low") != F.col("high"))
                    .select("part"), f"{folder}/shared")
    members = stored(parts.join(shared.hint("merge"), "part").distinct(), f"{folder}/members")
    alike = members.groupBy("part").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("set")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "set")).alias("y"))
    groups = alike.groupBy("sets", "x", "y").agg(F.min("part").alias("part")).select("part")
    members = stored(members.join(groups, "part"), f"{folder}/groups")
    maps = stored(marks.join(members.select("set").distinct(), "set", "left_semi").groupBy("set").agg(
        F.max("n").alias("n"), F.max("bits").alias("data")), f"{folder}/maps")
    members = members.select("set", F.col("part").alias("family"))
    sizes = members.join(maps.select("set", F.octet_length("data").alias("bytes")), "set").groupBy("family").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    candidates = members.join(sizes, "family").join(maps, "set")
    near = stored(_search(candidates, pct, exact=False).distinct(), f"{folder}/near")
    families = stored(connected_components(near), f"{folder}/families")

    # One key of each set in a family, to find a text with its shingles.
    chosen = marks.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("key").alias("wanted"), F.max("n").alias("n")).join(
        families.select(F.col("id").alias("set"), F.col("component").alias("family")), "set")
    sizes = chosen.groupBy("family").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    dealt = stored(chosen.join(sizes, "family"), f"{folder}/dealt")

    # Their shingles are made again from the texts, which cost less to move than those of all sets.
    def again():
        def compute(texts):
            sets = [shingles(t, words) for t in texts]
            return list(map(set_number, sets)), [s.tobytes() for s in sets]
        return compute

    texts = named.join(dealt.hint("merge"), F.col("key").eqNullSafe(F.col("wanted")))
    hashed = append_columns(texts, [("id", T.LongType()), ("data", T.BinaryType())], again, ["text"],
                            carry=["set", "n", "family", "blocks"]).where(F.col("id") == F.col("set"))
    links = stored(_search(hashed, pct, exact=True), f"{folder}/links")

    groups = connected_components(links).select(F.col("id").alias("set"), "component")
    firsts = marks.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("key").alias("first"))
    linked = stored(firsts.join(groups, "set", "left").select("set", "first", F.coalesce("component", "set").alias("root")), f"{folder}/linked")
    smallest = linked.groupBy("root").agg(F.min("first").alias("component"))
    names = linked.join(smallest, "root").select("set", "component")
    return marks.select("key", "n", "set").join(names.hint("merge"), "set", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("component")).alias("component"))
