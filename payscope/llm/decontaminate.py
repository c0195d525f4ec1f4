"""Find passages of benchmark items in documents with an Aho-Corasick automaton over words."""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.columns import append_columns, free_name, quoted
from payscope.llm.storage import new_folder, stored

# One automaton's share of the benchmark; at most half as many words, which fit Unicode's code points.
BLOCK_CHARS = 2_000_000
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# Bytes of UTF-8: digits, letters and everything outside ASCII belong to words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(FOLD).split()


class PassageFinder:
    """All windows of ``size`` words of the items in one automaton.

    Each distinct word of the items is one character, and any other word of a
    document is another, so a window is a short string and a match's place in
    the coded document is the place of its last word.
    """

    def __init__(self, items: Sequence[tuple[str | None, str | None]], size: int) -> None:
        import ahocorasick

        self.codes: dict[bytes, str] = {}
        windows: dict[str, set[str | None]] = {}
        for item, text in items:
            coded = "".join([self._code(w) for w in words_of(text)])
            for i in range(max(1, len(coded) - size + 1)) if coded else ():
                windows.setdefault(coded[i:i + size], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in windows.items():
            self.automaton.add_word(window, (len(window), found))
        self.automaton.make_automaton()
        self.empty = not windows

    def _code(self, word: bytes) -> str:
        if word not in self.codes:
            n = len(self.codes) + 1
            self.codes[word] = chr(n if n < 0xD800 else n + 0x800)  # surrogates are no characters
        return self.codes[word]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word ranges [first, end) inside found windows, and the items the windows come from."""
        if self.empty or not words:
            return [], set()
        get = self.codes.get
        ranges, items = [], set()
        for last, (length, found) in self.automaton.iter("".join([get(w, "\0") for w in words])):
            ranges.append((last - length + 1, last + 1))
            items |= found
        return merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", size: int = 10, carry: list[str] | None = None,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to every document the benchmark passages it holds.

    ``n_words``: its words; ``n_hit``: words inside any occurrence of a window
    of ``size`` consecutive words of an item (a shorter item is one window);
    ``item_ids``: the items, as text, sorted; ``spans``: character ranges of
    the passages in the original text. Null texts have no words and items
    without words match nothing. An item without an id marks words but is not
    listed. Equal items are all listed. Columns with these names are replaced.

    A benchmark of more than ``block_chars`` characters is searched in blocks,
    one automaton at a time, so memory stays bounded whatever its size.
    """
    items = benchmark.select(F.col(quoted(item)).cast("string").alias("item"), F.col(quoted(item_text)).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, ceil(total / block_chars))
    out = docs.select(*[F.col(quoted(c)) for c in docs.columns if carry is None or c in carry or c == text])
    ranges, found = free_name(out, "hit_ranges"), free_name(out, "hit_items")
    pair = T.ArrayType(T.ArrayType(T.IntegerType()))
    out = out.withColumns({ranges: F.lit(None).cast(pair), found: F.lit(None).cast("array<string>")})
    folder = new_folder(docs.sparkSession, "passages") if n_blocks > 1 else ""
    for block in range(n_blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()]
        out = _scan(out, part, size, text, ranges, found, last=block == n_blocks - 1)
        if block < n_blocks - 1:
            out = stored(out, f"{folder}/{block}")
    drop = [ranges, found] + ([text] if carry is not None and text not in carry else [])
    return out.drop(*drop)


def _scan(docs: DataFrame, items: list[tuple[str | None, str | None]], size: int, text: str, ranges: str, found: str,
          last: bool) -> DataFrame:
    def make():
        finder = PassageFinder(items, size)

        def compute(texts, ranges_before, items_before):
            all_ranges, all_items, n_words, n_hit, spans = [], [], [], [], []
            for t, r, i in zip(texts, ranges_before, items_before):
                words = words_of(t)
                new, ids = finder.find(words)
                new = merged(new + [tuple(x) for x in r]) if r else new
                all_ranges.append(new)
                all_items.append(sorted({x for x in ids if x is not None}.union(i or ())))
                n_words.append(len(words))
                n_hit.append(sum(b - a for a, b in new))
                spans.append(_char_spans(t, new) if last and new else [])
            if not last:
                return all_ranges, all_items
            return all_ranges, all_items, n_words, n_hit, all_items, spans

        return compute

    new = [(ranges, T.ArrayType(T.ArrayType(T.IntegerType()))), (found, T.ArrayType(T.StringType()))]
    if last:
        new += [("n_words", T.LongType()), ("n_hit", T.LongType()), ("item_ids", T.ArrayType(T.StringType())),
                ("spans", T.ArrayType(T.ArrayType(T.IntegerType())))]
    return append_columns(docs, new, make, [text, ranges, found])


def _char_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character ranges in ``text`` of ranges of words."""
    places = [m.span() for m in WORD.finditer(text)]
    return [(places[a][0], places[b - 1][1]) for a, b in ranges]
