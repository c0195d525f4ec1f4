"""Exact token counts of whole texts; huge texts are encoded in overlapping chunks.

A chunk's tokens near its edges may differ from those of the whole text. Two
neighbouring chunks are therefore joined at a boundary that both find at the
same place in their overlap. A tokenizer splits text into words from left to
right and without looking back, so from a true word boundary on, a chunk gives
the same words as the whole text; and the left chunk's boundaries are true up
to a margin before its end, within which the cut could still change a word.
Where the overlap holds no common boundary, it is widened, in the end to the
whole chunk, and then the chunk itself grows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from payscope.llm.columns import append_columns
from payscope.llm.encoder import Encoder, encoder, read_tokenizer

CHUNK_CHARS = 1 << 17
OVERLAP_CHARS = 1 << 9
# A contraction such as 're is the longest thing the split pattern looks ahead for.
LOOK_AHEAD = 4


def word_boundaries(enc: Encoder, text: str) -> tuple[list[int], list[int]]:
    """Where words of ``text`` start, and how many tokens lie before each; the text's end closes both lists."""
    if enc.by_parts:
        ((words, ids),) = enc.parts([text])
        starts = list(accumulate((len(w) + 1 for w in words), initial=-1))
        starts[0] = 0
        return starts, list(accumulate((len(i) // 4 for i in ids), initial=0))
    made = enc.tokenizer.encode(text, add_special_tokens=False)
    starts, before, last = [], [], object()
    for i, (word, (start, _)) in enumerate(zip(made.word_ids, made.offsets)):
        if word != last:
            starts.append(start)
            before.append(i)
            last = word
    return [*starts, len(text)], [*before, len(made.ids)]


def count_tokens(enc: Encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, encoding at most about ``chunk`` characters at a time."""
    if len(text) <= chunk:
        return len(enc.ids([text])[0])
    margin = enc.longest_added + LOOK_AHEAD
    total, at, end = 0, 0, chunk  # tokens before ``at`` are counted; the left chunk is text[at:end]
    starts, before = word_boundaries(enc, text[:end])
    while end < len(text):
        width = min(max(overlap, 2 * margin), end - at)
        while True:
            begin = end - width
            right_end = begin + max(chunk, 2 * width)
            right = word_boundaries(enc, text[begin:right_end])
            true = {at + s: n for s, n in zip(starts[:-1], before) if begin <= at + s <= end - margin and s > 0}
            common = next((i for i, s in enumerate(right[0][:-1]) if begin + s in true), None)
            if common is not None:
                total += true[begin + right[0][common]]
                at = begin + right[0][common]
                starts = [s - right[0][common] for s in right[0][common:]]
                before = [n - right[1][common] for n in right[1][common:]]
                end = min(right_end, len(text))
                break
            if width == end - at:  # no boundary in the whole left chunk: it grows
                end = min(at + 2 * (end - at), len(text))
                starts, before = word_boundaries(enc, text[at:end])
                break
            width = min(2 * width, end - at)
    return total + before[-1]


def add_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, text: str = "text",
                     carry: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Null texts count as empty: 0 bytes, 0 tokens. Every row gets its own
    result, repeated rows too; an empty table gives an empty one; columns that
    already have one of the new names are replaced.
    """
    spec = read_tokenizer(tokenizer_path)

    def make():
        enc = encoder(spec)

        def compute(texts: list[str | None]):
            short = iter(enc.ids([t for t in texts if t and len(t) <= CHUNK_CHARS]))
            counts = [0 if not t else len(next(short)) if len(t) <= CHUNK_CHARS else count_tokens(enc, t) for t in texts]
            return [len(t.encode()) if t else 0 for t in texts], counts, [n > limit for n in counts]

        return compute

    return append_columns(docs, [("n_bytes", T.LongType()), ("n_tokens", T.LongType()), ("over_limit", T.BooleanType())],
                          make, [text], carry)
