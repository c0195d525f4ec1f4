"""Token ids from a tokenizer file, with the ids of recurring words remembered."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

# White space as Unicode defines it; the tokenizers library splits by the same set.
WHITE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_START = re.compile(f" (?=[^{WHITE}])")
HAS_WHITE = re.compile(f"[{WHITE}]")
LONGEST_KEPT = 64

# What a UTF-8 byte may be, as bits. White space beyond ASCII starts with one of the four bytes left out of VISIBLE.
LETTER, NO_LETTER, SPACE, VISIBLE = 1, 2, 4, 8
KINDS = bytes((LETTER if chr(b).isalpha() else NO_LETTER) * (b < 128) | SPACE * (b == 32)
              | VISIBLE * (32 < b < 127 or b > 127 and b not in (0xC2, 0xE1, 0xE2, 0xE3)) for b in range(256))

_ENCODERS: dict[str, "Encoder"] = {}


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer ``.json`` file; a few MB whatever the corpus."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(tokenizer_json: str) -> "Encoder":
    """This process's encoder for a tokenizer; tasks of one worker share what it remembers."""
    key = hashlib.sha1(tokenizer_json.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]


class Encoder:
    """Encode whole texts exactly as the tokenizers library does, without added begin or end tokens.

    A byte-level tokenizer always starts a new word at a space that a visible
    character follows: its pattern takes such a space only as the first
    character of a match. Nor does a match go on from an ASCII letter to an
    ASCII character that is none. So a text's ids are the ids of its parts
    between those places, and each distinct part needs encoding once.
    Other tokenizers, and those whose added tokens hold or swallow spaces,
    encode whole texts.
    """

    def __init__(self, tokenizer_json: str, most_parts: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        self.by_parts = (
            before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
            and not spec.get("normalizer") and not (spec["model"].get("dropout"))
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or HAS_WHITE.search(t["content"]) for t in added))
        self.longest_added = max([len(t["content"]) for t in added], default=0)
        self.added = [t["content"].encode() for t in added]
        self.most_parts = most_parts
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes the space as this letter.
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def ids(self, texts: Sequence[str] | pa.Array) -> list[np.ndarray]:
        """Token ids of each text as unsigned 32-bit integers."""
        if not self.by_parts:
            texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
            return [np.frombuffer(raw, np.uint32) for raw in self._encode(texts)]
        parts, rows = self._cut(pa.array(texts, pa.string()))
        distinct = parts.dictionary_encode()
        found = self._look_up(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, found)]) // 4
        made = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.uint32))).take(distinct.indices)
        ids, bounds = made.values.to_numpy(), made.offsets.to_numpy()[rows].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def parts(self, texts: list[str]) -> list[tuple[list[str], list[bytes]]]:
        """Each text cut before the space of each word (that space left out), and the ids of each part."""
        split = [WORD_START.split(t) for t in texts]
        return [(words, self._look_up([words[0], *(f" {w}" for w in words[1:])])) for words in split]

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """All texts' parts in order, and the number of parts before each text and after the last."""
        rows = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        first, rows = int(rows[0]), rows - rows[0]
        raw = texts.buffers()[2].slice(first, int(rows[-1])).to_pybytes()
        kinds = np.frombuffer(raw.translate(KINDS), np.uint8)
        here, after = kinds[:-1], kinds[1:]
        cuts = np.zeros(len(raw) + 1, bool)
        cuts[:-2] = (here & SPACE != 0) & (after & VISIBLE != 0)
        if not any(token in raw for token in self.added):  # such a token may hold a letter before a sign
            cuts[1:-1] |= (here & LETTER != 0) & (after & NO_LETTER != 0)
        cuts[rows] = True
        starts = np.flatnonzero(cuts).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw))
        return parts, np.searchsorted(starts, rows)

    def _look_up(self, parts: list[str]) -> list[bytes]:
        """Ids of each part; those of short parts are remembered."""
        new = set(parts).difference(self.known)
        if len(self.known) + len(new) > self.most_parts:
            self.known.clear()
            new = set(parts)
        self._learn(new)
        found = [self.known[p] for p in parts]
        for p in new:
            if len(p) > LONGEST_KEPT:
                del self.known[p]
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: Iterable[str]) -> None:
        words, rest = [], []
        for p in parts:
            (words if p.rfind(" ") == 0 and not p[:2].isspace() else rest).append(p)
        # Only the first token of such a word starts with a space, so one call
        # encodes many words and its ids show where each begins.
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            starts = np.flatnonzero(self.opens[ids]).tolist()
            if len(starts) == len(words):
                raw = ids.tobytes()
                self.known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(words, starts, [*starts[1:], len(ids)]))
            else:
                rest += words
        self.known.update(zip(rest, self._encode(rest)))
