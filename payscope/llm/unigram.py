"""Encode text into pieces of a SentencePiece vocabulary by the best-scoring segmentation, and decode it.

The vocabulary lies in a double-array trie over UTF-8 bytes. Numpy walks the
trie from every character of many words at once, then finds each word's best
path by the Viterbi algorithm, also for all words at once.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from payscope.llm.columns import append_columns

SPACE = "▁"
# SentencePiece scores a character outside the vocabulary this far below the worst piece.
UNKNOWN_PENALTY = 10.0
MOST_WORDS = 500_000
WORDS_AT_ONCE = 2_000


@dataclass
class Vocabulary:
    """Pieces with log scores, and what an unknown character becomes."""

    pieces: list[str]
    scores: np.ndarray
    usable: np.ndarray  # pieces that text may match
    byte_ids: dict[int, int]  # of the pieces that stand for one byte
    unknown: int


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and log scores of a ``.model`` file.

    A unigram model stores log probabilities. A byte-pair model stores merge
    ranks instead (0, -1, -2 ...); by Zipf's law the piece of rank r gets the
    log of a probability in proportion to 1 / (r + 1).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(n)]
    scores = np.array([model.get_score(i) for i in range(n)])
    byte_ids = {int(pieces[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
    usable = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                       for i in range(n)])
    ranks = -scores[usable]
    if len(ranks) and (ranks == np.round(ranks)).all() and (ranks >= 0).all():
        ranks = np.minimum(-scores, n)  # pieces that no merge makes come last
        scores = -np.log1p(np.maximum(ranks, 0)) - np.log(np.log(n) + 0.5772)
    return Vocabulary(pieces, scores.astype(np.float32), usable, byte_ids, model.unk_id())


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a trie: from state s, byte b leads to base[s] + b if check there is s."""
    nodes: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for word, value in words.items():
        at = 0
        for b in word:
            nxt = nodes[at].get(b)
            if nxt is None:
                nxt = nodes[at][b] = len(nodes)
                nodes.append({})
            at = nxt
        ends[at] = value
    # A node goes where all its children's places are free. The search goes on
    # from where the last node with as many children found its place.
    used = bytearray(1024)
    used[0] = 1
    place_of, base_of, parent_of = {0: 0}, {}, {}
    begin: dict[int, int] = {}
    todo = [0]
    while todo:
        node = todo.pop()
        kids = nodes[node]
        if not kids:
            continue
        first, *rest = kids
        at = begin.get(len(kids), 1)
        while True:
            if at + 1024 >= len(used):
                used.extend(bytes(len(used)))
            at = used.index(0, at + first) - first
            if at + 256 < len(used) and not any([used[at + b] for b in rest]):
                break
            at += 1
        begin[len(kids)] = at
        base_of[place_of[node]] = at
        for b, kid in kids.items():
            used[at + b] = 1
            place_of[kid] = at + b
            parent_of[at + b] = place_of[node]
            todo.append(kid)
    size = max(place_of.values()) + 257
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    base[list(base_of)] = list(base_of.values())
    check[list(parent_of)] = list(parent_of.values())
    value[[place_of[n] for n in ends]] = list(ends.values())
    return base, check, value


@dataclass
class Unigram:
    """Encoder and decoder of one vocabulary; remembers the ids of recurring words."""

    vocabulary: Vocabulary
    trie: tuple[np.ndarray, np.ndarray, np.ndarray]
    known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        v = self.vocabulary
        plain = [p for p, u in zip(v.pieces, v.usable) if u]
        # A word starts at a run of space marks and a line break stands alone,
        # unless some piece reaches across.
        inner = any(SPACE in p.lstrip(SPACE) for p in plain)
        breaks = any("\n" in p and len(p) > 1 for p in plain)
        self.words = re.compile("(?s).+" if inner or breaks else f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
        self.worst = np.float32(v.scores[v.usable].min(initial=0) - UNKNOWN_PENALTY)
        numbers = {i: b for b, i in v.byte_ids.items()}
        self.bytes_of = [bytes([numbers[i]]) if i in numbers else p.replace(SPACE, " ").encode() if u
                         else " ⁇ ".encode() if i == v.unknown else b"" for i, (p, u) in enumerate(zip(v.pieces, v.usable))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text: a space mark before it and for each space, then the best-scoring pieces."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = {w for words in split for w in words}.difference(self.known)
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = {w for words in split for w in words}
        new = list(new)
        for i in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[i:i + WORDS_AT_ONCE])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.bytes_of[i] for i in ids.tolist()]).decode(errors="replace")
        return text[1:] if text[:1] == " " else text

    def learn(self, words: list[str]) -> None:
        """Find the best pieces of many words at once and remember them."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        first = np.cumsum(sizes + 1) - sizes - 1  # a zero byte after each word stops matches
        text = np.frombuffer(b"\0".join(raw) + b"\0" * 2, np.uint8).astype(np.int32)
        starts = np.flatnonzero((text[:-1] & 0xC0) != 0x80)
        starts = starts[text[starts] != 0] if not any(b"\0" in r for r in raw) else np.setdiff1d(starts, first + sizes)
        word_of = np.repeat(np.arange(len(raw)), sizes + 1)
        base, check, value = self.trie

        # All pieces at all characters: (start, end, piece).
        at, state, depth, found = starts, np.zeros(len(starts), np.int32), 0, []
        while len(at):
            to = base[state] + text[at + depth]
            ok = (check[to] == state) & (base[state] > 0)
            at, state, depth = at[ok], to[ok], depth + 1
            hit = value[state] >= 0
            found.append((at[hit], at[hit] + depth, value[state[hit]]))
        begin, end, piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        lead = text[starts]
        width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        single = np.isin(starts, begin[end - begin == 1 + (text[begin] >= 0xC0) + (text[begin] >= 0xE0) + (text[begin] >= 0xF0)])
        begin = np.concatenate([begin, starts[~single]])
        end = np.concatenate([end, (starts + width)[~single]])
        piece = np.concatenate([piece, np.full((~single).sum(), -1)]).astype(np.int64)
        score = np.where(piece >= 0, self.vocabulary.scores[piece], self.worst)

        # Best path to every position, by distance from the word's start. Edges
        # of one distance end at different places, so one assignment serves all.
        best = np.full(len(text) + 1, -np.inf, np.float32)
        came, by = np.zeros(len(text) + 1, np.int64), np.full(len(text) + 1, -1, np.int64)
        best[first] = 0
        place = begin - first[word_of[begin]]
        order = np.argsort(place, kind="stable")
        begin, end, piece, score = begin[order], end[order], piece[order], score[order]
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(begin)]):
            total = best[begin[a:b]] + score[a:b]
            better = total > best[end[a:b]]
            to = end[a:b][better]
            best[to], came[to], by[to] = total[better], begin[a:b][better], piece[a:b][better]

        # Back from every word's end, one piece of each word at a time.
        at, who, steps = first + sizes, np.arange(len(raw)), []
        while len(at):
            more = at > first[who]
            at, who = at[more], who[more]
            steps.append((who, by[at], came[at], at))
            at = came[at]
        who, ids, a, b = (np.concatenate(x[::-1]) for x in zip(*steps))
        order = np.argsort(who, kind="stable")
        who, ids, a, b = who[order], ids[order], a[order], b[order]
        if (ids < 0).any():
            who, ids = self._spell(who, ids, a, b, text)
        ends = np.searchsorted(who, np.arange(len(raw)), "right").tolist()
        packed, start = ids.astype(np.int32).tobytes(), 0
        for word, stop in zip(words, ends):
            self.known[word] = packed[4 * start:4 * stop]
            start = stop

    def _spell(self, who: np.ndarray, ids: np.ndarray, a: np.ndarray, b: np.ndarray, text: np.ndarray):
        """Replace unknown characters by their bytes' pieces, or by the unknown piece."""
        v = self.vocabulary
        spelt = [[i] if i >= 0 else [v.byte_ids[x] for x in text[p:q].tolist()] if v.byte_ids else [v.unknown]
                 for i, p, q in zip(ids.tolist(), a.tolist(), b.tolist())]
        return np.repeat(who, [len(s) for s in spelt]), np.array([i for s in spelt for i in s], np.int64)


_MODELS: dict[str, Unigram] = {}


def unigram(vocabulary: Vocabulary) -> Unigram:
    """A new encoder; building the trie takes about a second."""
    v = vocabulary
    return Unigram(v, double_array({p.encode(): i for i, (p, u) in enumerate(zip(v.pieces, v.usable)) if u}))


def add_pieces(docs: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids", decoded: str | None = None,
               carry: list[str] | None = None) -> DataFrame:
    """Add the piece ids of ``text`` and, if ``decoded`` names a column, the text decoded from them.

    Null and empty texts have no pieces and decode to an empty text. Decoding
    gives back every text exactly, but for the space mark itself, which
    becomes a space. Repeated rows each get their result; columns with the new
    names are replaced.
    """
    model = unigram(read_vocabulary(model_path))
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.trie))  # its size is the vocabulary's
    name = uuid.uuid4().hex

    def make():
        if name not in _MODELS:  # tasks of one worker share what it remembers
            _MODELS.clear()
            _MODELS[name] = Unigram(*shared.value)
        coder = _MODELS[name]

        def compute(texts: list[str | None]):
            found = coder.encode([t or "" for t in texts])
            return (found, [coder.decode(x) for x in found]) if decoded else (found,)

        return compute

    new = [(ids, T.ArrayType(T.IntegerType()))] + ([(decoded, T.StringType())] if decoded else [])
    return append_columns(docs, new, make, [text], carry)
