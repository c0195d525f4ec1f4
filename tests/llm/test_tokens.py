"""Token ids, counts and shards against the tokenizer libraries themselves."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from payscope.llm.encoder import Encoder, read_tokenizer
from payscope.llm.storage import new_folder
from payscope.llm.token_counts import add_token_counts, count_tokens
from payscope.llm.token_shards import read_token_shards, write_token_shards
from payscope.llm.unigram import SPACE, add_pieces, read_vocabulary, unigram
from payscope.llm.wavelet import WaveletShard, write_wavelet

TEXTS = ["", None, " ", "a", "Hello world, it's  two spaces", "tab\there\n\n new line \n", "x<|endoftext|>y <|endoftext|>",
         "don't we're I'll", "é ü ß z 　 q", "日本語 テキスト 🙂🙂", "1234 56a7 __ $$$ a\x1cb", "end space ", "a\r\nb", "\x00 zero"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def bpe() -> Encoder:
    return Encoder(read_tokenizer(tokenizer("byte_bpe_50k.json")))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    enc = Encoder(read_tokenizer(tokenizer(name)), most_parts=20)  # few, so remembered words are dropped on the way
    texts = [t for t in TEXTS if t is not None]
    want = [enc.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [x.tolist() for x in enc.ids(texts)] == want


def test_ids_of_mixed_signs_equal_the_library(bpe):
    rng = np.random.default_rng(5)
    signs = ["we're", " ", "  ", "\n", "'", "s", "<|endoftext|>", "word", "9", "!!", "\t", " a", "é", "\u3000", "\xa0", "“", "\x1c", "日本", ", "]
    for n in range(200):
        texts = ["".join(rng.choice(signs if n % 2 else signs[:6] + signs[7:], rng.integers(0, 25))) for _ in range(10)]
        want = [e.ids for e in bpe.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [x.tolist() for x in bpe.ids(pa.array(["left out", *texts]).slice(1))] == want
    # White space at the end of one part must not run into white space at the start of another.
    texts = [f"{x},{a}{y}{b}{z}" for x in "kq" for a in ("\n", "\n\n", "\t") for y in (" v", " w") for b in (" \n", " \n\n", "  \t") for z in "xy"]
    want = [e.ids for e in bpe.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in Encoder(read_tokenizer(tokenizer("byte_bpe_50k.json"))).ids(texts)] == want


def test_a_word_is_encoded_once_whatever_sign_follows():
    enc = Encoder(read_tokenizer(tokenizer("byte_bpe_50k.json")))
    enc.ids([f" word{sign}" for sign in ["", ".", ",", "!", "\n", "'s", " word"]])
    assert [p for p in enc.known if "word" in p] == [" word"]
    enc.ids(["é" * 1000])
    assert max(map(len, enc.known)) < 1000  # long parts seldom recur, so they are not remembered


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_counts_equal_whole_counts(name):
    enc = Encoder(read_tokenizer(tokenizer(name)))
    rng = np.random.default_rng(3)
    signs = ["we're", " ", "  ", "\n", "it", "'", "ll", "<|endoftext|>", "word", "9", "!!", "\t", " a", "é"]
    for _ in range(60):
        text = "".join(rng.choice(signs, rng.integers(1, 300)))
        assert count_tokens(enc, text, chunk=60, overlap=8) == len(enc.tokenizer.encode(text, add_special_tokens=False).ids)
    for text in ("a" * 1000, " " * 1000, "ab" * 200 + " " + "c" * 300):  # no boundary for long
        assert count_tokens(enc, text, chunk=60, overlap=8) == len(enc.tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_of_a_table(spark, bpe):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(3, "a", 3), (None, "a", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = add_token_counts(df, tokenizer("byte_bpe_50k.json"), limit=3).collect()
    assert len(got) == len(rows)
    for r in got:
        n = len(bpe.tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((r["text"] or "").encode()), n, n > 3)
    assert add_token_counts(df.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_wavelet_answers_equal_plain_search():
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.3, 150_000).clip(0, 50_000).astype(np.uint32)
    out = io.BytesIO()
    assert write_wavelet(out, ids, [0, 10], [5, None]) == len(out.getvalue())
    shard = WaveletShard(out)
    assert (shard.tokens() == ids).all() and shard.docs == [5, None] and shard.starts.tolist() == [0, 10]
    for i in [0, 65_535, 65_536, 149_999, *rng.integers(0, 150_000, 20).tolist()]:
        assert shard.token(i) == ids[i]
    for token in (1, 2, 17, 50_000, 49_999, 1 << 20):
        places = np.flatnonzero(ids == token)
        assert shard.count(token) == len(places)
        assert shard.count(token, 70_000, 140_000) == ((places >= 70_000) & (places < 140_000)).sum()
        for n in {0, len(places) // 2, max(0, len(places) - 1)}:
            assert shard.find(token, n) == (places[n] if n < len(places) else -1)
    for few in ([], [0, 0, 0]):
        out = io.BytesIO()
        write_wavelet(out, np.array(few, np.uint32), [], [])
        assert WaveletShard(out).tokens().tolist() == few


def test_shards_hold_all_ids_in_order(spark, bpe):
    rows = [(40 - i, t) for i, t in enumerate(TEXTS)] + [(7, "same key"), (7, "same key too")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = new_folder(spark, "shards-test")
    shards = write_token_shards(df, folder, tokenizer("byte_bpe_50k.json"), shard_tokens=30)
    assert shards.count() > 2
    got = sorted(read_token_shards(shards, folder).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in got] == sorted(k for k, _ in rows)
    start, texts = 0, {}
    for k, t in rows:
        ids = np.array(bpe.tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        texts.setdefault(k, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    for r in got:
        assert r["start"] == start and (r["n_tokens"], r["ids_crc32"]) in texts[r["key"]]
        start += r["n_tokens"]
    folder = new_folder(spark, "shards-test")
    assert read_token_shards(write_token_shards(df.limit(0), folder, tokenizer("byte_bpe_50k.json")), folder).count() == 0


def library_unigram(vocabulary):
    """SentencePiece's own unigram model over the same pieces and scores, as a serialised message."""
    import struct

    import sentencepiece

    def number(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + number(n >> 7)

    def field(key: int, value: bytes | int) -> bytes:
        if isinstance(value, int):
            return number(key << 3) + number(value)
        return number(key << 3 | 2) + number(len(value)) + value

    numbers = set(vocabulary.byte_ids.values())
    pieces = b"".join(field(1, field(1, p.encode()) + number(2 << 3 | 5) + struct.pack("<f", s) + field(
        3, 1 if u else 6 if i in numbers else 2 if i == vocabulary.unknown else 3))
        for i, (p, s, u) in enumerate(zip(vocabulary.pieces, vocabulary.scores, vocabulary.usable)))
    trainer = field(3, 1) + field(35, 1)  # unigram, with byte fallback
    normalizer = field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1)
    return sentencepiece.SentencePieceProcessor(model_proto=pieces + field(2, trainer) + field(3, normalizer))


def test_pieces_equal_the_library_and_decode_exactly(spark):
    path = tokenizer("piece_bpe_32k.model")
    vocabulary = read_vocabulary(path)
    model, library = unigram(vocabulary), library_unigram(vocabulary)
    texts = [t for t in TEXTS if t and "\0" not in t] + ["The quick brown fox jumps over the lazy dog.", "   lead", "naïve café 𝒳"]
    for text, ids in zip(texts, model.encode(texts)):
        want = library.encode(text)
        score = lambda x: sum(float(vocabulary.scores[i]) for i in x)
        assert ids.tolist() == want or abs(score(ids) - score(want)) < 1e-3, text
        assert model.decode(ids) == text
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS + [f"a{SPACE}b"])], "doc_id long, text string")
    for r in add_pieces(df, path, decoded="again").collect():
        assert r["again"] == (r["text"] or "").replace(SPACE, " ")
    assert add_pieces(df.limit(0), path).count() == 0
