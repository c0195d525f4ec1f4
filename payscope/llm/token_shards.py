"""Write a corpus as token-id shards in document order, and read them back."""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.columns import map_batches, quoted, slices
from payscope.llm.encoder import encoder, read_tokenizer
from payscope.llm.storage import open_folder, stored
from payscope.llm.wavelet import WaveletShard, write_wavelet

SHARD_TOKENS = 1 << 22


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, key: str = "doc_id",
                       text: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending ``key`` order to ``folder``.

    Returns the list of shards: ``file``, ``first_token`` (ids of all shards
    before it) and ``n_tokens``. Null texts count as empty. Null keys come
    first; rows with equal keys are ordered by a hash of their text and may
    be split over shards, so no key is too frequent for one task. A task that
    is run again writes new files; the list names only those of the task that
    succeeded.
    """
    spec = read_tokenizer(tokenizer_path)
    order = ["key", "tie"]
    rows = (docs.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
            .withColumn("tie", F.xxhash64("text")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, (system, path) = encoder(spec), open_folder(folder)
        end = np.array([end_id], np.uint32).tobytes()
        held: list[bytes] = []
        keys: list[int | None] = []
        starts, size, first_tie = [], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"tokens-{uuid.uuid4().hex}.wvm"
            with system.open_output_stream(f"{path}/{name}") as out:
                write_wavelet(out, np.frombuffer(b"".join(held), np.uint32), starts, keys)
            return pa.RecordBatch.from_pydict({"file": [name], "key": pa.array([keys[0]], pa.int64()),
                                               "tie": pa.array([first_tie], pa.int64()), "n_tokens": pa.array([size], pa.int64())})

        for batch in batches:
            for part in slices(batch, [1], rows=batch.num_rows):  # many texts at once share more words
                for k, ids, tie in zip(part.column(0).to_pylist(), enc.ids(part.column(1)), part.column(2).to_pylist()):
                    if size >= shard_tokens:
                        yield flush()
                        held, keys, starts, size = [], [], [], 0
                    if not keys:
                        first_tie = tie
                    keys.append(k)
                    starts.append(size)
                    held += [ids.tobytes(), end]
                    size += len(ids) + 1
        if keys:
            yield flush()

    shards = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .transform(map_batches, write, "file string, key long, tie long, n_tokens long"))
    shards = stored(shards, f"{folder}/written")
    # One row per few million tokens, so this ordering fits one task.
    before = Window.orderBy("key", "tie", "file").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"), "n_tokens")


def read_token_shards(shards: DataFrame, folder: str) -> DataFrame:
    """One row per document of the shards: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(f"{path}/{name}") as f:
                    shard = WaveletShard(io.BytesIO(f.read()))
                raw = memoryview(shard.tokens().astype("<u4").tobytes())
                ends = np.append(shard.starts[1:], shard.n)
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(shard.starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(shard.docs, pa.int64()), "start": pa.array(shard.starts + first),
                    "n_tokens": pa.array(ends - shard.starts), "ids_crc32": pa.array(sums, pa.int64())})

    n = max(1, int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (shards.select("file", "first_token").repartition(n)
            .transform(map_batches, read, "key long, start long, n_tokens long, ids_crc32 long"))
