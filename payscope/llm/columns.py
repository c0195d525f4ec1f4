"""Add columns that Python computes from a table's rows, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from payscope.session import share_package

ROWS_AT_ONCE = 500
BYTES_AT_ONCE = 4_000_000


def quoted(name: str) -> str:
    """A column name that may hold dots or other signs, safe for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def map_batches(df: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` for functions that use this package, which the executors get if they lack it."""
    share_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, texts: Sequence[int], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Parts of at most ``rows`` rows whose ``texts`` columns hold about ``BYTES_AT_ONCE`` bytes, or one longer row."""
    sizes = np.zeros(batch.num_rows, np.int64)
    for i in texts:
        if pa.types.is_string(batch.column(i).type) or pa.types.is_large_string(batch.column(i).type):
            sizes += pc.fill_null(pc.binary_length(batch.column(i)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right"))))
        yield batch.slice(start, stop - start)
        start = stop


def append_columns(df: DataFrame, new: Sequence[tuple[str, T.DataType]], make: Callable[[], Callable],
                   inputs: Sequence[str], carry: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns ``new``, computed from the columns ``inputs``.

    ``make`` runs once per task and returns a function that takes one list per
    input column and returns one list or Arrow array per new column. ``carry``
    names the columns to keep (default: all). A new column replaces one of the
    same name. Rows pass in small ``slices``, so a task holds few texts at a time.
    """
    made = {name.lower() for name, _ in new}
    kept = [f for f in df.schema.fields
            if f.name.lower() not in made and (carry is None or f.name in carry)]
    places = {f.name: i for i, f in enumerate(kept)}
    extra = [c for c in inputs if c not in places]
    places |= {c: len(kept) + i for i, c in enumerate(extra)}
    source = df.select(*[F.col(quoted(c)).alias(f"c{i}") for c, i in places.items()])
    read = [places[c] for c in inputs]
    names = [f.name for f in kept] + [name for name, _ in new]
    types = [to_arrow_type(kind) for _, kind in new]
    n_kept = len(kept)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, read):
                values = compute(*[part.column(i).to_pylist() for i in read])
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(n_kept)] + arrays, names=names)

    schema = T.StructType([*kept, *[T.StructField(name, kind) for name, kind in new]])
    return map_batches(source, run, schema)
