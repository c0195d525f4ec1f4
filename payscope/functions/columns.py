"""Reusable column expressions: party tests, rounding, time differences, binning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_PROMOTION = "no promotion"
UNKNOWN = "unknown"
FROZEN = "AKUN_DIBEKUKAN"
NOT_VALIDATED = "BELUM_VALIDASI"

# Right-closed amount bins (lo, hi]; bin 0 is reserved for amounts of exactly 0.
AMOUNT_BIN_EDGES = [0.0, 1e3, 1e4, 1e5, 1e6, 1e7, 1e8, 1e9, 1e10, 3e10]
# Right-closed pair-frequency bins (lo, hi], numbered from 1.
PAIR_FREQUENCY_EDGES = [0, 5, 10, 20, 30, 40, 50, 100, 150, 200, 250, 300, 350, 1250, 1300]

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400_000_000


def epoch_start() -> Column:
    """1970-01-01 00:00:00 as a zone-less time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_self(buyer: str = "buyer_id", seller: str = "seller_id") -> Column:
    """True when buyer and seller are the same non-null company."""
    return F.coalesce(col(buyer) == col(seller), F.lit(False))


def self_flag(buyer: str = "buyer_id", seller: str = "seller_id") -> Column:
    """1 when buyer equals seller, else 0."""
    return is_self(buyer, seller).cast("int")


def is_promo(promo: str = "dpt_promotion_id") -> Column:
    """A promotion row: any promotion id other than the 'no promotion' sentinel."""
    return F.coalesce(col(promo) != F.lit(NO_PROMOTION), F.lit(False))


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Round halves to even, as floating-point rounding does."""
    return F.bround(col(c), scale)


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Round halves away from zero, as exact-numeric rounding does."""
    return F.round(col(c), scale)


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (zone-less times)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds with fraction."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole 24-hour periods, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def calendar_days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar dates between two times: 23:00 to 01:00 the next day is 1."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the same wall clock, fraction dropped."""
    return F.floor(micros_between(epoch_start(), ts) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def month_text(ts: str | Column) -> Column:
    """yyyy-MM of a zone-less time."""
    return F.date_format(col(ts), "yyyy-MM")


def right_closed_bin(value: str | Column, edges: Sequence[float], zero_bin: bool = False) -> Column:
    """Index of the (lo, hi] bin holding ``value``; bins count from 1.

    With ``zero_bin`` an exact 0 gets index 0. Values outside every bin get null.
    """
    v = col(value)
    expr = None
    if zero_bin:
        expr = F.when(v == F.lit(0), F.lit(0))
    for i in range(1, len(edges)):
        cond = (v > F.lit(edges[i - 1])) & (v <= F.lit(edges[i]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, with null equal to null."""
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & a.eqNullSafe(b)
    return out


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df`` as constants.

    The aggregate runs as its own job and only its single row (a few scalars,
    whatever the data size) reaches the driver; the values enter the plan as
    literals, so no join is needed and filters on them stay inside codegen.
    An empty ``one_row`` gives an empty result, like a join would.
    """
    rows = one_row.take(2)
    if len(rows) > 1:
        raise ValueError("with_scalars expects a table of at most one row")
    fields = one_row.schema.fields
    if not rows:
        return df.where(F.lit(False)).withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in fields})

    def literal(value, dtype):
        if isinstance(value, dt.datetime):
            return F.lit(value.isoformat(sep=" ")).cast(dtype)
        return F.lit(value).cast(dtype)

    return df.withColumns({f.name: literal(v, f.dataType) for f, v in zip(fields, rows[0])})
