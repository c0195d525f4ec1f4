"""Positions, previous rows and exact quantiles within groups of any size.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a buyer or pair holding a third of the table would run in a single task.
Here the ordering column is cut into slices first, at quantiles of the whole
column. Windows run over (key, slice); a table with one row per key and slice
says how many rows come before each slice. Large groups spread over up to
``MAX_SLICES`` tasks, everything stays in Spark's own operators, which spill to
disk, and a recomputed partition gives the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import epoch_start, micros_between

SEQ = "_seq"
GROUP_SIZE = "_group_size"
MAX_SLICES = 2000
SLICE_ROWS = 1_000_000
# Groups that ``join_groups`` splits: any other holds under a thousandth of all rows.
MAX_LARGE_GROUPS = 1000

_KEY = "_key"
_SLICE = "_slice"
_VALUE = "_value"


def _as_number(df: DataFrame, column: str) -> Column:
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return micros_between(epoch_start(), column).cast("double")
    return F.col(column).cast("double")


def _in_slices(df: DataFrame, column: str, slice_rows: int) -> DataFrame:
    """Add ``_slice``, which never falls as ``column`` rises; nulls are in the first slice.

    The cuts come from a quantile sketch: they decide how evenly the work is
    spread, not the results. At most ``MAX_SLICES`` numbers reach the driver.
    """
    number = _as_number(df, column)
    found = df.agg(F.count(number), F.percentile_approx(number, [i / MAX_SLICES for i in range(1, MAX_SLICES)],
                                                        10 * MAX_SLICES)).first()
    step = max(1, math.ceil(MAX_SLICES * slice_rows / max(found[0], 1)))
    cuts = sorted({x for x in (found[1] or [])[step - 1::step] if math.isfinite(x)}) or [0.0]
    bucketizer = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_number", outputCol=_SLICE,
                            handleInvalid="keep")
    return bucketizer.transform(df.withColumn("_number", F.coalesce(number, F.lit(-math.inf)))).drop("_number")


def _slice_positions(slices: DataFrame) -> DataFrame:
    """Add ``_before``, the rows in earlier slices of the key, and the key's total."""
    earlier = Window.partitionBy(_KEY).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return slices.withColumns({"_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
                               GROUP_SIZE: F.sum("_rows").over(Window.partitionBy(_KEY))})


def sequence_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[str], carry: Sequence[str] = (),
                    carry_prefix: str = "prev_", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``_seq`` (1-based position in the group), ``_group_size`` and previous values.

    ``order`` names columns, all ascending with nulls first, that give a total
    order within each group; the first is a number or a zone-less time. For
    every column ``c`` in ``carry`` the result holds ``{carry_prefix}{c}``, the
    value of the previous row of the same group, null on the group's first row.
    Null group keys form a group of their own.
    """
    previous = {f"{carry_prefix}{c}": c for c in carry}
    # Inside a struct null equals null, so joins keep the groups with null keys.
    rows = _in_slices(df.withColumn(_KEY, F.struct(*group_cols)), order[0], slice_rows)
    last = [(F.max(c) if c == order[0] else F.max(F.struct(*order, F.col(c).alias("_carried")))["_carried"])
            .alias(f"_last_{c}") for c in carry]
    slices = _slice_positions(rows.groupBy(_KEY, _SLICE).agg(F.count(F.lit(1)).alias("_rows"), *last))
    by_slice = Window.partitionBy(_KEY).orderBy(_SLICE)
    slices = slices.select(_KEY, _SLICE, "_before", GROUP_SIZE,
                           *[F.lag(f"_last_{c}").over(by_slice).alias(f"_last_{c}") for c in carry])
    within = Window.partitionBy(_KEY, _SLICE).orderBy(*order)
    numbered = rows.withColumns({"_place": F.row_number().over(within),
                                 **{name: F.lag(c).over(within) for name, c in previous.items()}})
    return numbered.join(slices, [_KEY, _SLICE]).select(
        *df.columns,
        *[F.when(F.col("_place") == 1, F.col(f"_last_{c}")).otherwise(F.col(name)).alias(name)
          for name, c in previous.items()],
        (F.col("_before") + F.col("_place")).alias(SEQ), GROUP_SIZE)


def previous_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[str], previous: str,
                    slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``previous``, the value of the first ``order`` column in the group's row before, and keep one of each set of copies.

    Rows of a group with equal ``order`` columns are copies; they stand side by
    side when the group is in order, so no shuffle of its own is needed to
    drop them. Rows with a null group key are left out. Otherwise as ``sequence_within``.
    """
    group_cols = list(group_cols)
    rows = _in_slices(df.dropna(subset=group_cols), order[0], slice_rows)
    slices = rows.groupBy(*group_cols, _SLICE).agg(F.max(order[0]).alias("_last")).select(
        *group_cols, _SLICE, F.lag("_last").over(Window.partitionBy(*group_cols).orderBy(_SLICE)).alias("_last"))
    before = F.lag(F.struct(*order)).over(Window.partitionBy(*group_cols, _SLICE).orderBy(*order))
    kept = rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*order)))
    return merge_join(kept, slices, [*group_cols, _SLICE]).select(
        *df.columns, F.when(F.col("_before").isNull(), F.col("_last")).otherwise(F.col(f"_before.{order[0]}")).alias(previous))


def _counted_values(df: DataFrame, group_cols: Sequence[str], value: str,
                    slice_rows: int) -> tuple[DataFrame, DataFrame]:
    """Rows per group and distinct non-null value, and the positions of the slices they lie in."""
    values = df.select(F.struct(*group_cols).alias(_KEY), F.col(value).alias(_VALUE)).where(F.col(_VALUE).isNotNull())
    sliced = _in_slices(values, _VALUE, slice_rows)
    counts = sliced.groupBy(_KEY, _SLICE, _VALUE).agg(F.count(F.lit(1)).alias("_count"))
    return counts, _slice_positions(sliced.groupBy(_KEY, _SLICE).agg(F.count(F.lit(1)).alias("_rows")))


def large_groups(df: DataFrame, group_cols: Sequence[str], task_rows: int) -> DataFrame:
    """Groups with more than ``task_rows`` rows and their ``_rows``, the largest first; at most ``MAX_LARGE_GROUPS``."""
    return (df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > task_rows).orderBy(F.col("_rows").desc(), *group_cols).limit(MAX_LARGE_GROUPS))


def with_group_quantiles(df: DataFrame, group_cols: Sequence[str], values: dict[str, str], probs: dict[str, float]) -> DataFrame:
    """Add the quantiles ``group_quantiles`` finds to every row, for groups that fit into one task.

    ``values`` maps columns to the prefix of their new columns ``{prefix}_n`` and
    ``{prefix}_{name}``. Everything happens in windows over the same groups, so
    rows that are already dealt by group are not shuffled again.
    """
    group = Window.partitionBy(*group_cols)
    out = df.withColumns({f"_place_{p}": F.row_number().over(group.orderBy(F.col(v).asc_nulls_last())) for v, p in values.items()})
    out = out.withColumns({f"{p}_n": F.count(v).over(group) for v, p in values.items()})
    found, quantiles = {}, {}
    for v, p in values.items():
        for name, prob in probs.items():
            place = (F.col(f"{p}_n") - 1).cast("double") * F.lit(float(prob))
            for i, side in ((1, "lo"), (2, "hi")):
                found[f"_{side}_{p}_{name}"] = F.max(F.when(F.col(f"_place_{p}") == F.floor(place) + i, F.col(v))).over(group)
            lo, hi, part = F.col(f"_lo_{p}_{name}"), F.col(f"_hi_{p}_{name}"), place - F.floor(place)
            quantiles[f"{p}_{name}"] = F.when(part == 0, lo).otherwise(lo + (hi - lo) * part)
    return out.withColumns(found).withColumns(quantiles).select(*df.columns, *[f"{p}_n" for p in values.values()], *quantiles)


def _with_last_position(counts: DataFrame, slices: DataFrame) -> DataFrame:
    """Add ``_end``, the position of each value's last row within its group."""
    up_to = Window.partitionBy(_KEY, _SLICE).orderBy(_VALUE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.join(slices, [_KEY, _SLICE]).withColumn("_end", F.col("_before") + F.sum("_count").over(up_to))


def group_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: dict[str, float],
                    count_name: str = "n", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group, nulls ignored.

    For the n sorted values v0..v(n-1) of a group, quantile p lies at position
    p*(n-1), between its two neighbours. One row per group with at least one
    value: the group keys, ``count_name`` and one column per entry of ``probs``.
    Equal values are counted before they are ordered, and only slices that hold
    a wanted position are ordered at all.
    """
    counts, slices = _counted_values(df, group_cols, value, slice_rows)
    place = {name: (F.col(GROUP_SIZE) - 1).cast("double") * F.lit(float(p)) for name, p in probs.items()}
    wanted = [F.floor(p) + i for p in place.values() for i in (1, 2)]
    holds = [(r > F.col("_before")) & (r <= F.col("_before") + F.col("_rows")) for r in wanted]
    values = _with_last_position(counts, slices.where(F.array_contains(F.array(*holds), True)))

    def value_at(position: Column) -> Column:
        here = (position <= F.col("_end")) & (position > F.col("_end") - F.col("_count"))
        return F.max(F.when(here, F.col(_VALUE)))

    found = values.groupBy(_KEY).agg(
        F.max(GROUP_SIZE).alias(count_name),
        *[c for name, p in place.items() for c in (value_at(F.floor(p) + 1).alias(f"_lo_{name}"),
                                                   value_at(F.floor(p) + 2).alias(f"_hi_{name}"),
                                                   F.max(p - F.floor(p)).alias(f"_part_{name}"))])
    return found.select(f"{_KEY}.*", count_name, *[
        F.when(F.col(f"_part_{name}") == 0, F.col(f"_lo_{name}"))
        .otherwise(F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * F.col(f"_part_{name}"))
        .alias(name) for name in probs])


def global_quantiles(df: DataFrame, value: str, probs: dict[str, float], count_name: str = "n") -> DataFrame:
    """Exact quantiles over the whole column: one row, with nulls and a count of 0 where there are no values."""
    keyed = df.select(F.lit(0).alias("_all"), F.col(value))
    found = group_quantiles(keyed, ["_all"], value, probs, count_name)
    return found.agg(F.coalesce(F.max(count_name), F.lit(0)).alias(count_name), *[F.max(c).alias(c) for c in probs])


def value_ranks(df: DataFrame, value: str, rank: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every distinct non-null value with ``rank``: 1 + the number of rows with a strictly larger one."""
    counts, slices = _counted_values(df.select(F.lit(0).alias("_all"), value), ["_all"], value, slice_rows)
    return _with_last_position(counts, slices).select(
        F.col(_VALUE).alias(value), (F.col(GROUP_SIZE) - F.col("_end") + 1).alias(rank))


def merge_join(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data.

    Spark judges by compressed or estimated sizes whether a table is small
    enough to pass through the driver to every task. Exploded or densely packed
    rows take many times that in memory, so both sides are always shuffled.
    """
    return rows.join(groups.hint("merge"), list(keys), how)


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner",
                counted: DataFrame | None = None, task_rows: int = 5_000_000) -> DataFrame:
    """Join ``rows`` with a table of one row per group, spreading the rows of large groups over several tasks.

    Groups with more than ``task_rows`` rows are dealt over several parts, and
    their row in ``groups`` is repeated for each part. The table of large groups
    is broadcast: it has at most ``MAX_LARGE_GROUPS`` rows. ``counted`` may name
    a cheaper table with the same keys to count the groups in.
    """
    keys = list(keys)
    large = large_groups(rows if counted is None else counted, keys, task_rows).select(
        *keys, F.ceil(F.col("_rows") / task_rows).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (rows.join(F.broadcast(large), keys, "left")
             .withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("_parts"))
    copies = (groups.join(F.broadcast(large), keys, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return merge_join(dealt, copies, [*keys, "_part"], how).drop("_part")


def recent_counts(df: DataFrame, group_cols: Sequence[str], time: str, span: int, recent: str = "recent",
                  earlier: str | None = None, first: str | None = None) -> DataFrame:
    """Add ``recent``: the group's rows later than ``time`` - ``span`` microseconds and no later than ``time``.

    ``earlier`` may name a column for the group's rows at or before that span,
    and ``first`` one for the group's earliest time. Null keys form groups of
    their own. Time is cut into slices as long as the span, so a row counts in
    its own slice from its time on, and in the next one until the span is
    over. A group of any size spreads over its slices, and the counts are
    running sums, which cost the same however many rows a span holds.
    """
    at = micros_between(epoch_start(), time)
    own = F.floor(at / F.lit(span)).cast("long")
    events = F.array(F.struct(F.lit(0).alias("over"), own.alias("slice"), at.alias("at")),
                     F.struct(F.lit(1).alias("over"), (own + 1).alias("slice"), (at + span).alias("at")))
    # The end of a span needs none of its row's other values.
    others = [c for c in df.columns if c not in group_cols]
    rows = df.withColumn("_event", F.explode(events)).select(
        *[F.when(F.col("_event.over") == 0, F.col(c)).alias(c) for c in others], F.struct(*group_cols).alias(_KEY),
        F.col("_event.slice").alias(_SLICE), F.col("_event.over").alias("_over"), F.col("_event.at").alias("_at"))
    in_slice = Window.partitionBy(_KEY, _SLICE)
    so_far = in_slice.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"_ended": F.sum("_over").over(so_far), "_begun": F.sum(1 - F.col("_over")).over(so_far),
                             "_carried": F.sum("_over").over(in_slice)}).where(F.col("_over") == 0)
    out = {recent: F.col("_begun") + F.col("_carried") - F.col("_ended")}
    if earlier or first:
        # One row per group and slice: as many as spans fit into the time that the table covers.
        by_slice = Window.partitionBy(_KEY).orderBy(_SLICE).rangeBetween(Window.unboundedPreceding, -2)
        slices = (df.select(F.struct(*group_cols).alias(_KEY), own.alias(_SLICE), time).groupBy(_KEY, _SLICE)
                  .agg(F.count(F.lit(1)).alias("_rows"), F.min(time).alias("_first"))
                  .select(_KEY, _SLICE, F.coalesce(F.sum("_rows").over(by_slice), F.lit(0)).alias("_before"),
                          F.min("_first").over(Window.partitionBy(_KEY)).alias("_first")))
        rows = rows.join(slices, [_KEY, _SLICE])
        out |= {earlier: F.col("_before") + F.col("_ended")} if earlier else {}
        out |= {first: F.col("_first")} if first else {}
    return rows.select(*[F.col(c if c in others else f"{_KEY}.{c}") for c in df.columns], *[c.alias(name) for name, c in out.items()])
