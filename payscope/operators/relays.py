"""Accounts that only relay money: how much of what a company receives it pays on within a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import MICROS_PER_DAY, epoch_start, micros_between, pct
from payscope.operators.ordered import SLICE_ROWS, _in_slices
from payscope.sources.tables import step_table

INFINITY = float("inf")


def _fold(start: Column, step, finish) -> Column:
    return F.aggregate("events", start, step, finish)


def pass_through_accounts(tx: DataFrame, span: int = MICROS_PER_DAY, above_pct: float = 50.0, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Companies that pay on more than ``above_pct`` percent of the money they receive, later than the receipt but within ``span``.

    Payments take the oldest money that is not too old, which matches the
    most. The state is one number x: how much of all money received so far is
    paid on or too old. A receipt that gets too old lifts x to at least all
    money that old; a payment of a lifts x by a, at most to all money received.
    A run of such steps turns any x into min(max(x + s, lo), hi). So a busy
    company's history is cut into slices of time: each gives its s, lo and hi,
    these give every slice's first x, and then all slices are matched side by
    side. Self-payments, unknown parties and amounts that are not above 0 are
    left out.
    """
    at = micros_between(epoch_start(), "transaction_created_datetime")
    amount, none = F.col("transaction_amount"), F.lit(0.0)

    def event(company: str, time: Column, kind: int, received: Column, old: Column, paid: Column) -> Column:
        return F.struct(F.col(company).alias("company_id"), time.alias("at"), F.lit(kind).alias("kind"),
                        received.alias("received"), old.alias("old"), paid.alias("paid"))

    # At equal times payments come first: they cannot use that receipt, and can still use money that is just getting too old.
    events = tx.where((F.col("buyer_id") != F.col("seller_id")) & (amount > 0)).select(F.explode(F.array(
        event("seller_id", at, 1, amount, none, none), event("seller_id", at + span, 1, none, amount, none),
        event("buyer_id", at, 0, none, none, amount))).alias("e")).select("e.*")
    earlier = Window.partitionBy("company_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (_in_slices(events, "at", slice_rows).groupBy("company_id", "_slice")
              .agg(F.array_sort(F.collect_list(F.struct("at", "kind", "received", "old", "paid"))).alias("events"),
                   F.sum("received").alias("_received"), F.sum("old").alias("_old"), F.count_if(F.col("received") > 0).alias("_receipts")))
    slices = step_table(slices.withColumns({"_received_before": F.coalesce(F.sum("_received").over(earlier), none),
                                            "_old_before": F.coalesce(F.sum("_old").over(earlier), none)}))

    def totals(state: Column, e: Column) -> tuple[Column, Column]:
        return state["received"] + e["received"], state["old"] + e["old"]

    def compose(state: Column, e: Column) -> Column:
        received, old = totals(state, e)
        return F.struct(received.alias("received"), old.alias("old"), (state["s"] + e["paid"]).alias("s"), *[
            F.when(e["kind"] == 0, F.least(state[c] + e["paid"], received)).otherwise(F.greatest(state[c], old)).alias(c) for c in ("lo", "hi")])

    before = F.col("_received_before").alias("received"), F.col("_old_before").alias("old")
    maps = slices.select("company_id", "_slice", _fold(
        F.struct(*before, none.alias("s"), F.lit(-INFINITY).alias("lo"), F.lit(INFINITY).alias("hi")), compose, lambda x: x).alias("m"))

    def walk(state: Column, m: Column) -> Column:
        x = F.least(F.greatest(state["x"] + m["s"], m["lo"]), m["hi"])
        return F.struct(x.alias("x"), F.concat(state["starts"], F.array(F.struct(m["_slice"].alias("_slice"), state["x"].alias("x")))).alias("starts"))

    # One entry per slice of a company, of which there is a fixed number at most.
    runs = maps.groupBy("company_id").agg(F.array_sort(F.collect_list(F.struct("_slice", "m.s", "m.lo", "m.hi"))).alias("events"))
    starts = runs.select("company_id", F.explode(_fold(
        F.struct(none.alias("x"), F.array().cast("array<struct<_slice:double,x:double>>").alias("starts")), walk, lambda s: s["starts"])).alias("r")).select(
        "company_id", "r._slice", F.col("r.x").alias("_x"))

    def match(state: Column, e: Column) -> Column:
        received, old = totals(state, e)
        passed = F.when(e["kind"] == 0, F.least(e["paid"], received - state["x"])).otherwise(0.0)
        return F.struct(received.alias("received"), old.alias("old"), F.greatest(state["x"] + passed, F.when(e["kind"] == 1, old).otherwise(-INFINITY)).alias("x"),
                        (state["passed"] + passed).alias("passed"))

    matched = slices.join(starts, ["company_id", "_slice"]).select("company_id", "_receipts", "_received", _fold(
        F.struct(*before, F.col("_x").alias("x"), none.alias("passed")), match, lambda s: s["passed"]).alias("_passed"))
    return (matched.groupBy("company_id").agg(F.sum("_receipts").alias("received_count"), F.sum("_received").alias("received_amount"),
                                              F.sum("_passed").alias("passed_on_amount"))
            .withColumn("passed_on_pct", pct("passed_on_amount", "received_amount")).where(F.col("passed_on_pct") > above_pct))
