"""Ordered operators equal window functions, with one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from payscope.operators.ordered import (GROUP_SIZE, SEQ, _counted_values, _in_slices, group_quantiles, join_groups,
                                        previous_within, sequence_within, value_ranks)

from compare import assert_same_rows


def _skewed(spark, n=20000):
    # 60% of rows in group 0, the rest over 500 groups, null keys and tied values included.
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 6, F.lit(0)).when(F.col("id") % 97 == 0, F.lit(None))
         .otherwise(F.col("id") % 500).cast("bigint").alias("g"),
        (F.xxhash64("id") % 1000).cast("double").alias("v"),
        F.col("id").alias("t"))
    return df


def test_sequence_matches_window(spark):
    df = _skewed(spark)
    got = sequence_within(df, ["g"], ["v", "t"], carry=["t"], slice_rows=2000)
    w = Window.partitionBy("g").orderBy("v", "t")
    want = df.select("g", "v", "t", F.lag("t").over(w).alias("prev_t"), F.row_number().over(w).alias(SEQ),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias(GROUP_SIZE))
    assert_same_rows(got.select("g", "v", "t", "prev_t", SEQ, GROUP_SIZE), want.toPandas())


def test_group_quantiles_match_percentile(spark):
    df = _skewed(spark)
    got = group_quantiles(df, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, slice_rows=2000)
    want = df.groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", 0.25).alias("q1"),
                               F.percentile("v", 0.5).alias("median"), F.percentile("v", 0.75).alias("q3"))
    assert_same_rows(got, want.toPandas())


def test_a_large_group_is_spread_over_tasks(spark):
    df = _skewed(spark)
    sizes = (sequence_within(df, ["g"], ["v", "t"], slice_rows=500).repartition(1).count(),
             _in_slices(df, "v", 500).where("g = 0").groupBy("_slice").count().agg(F.max("count")).first()[0])
    assert sizes[0] == df.count() and sizes[1] < 1000


def test_equal_values_give_few_rows_to_order(spark):
    # 90% of the rows hold one value.
    df = spark.range(20000).select(F.lit(1).alias("g"), F.when(F.col("id") % 10 > 0, 5.0).otherwise(F.col("id")).alias("v"))
    counts, _ = _counted_values(df, ["g"], "v", 500)
    assert counts.count() == df.select("v").distinct().count()
    want = df.agg(F.percentile("v", 0.05), F.percentile("v", 0.97)).first()
    assert tuple(group_quantiles(df, ["g"], "v", {"a": 0.05, "b": 0.97}, slice_rows=500).select("a", "b").first()) == tuple(want)


def test_ranks_count_larger_values(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (3.0,), (None,), (2.0,)], "v double")
    assert {tuple(r) for r in value_ranks(df, "v", "r", slice_rows=1).collect()} == {(3.0, 1), (2.0, 3), (1.0, 4)}


def test_join_groups_equals_a_join(spark):
    df = _skewed(spark)
    groups = df.where("g is not null and g != 7").groupBy("g").agg(F.max("v").alias("top"))
    for how in ("inner", "left"):
        got = join_groups(df, groups, ["g"], how, task_rows=1000)
        assert_same_rows(got.select("g", "v", "t", "top"), df.join(groups, "g", how).select("g", "v", "t", "top").toPandas())


def test_group_tables_do_not_pass_through_the_driver(spark):
    rows = spark.range(1000).select((F.col("id") % 50).alias("k"), "id")
    joined = join_groups(rows, rows.groupBy("k").agg(F.max("id").alias("top")), ["k"])
    assert joined.where("top % 50 = k").count() == 1000
    joined.collect()
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_previous_values_ignore_copies(spark):
    df = _skewed(spark).where("g IS NOT NULL").select("g", (F.col("t") % 3000).alias("t"), F.col("v").cast("string").alias("v")).distinct()
    window = Window.partitionBy("g").orderBy("t", "v")
    got = previous_within(df.unionByName(df.where("t % 3 = 0")), ["g"], ["t", "v"], "before", slice_rows=500)
    assert_same_rows(got, df.withColumn("before", F.lag("t").over(window)).toPandas())
