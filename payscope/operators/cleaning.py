"""Cleaning: de-duplication, sentinel filling and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.functions.columns import NO_PROMOTION, UNKNOWN


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row; nulls compare equal to nulls."""
    return df.dropDuplicates()


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls in the named columns by the given values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


PAYMENT_VERSION_KEY = ("dpt_id", "transaction_updated_datetime")


def clean_transactions(payments: DataFrame, version_key: tuple[str, ...] | None = PAYMENT_VERSION_KEY) -> DataFrame:
    """Remove repeated rows, then a null promotion id becomes 'no promotion'.

    Rows equal in ``version_key`` (payment id and update time) are copies of
    one payment version, so keeping one row per key removes exactly the
    whole-row repeats. Keying on two columns lets Spark read and shuffle only
    the columns a job uses instead of all nine; pass ``version_key=None`` for
    data where equal keys may hold different rows. Every other value is kept:
    null parties, zero or extreme amounts and each version of a payment stay,
    because they are the evidence later audits use.
    """
    unique = drop_exact_duplicates(payments) if version_key is None else payments.dropDuplicates(list(version_key))
    return fill_defaults(unique, {"dpt_promotion_id": NO_PROMOTION})


def clean_companies(companies: DataFrame) -> DataFrame:
    """Whole-row de-duplication, then a null company type group becomes 'unknown'."""
    return fill_defaults(drop_exact_duplicates(companies), {"company_type_group": UNKNOWN})


def clean_promotions(promotions: DataFrame) -> DataFrame:
    """De-duplicate, drop id-less rows and set codes and names.

    The 'no promotion' sentinel gets that text as code and name; otherwise a
    missing code or name becomes 'unknown'.
    """
    kept = drop_exact_duplicates(promotions).where(F.col("dpt_promotion_id").isNotNull())
    sentinel = F.col("dpt_promotion_id") == F.lit(NO_PROMOTION)
    return kept.withColumns({
        c: F.when(sentinel, F.lit(NO_PROMOTION)).otherwise(F.coalesce(F.col(c), F.lit(UNKNOWN)))
        for c in ("promotion_code", "promotion_name")
    })


def clean_requests(requests: DataFrame) -> DataFrame:
    """Whole-row de-duplication of payment requests; values stay as stored."""
    return drop_exact_duplicates(requests)


def null_key_rows(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows whose ``key`` is null, showing ``cols``; repeats kept."""
    return df.where(F.col(key).isNull()).select(*cols)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, null included as a value of its own."""
    return df.select(column).distinct()


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark SQL type name, row count and non-null count.

    One aggregation pass per table; the counts are unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counted = df.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
        stack = ", ".join(
            f"'{c}', '{df.schema[c].dataType.simpleString()}', _nn_{i}" for i, c in enumerate(cols))
        parts.append(counted.selectExpr(
            f"'{name}' AS table_name", "_rows AS row_count",
            f"stack({len(cols)}, {stack}) AS (column_name, data_type, non_null_count)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "data_type",
                      F.col("row_count").cast("bigint"), F.col("non_null_count").cast("bigint"))
