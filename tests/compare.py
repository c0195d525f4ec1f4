"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["payment_transactions", "companies", "promotions", "payment_requests", "request_payments", "transaction_export_lines"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat() if not isinstance(v, dt.datetime) else v.isoformat(sep=" ")
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, 0.0, "") if v is None else (1, float(f"{v:.12g}"), "") if isinstance(v, float)
                 else (2, 0.0, str(v)) for v in row)


def normalized(df: pd.DataFrame, columns: list[str], date_columns: set[str] = frozenset()) -> list[tuple]:
    dates = [c in date_columns for c in columns]
    rows = [tuple(v if v is None or not d else v[:10] for v, d in zip((_norm(x) for x in r), dates))
            for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows over the Spark columns; floats within ``rel`` relative error."""
    columns = spark_df.columns
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = normalized(spark_df.toPandas(), columns, dates)
    want = normalized(expected, columns, dates)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{c}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"
