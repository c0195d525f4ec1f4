"""Parsing raw CSV payment export lines into typed payment rows plus a quarantine.

Export files arrive as lines (``file_name``, ``line_number``, ``line``). Line 1
of a file is its header; empty lines and lines equal to the header are not
records. A record splits on commas outside double quotes; a quoted field
loses its quotes and a doubled quote inside it stands for one quote. Every
check is a column expression, so parsing stays in whole-stage codegen and
needs no Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.sources.tables import PAYMENT_COLUMNS

# Header of the standard export: the nine payment columns in order.
EXPORT_HEADER = ",".join(PAYMENT_COLUMNS)

# Stands for a comma outside quotes; a line holds no line break of its own.
_BREAK = "\n"
_INTEGER = "^[+-]?[0-9]+$"
_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"

VALID_COLUMNS = ["file_name", "line_number", *PAYMENT_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_number", "line", "reason"]


def _integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def _time(text: Column) -> Column:
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def _split_fields(line: Column) -> Column:
    """The line cut at commas outside quotes; every other part between quotes lies outside them."""
    parts = F.transform(F.split(line, '"', -1),
                        lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_BREAK))).otherwise(p))
    return F.split(F.array_join(parts, '"'), _BREAK, -1)


def _inside(field: Column) -> Column:
    """A field without its first and last character."""
    return F.substring(field, F.lit(2), F.length(field) - 2)


def _is_quoted(field: Column) -> Column:
    """The field stands in quotes, and quotes inside it are doubled."""
    rest = F.replace(_inside(field), F.lit('""'), F.lit(""))
    return (F.length(field) >= 2) & field.startswith('"') & field.endswith('"') & ~rest.contains('"')


def mark_records(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Keep record lines: not empty and not equal to their file's header.

    ``headers`` holds (``file_name``, ``header``). Without it headers stay in,
    as a stream may bring line 1 after its repeats; ``without_headers`` drops
    them later.
    """
    rows = lines.where(F.col("line") != "")
    if headers is None:
        return rows
    return (rows.join(headers, "file_name", "left")
            .where(F.col("header").isNull() | (F.col("line") != F.col("header")))
            .drop("header"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of every file as (``file_name``, ``header``)."""
    return lines.where(F.col("line_number") == 1).select("file_name", F.col("line").alias("header"))


def without_headers(rows: DataFrame, *others: DataFrame) -> DataFrame:
    """Parsed ``rows`` (with their ``line``) but for headers; line 1 of a file may be among them or in one of ``others``."""
    headers = reduce(DataFrame.unionByName, [file_headers(r) for r in (rows, *others)])
    return mark_records(rows, headers)


def parse_export_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every record line with typed payment columns and ``reason``, null when the record is valid.

    Reasons, first failing check wins: unbalanced quotes, field count, quoting, missing dpt_id,
    missing created time, then the first field that does not parse.
    """
    records = mark_records(lines, headers)
    parts = records.select("file_name", "line_number", "line",
                           _split_fields(F.col("line")).alias("_fields"))
    n_fields = F.size("_fields")
    raw = {name: F.get(F.col("_fields"), i) for i, name in enumerate(PAYMENT_COLUMNS)}
    quoted_ok = F.forall("_fields", lambda f: _is_quoted(f) | ~f.contains('"'))

    def clean(r: Column) -> Column:
        inner = F.replace(_inside(r), F.lit('""'), F.lit('"'))
        t = F.when(_is_quoted(r), inner).otherwise(r)
        return F.when(t == "", F.lit(None).cast("string")).otherwise(t)

    text = {name: clean(r) for name, r in raw.items()}
    typed = {
        "dpt_id": text["dpt_id"],
        "buyer_id": _integer(text["buyer_id"]),
        "seller_id": _integer(text["seller_id"]),
        "transaction_amount": _decimal(text["transaction_amount"]),
        "payment_method_name": text["payment_method_name"],
        "payment_provider_name": text["payment_provider_name"],
        "transaction_created_datetime": _time(text["transaction_created_datetime"]),
        "transaction_updated_datetime": _time(text["transaction_updated_datetime"]),
        "dpt_promotion_id": text["dpt_promotion_id"],
    }
    out = parts.select("file_name", "line_number", "line", "_fields",
                       *[text[c].alias(f"_t_{c}") for c in PAYMENT_COLUMNS],
                       *[typed[c].alias(c) for c in PAYMENT_COLUMNS])
    out = out.withColumn("_n", n_fields).withColumn("_q", quoted_ok)

    def bad(name: str) -> Column:
        return F.col(f"_t_{name}").isNotNull() & F.col(name).isNull()

    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    reason = (F.when(quotes % 2 == 1, F.lit("malformed quoting"))
              .when(F.col("_n") != len(PAYMENT_COLUMNS), F.format_string("expected 9 fields, found %d", F.col("_n")))
              .when(~F.col("_q"), F.lit("malformed quoting"))
              .when(F.col("_t_dpt_id").isNull(), F.lit("missing dpt_id"))
              .when(F.col("_t_transaction_created_datetime").isNull(), F.lit("missing transaction_created_datetime")))
    for name in ("buyer_id", "seller_id", "transaction_amount",
                 "transaction_created_datetime", "transaction_updated_datetime"):
        reason = reason.when(bad(name), F.lit(f"invalid {name}"))
    return out.select("file_name", "line_number", "line", *PAYMENT_COLUMNS, reason.alias("reason"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid records."""
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """File, line number, raw text and reason of every invalid record."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
