"""Export-line parsing: quoting, field checks and quarantine reasons on hand-made lines."""

from __future__ import annotations

from payscope.sources import exports
from payscope.sources.tables import EXPORT_LINE_SCHEMA

HEADER = exports.EXPORT_HEADER

# Made-up export lines for the test, some deliberately broken.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, 'p1,1,2,10.5,VA,"Bank ""Tirta"", Tbk",2024-01-02 03:04:05,2024-01-02 03:04:05.123456,PRM-1'),
    ("a.csv", 3, ""),
    ("a.csv", 4, HEADER),
    ("a.csv", 5, "p2,,2,-1.5e3,VA,B,2024-02-29 00:00:00,2024-02-29 00:00:01.5,"),
    ("a.csv", 6, "p3,1,2,10,VA,B,2023-02-29 00:00:00,,"),
    ("a.csv", 7, "p4,1,2,10,VA,B,2024-01-01 00:00:00"),
    ("a.csv", 8, ",1,2,10,VA,B,2024-01-01 00:00:00,,"),
    ("a.csv", 9, "p5,x1,2,10,VA,B,2024-01-01 00:00:00,,"),
    ("a.csv", 10, "p6,1,99999999999999999999,10,VA,B,2024-01-01 00:00:00,,"),
    ("a.csv", 11, "p7,1,2,1.2.3,VA,B,2024-01-01 00:00:00,,"),
    ("a.csv", 12, 'p8,1,2,10,V"A,B,2024-01-01 00:00:00,,'),
    ("a.csv", 13, "p9,1,2,10,VA,B,,,"),
    ("a.csv", 14, "p10,1,2,10,VA,B,2024-01-01 00:00:00.1234567,,"),
    ("a.csv", 15, " p11 ,+3,2,.5,va, b ,2024-01-01 23:59:59,,x"),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, 'p1,1,2,10.5,VA,"Bank ""Tirta"", Tbk",2024-01-02 03:04:05,2024-01-02 03:04:05.123456,PRM-1'),
]


def test_parse_and_quarantine(spark):
    lines = spark.createDataFrame(LINES, EXPORT_LINE_SCHEMA)
    parsed = exports.parse_export_lines(lines, exports.file_headers(lines)).cache()
    valid = {(r.file_name, r.line_number): r for r in exports.valid_rows(parsed).collect()}
    bad = {(r.file_name, r.line_number): r.reason for r in exports.quarantined_lines(parsed).collect()}

    assert set(valid) == {("a.csv", 2), ("a.csv", 5), ("a.csv", 15), ("b.csv", 2)}
    first = valid[("a.csv", 2)]
    assert first.payment_provider_name == 'Bank "Tirta", Tbk'
    assert str(first.transaction_updated_datetime) == "2024-01-02 03:04:05.123456"
    leap = valid[("a.csv", 5)]
    assert leap.buyer_id is None and leap.transaction_amount == -1500.0 and leap.dpt_promotion_id is None
    spaced = valid[("a.csv", 15)]
    assert spaced.dpt_id == " p11 " and spaced.buyer_id == 3 and spaced.payment_provider_name == " b "

    assert bad == {
        ("a.csv", 6): "invalid transaction_created_datetime",
        ("a.csv", 7): "expected 9 fields, found 7",
        ("a.csv", 8): "missing dpt_id",
        ("a.csv", 9): "invalid buyer_id",
        ("a.csv", 10): "invalid seller_id",
        ("a.csv", 11): "invalid transaction_amount",
        ("a.csv", 12): "malformed quoting",
        ("a.csv", 13): "missing transaction_created_datetime",
        ("a.csv", 14): "invalid transaction_created_datetime",
    }
    # Every non-empty, non-header line is either valid or quarantined, once.
    assert len(valid) + len(bad) == 13
