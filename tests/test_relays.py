"""Money passed on within a day, against a plain queue of receipts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from payscope.operators.relays import pass_through_accounts

DAY = timedelta(days=1)


def passed_on(rows, company):
    """Each payment takes the oldest usable receipts first."""
    left = [[t, x] for b, s, x, t in sorted(rows, key=lambda r: r[3]) if s == company]
    total = 0.0
    for t, x in sorted((t, x) for b, s, x, t in rows if b == company):
        for receipt in left:
            if t - DAY <= receipt[0] < t:
                part = min(x, receipt[1])
                receipt[1], x, total = receipt[1] - part, x - part, total + part
    return total


@pytest.mark.parametrize("slice_rows", [10**6, 60])
def test_equals_a_queue_of_receipts(spark, slice_rows):
    rng = random.Random(6)
    start = datetime(2024, 1, 1)
    rows = []
    for _ in range(900):
        a, b = rng.sample([1, 1, 1, *range(2, 12)], 2)  # company 1 is on most sides
        if a != b:
            rows.append((a, b, float(rng.randrange(1, 50)), start + timedelta(hours=6 * rng.randrange(4 * 60))))
    odd = [(1, 1, 5.0, start), (None, 1, 5.0, start), (2, None, 5.0, start), (2, 3, None, start), (2, 3, -4.0, start), (2, 3, 0.0, start)]
    table = spark.createDataFrame(rows + odd, "buyer_id long, seller_id long, transaction_amount double, transaction_created_datetime timestamp_ntz")
    got = {r["company_id"]: r for r in pass_through_accounts(table, above_pct=-1.0, slice_rows=slice_rows).collect() if r["received_count"]}
    assert set(got) == {s for _, s, _, _ in rows}
    for company, r in got.items():
        received = [x for _, s, x, _ in rows if s == company]
        assert (r["received_count"], r["received_amount"]) == (len(received), sum(received))
        assert r["passed_on_amount"] == pytest.approx(passed_on(rows, company))
    assert 0 < pass_through_accounts(table, slice_rows=slice_rows).count() < len(got)
    assert pass_through_accounts(table.limit(0)).count() == 0
