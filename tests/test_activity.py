"""Daily summaries against exact counts, and payment levels against every possible split."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from payscope.operators.activity import activity_levels, daily_summaries, level_ends, merged_activity, rolling_activity
from payscope.plans import activity as jobs
from payscope.plans.context import current_payments

START = datetime(2024, 1, 1)


def is_quantile(value, amounts, p):
    amounts, room = sorted(amounts), 0.005 * len(amounts) + 1
    places = [i + 1 for i, a in enumerate(amounts) if a == value]
    return bool(places) and places[0] - room <= p * len(amounts) <= places[-1] + room


def close(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_rolling_activity_is_within_its_stated_error(spark, odd):
    rows = current_payments(spark, odd).toPandas()
    rows["day"] = rows["transaction_created_datetime"].dt.date
    got = {r["transaction_date"]: r for r in jobs.rolling_activity(spark, odd).collect()}
    assert set(got) == set(rows["day"])

    def check(found, first, last):
        part = rows[(rows["day"] >= first) & (rows["day"] <= last)]
        assert found["payment_count"] == len(part) and close(found["active_buyers"], part["buyer_id"].nunique())
        for name, p in (("median_amount", 0.5), ("p99_amount", 0.99)):
            assert is_quantile(found[name], part["transaction_amount"].dropna(), p)

    for day in sorted(got)[::7]:
        check(got[day], day - timedelta(29), day)
    check(jobs.activity_between(spark, odd, "2023-02-10", "2023-09-01").first(), date(2023, 2, 10), date(2023, 9, 1))
    check(jobs.activity_between(spark, odd).first(), date.min, date.max)


def test_days_without_amounts_or_buyers(spark):
    rows = [(None, None, START), (None, None, START), (7, 5.0, START + timedelta(29)), (8, None, START + timedelta(70))]
    summaries = daily_summaries(spark.createDataFrame(rows, "buyer_id long, transaction_amount double, transaction_created_datetime timestamp_ntz"))
    got = [tuple(r)[1:] for r in rolling_activity(summaries).orderBy("transaction_date").collect()]
    assert got == [(2, 0, None, None), (3, 1, 5.0, 5.0), (1, 1, None, None)]
    assert merged_activity(summaries.limit(0)).first()["payment_count"] == 0


def best_split(counts, penalty):
    """Inner borders of the best split, the earliest of equal ones, by trying all."""
    found = []
    for k in range(len(counts)):
        for borders in combinations(range(1, len(counts)), k):
            ends = [0, *borders, len(counts)]
            sums = [(sum(counts[a:b]), b - a) for a, b in zip(ends, ends[1:])]
            found.append((sum(s * math.log(s / w) for s, w in sums if s) - penalty * k, borders))
    top = max(worth for worth, _ in found)
    return list(min(borders for worth, borders in found if worth > top - 1e-9))


@pytest.mark.parametrize("penalty", [1.5, 10.0])
def test_levels_are_the_best_split(penalty):
    rng = np.random.default_rng(3)
    tables = [rng.poisson(rng.choice([0, 1, 5, 30], (60, 3)).repeat(3, axis=1)), rng.integers(0, 40, (40, 9)),
              np.array([[0, 20, 0, 0, 0, 0, 0, 20, 0], [5] * 9, [0, 0, 9, 0, 9, 0, 9, 0, 0]])]  # symmetric: splits tie
    counts = np.concatenate(tables)
    for row, ends in zip(counts, level_ends(counts, penalty)):
        borders, at = [], 0
        while ends[at] < len(row):
            at = ends[at]
            borders.append(at)
        assert borders == best_split(row.tolist(), penalty), row


def test_a_seller_that_wakes_up_and_one_that_never_changes(spark):
    def paid(seller, week, n):
        return [(seller, START + timedelta(days=7 * week, minutes=i)) for i in range(n)]

    rows = [r for w in range(12) for r in paid(1, w, 4) + paid(2, w, 1 if w < 8 else 40)]
    rows += paid(3, 5, 2) + paid(4, 12, 9) + [(None, START - timedelta(30))]  # week 12 is not over
    table = spark.createDataFrame(rows, "seller_id long, transaction_created_datetime timestamp_ntz")
    got = {tuple(r) for r in activity_levels(table).collect()}
    assert got == {(1, date(2024, 1, 1), 12, 48, 4.0, None), (2, date(2024, 1, 1), 8, 8, 1.0, None),
                   (2, date(2024, 2, 26), 4, 160, 40.0, 1.0), (3, date(2024, 2, 5), 7, 2, 2 / 7, None)}
    assert activity_levels(table.limit(0)).count() == 0
