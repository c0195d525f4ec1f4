"""Operators on small hand-made tables with the rows they must return written out."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from payscope.operators import cleaning, features, stats
from payscope.operators import graph as G
from payscope.plans import features as feature_jobs
from payscope.plans import reports
from payscope.sources.tables import register_views


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def network(spark):
    """Two components, {1, 2, 3, 4} with hub 2 and {7, 8, 9} with hub 8, and a pair {20, 21}."""
    edges = spark.createDataFrame([(1, 2), (2, 3), (2, 4), (3, 4), (7, 8), (8, 9), (20, 21)], "src long, dst long")
    groups = spark.createDataFrame([(i, 1) for i in (1, 2, 3, 4)] + [(i, 7) for i in (7, 8, 9)] + [(20, 20), (21, 20)],
                                   "id long, component long")
    companies = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (8, "c"), (20, "d"), (99, "e"), (None, "f")],
                                      "company_id long, name string")
    return edges, groups, companies


def test_select_component(network):
    _, groups, _ = network
    assert rows(G.select_component(groups, 2)) == [(7, 7), (8, 7), (9, 7)]
    assert rows(G.select_component(groups, 1, complement=True)) == [(20, 20), (21, 20), (7, 7), (8, 7), (9, 7)]
    assert rows(G.select_component(groups, 4)) == []


def test_equal_components_rank_by_smallest_member(spark):
    groups = spark.createDataFrame([(5, 5), (6, 5), (2, 2), (3, 2)], "id long, component long")
    assert rows(G.select_component(groups, 1)) == [(2, 2), (3, 2)]


def test_component_transactions_and_members(spark, network):
    _, groups, companies = network
    second = G.select_component(groups, 2)
    tx = spark.createDataFrame([("a", 7, 8), ("b", 8, 8), ("c", 8, 1), ("d", 9, 8), ("d", 9, 8), ("e", None, 8)],
                               "dpt_id string, buyer_id long, seller_id long")
    assert rows(G.component_transactions(tx, second)) == [("a", 7, 8), ("d", 9, 8), ("d", 9, 8)]
    assert rows(G.component_members(companies, second)) == [(8, "c")]
    assert rows(G.component_members(companies, G.select_component(groups, 1))) == [(1, "a"), (2, "b"), (2, "b2")]


def test_degree_centrality(network):
    edges, groups, _ = network
    inside = G.subgraph(edges, G.select_component(groups, 1))
    assert [tuple(r) for r in G.degree_centrality(inside, 3).collect()] == [(2, 3, 1.0), (3, 2, 2 / 3), (4, 2, 2 / 3)]


def test_central_node_profile(network):
    edges, _, companies = network
    assert rows(G.central_node_profile(edges, companies)) == [(2, 3, 2, "b"), (2, 3, 2, "b2")]


def test_graph_node_table(network):
    assert rows(G.graph_node_table(network[0])) == [
        (1, 1, 0), (2, 3, 1), (20, 1, 0), (21, 1, 0), (3, 2, 0), (4, 2, 0), (7, 1, 0), (8, 2, 0), (9, 1, 0)]


def test_registration_coverage(network):
    _, groups, companies = network
    whole, outside = G.registration_coverage(groups, companies).orderBy(F.col("scope").desc()).collect()
    assert tuple(whole)[:4] == ("whole_graph", 9, 4, 5) and tuple(outside)[:4] == ("outside_largest", 5, 2, 3)
    assert tuple(whole)[4:] == pytest.approx((500 / 9, 100)) and tuple(outside)[4:] == pytest.approx((60, 60))


def test_eigenvector_of_star_and_of_nothing(spark):
    star = spark.createDataFrame([(0, i) for i in range(1, 10)], "src long, dst long")
    got = dict(map(tuple, G.eigenvector_centrality(star).collect()))
    assert got == pytest.approx({0: 0.5 ** 0.5} | {i: 18 ** -0.5 for i in range(1, 10)}, rel=1e-5)
    assert G.eigenvector_centrality(star.limit(0)).count() == 0


def test_profile_columns(spark):
    table = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a long, b string")
    assert rows(cleaning.profile_columns({"t": table, "none": table.limit(0)})) == [
        ("none", "a", "bigint", 0, 0), ("none", "b", "string", 0, 0), ("t", "a", "bigint", 3, 2), ("t", "b", "string", 3, 1)]


def test_moments(spark):
    values = {"a": [1.0, 2.0, 3.0, 10.0, 4.5], "flat": [2.0] * 5, "few": [1.0, 5.0]}
    table = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k string, v double")
    got = {r["measure"]: tuple(r)[1:] for r in features.moments_by(table, "k", "v").collect()}
    known = pd.Series(values["a"])  # pandas corrects for bias in the same way
    assert got["a"] == pytest.approx((5, known.skew(), known.kurt()))
    assert got["flat"] == (5, 0.0, 0.0) and got["few"] == (2, None, None)


def test_views_answer_sql(spark):
    register_views(spark, {"small_view": spark.range(3), "other_view": spark.range(2)})
    assert spark.sql("SELECT (SELECT count(*) FROM small_view), (SELECT sum(id) FROM other_view)").first() == (3, 1)


def test_approximate_figures_are_exact_on_few_values(spark):
    day = dt.datetime(2024, 1, 1)
    tx = spark.createDataFrame([(i % 7 if i else None, float(i), day + dt.timedelta(days=i // 50)) for i in range(101)],
                               "buyer_id long, transaction_amount double, transaction_created_datetime timestamp_ntz")
    assert rows(stats.approx_percentiles(tx, probs=[0.25, 0.5])) == [(0.25, 25.0), (0.5, 50.0)]
    assert rows(stats.approx_above_quantile(tx, q=0.98).select("transaction_amount")) == [(100.0,), (99.0,)]
    assert rows(stats.approx_daily_distinct_buyers(tx)) == [
        (dt.date(2024, 1, 1), 7), (dt.date(2024, 1, 2), 7), (dt.date(2024, 1, 3), 1)]
    box = stats.box_summary(tx, approximate=True).first()
    assert (box["q1"], box["median"], box["q3"], box["outlier_count"], box["n"]) == (25.0, 50.0, 75.0, 0, 101)


def test_feature_tables_have_the_rows_of_their_jobs(spark, sf0001):
    built = dict(map(tuple, feature_jobs.build_feature_tables(spark, sf0001).collect()))
    jobs = {"relationship_score": feature_jobs.relationship_scores, "promotion_exploitation": feature_jobs.promotion_exploitation,
            "transaction_frequency_metrics": feature_jobs.transaction_frequency_metrics,
            "transaction_scaled": feature_jobs.scaled_transactions}
    assert built == {name: job(spark, sf0001).count() for name, job in jobs.items()}


def test_fraud_views_hold_the_rows_of_their_jobs(spark, odd):
    counts = {r["view_name"]: r["row_count"] for r in reports.publish_fraud_views(spark, odd).collect()}
    jobs = {"transactions": feature_jobs.clean_transactions, "companies": feature_jobs.clean_companies,
            "suspicious_pairs": reports.suspicious_pairs, "flagged_user_transactions": reports.flagged_user_transactions}
    for name, job in jobs.items():
        want = rows(job(spark, odd))
        assert counts.pop(name) == len(want) > 0 and rows(spark.table(name)) == want
    assert not counts
