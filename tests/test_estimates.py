"""Tests that compare sketch-based approximate reports with exact counts."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import run_sql
from tillhouse.queries import sales, segments
from tillhouse.queries.sql import statement
from tillhouse.reports import estimates


@pytest.fixture(params=["sample_archive", "odd_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_facts(spark):
    """Return facts with far more IDs than a sketch tracks exactly: a third for product 0, the rest in a long tail."""
    return spark.range(0, 150_000, numPartitions=7).selectExpr(
        "id DIV 2 AS order_id",
        "pmod(xxhash64(id), 60000) AS customer_id",
        "IF(id % 3 = 0, 0, CAST(pow(1e7, pmod(xxhash64(id, 1), 100000) / 1e5) AS bigint)) AS product_id",
        "DATE'2026-01-25' + CAST(id % 5 * 4 AS int) AS order_date",
    )


def assert_activity_within_tolerance(estimated_df, fact_rows) -> None:
    orders = defaultdict(set)
    buyers = defaultdict(set)
    row_counts = Counter()
    for order_id, customer_id, _, day in fact_rows:
        orders[day].add(order_id)
        buyers[day].add(customer_id)
        row_counts[day] += 1
    result = estimated_df.collect()
    assert sorted((row.order_date, row.fact_rows) for row in result) == sorted(
        row_counts.items()
    )
    for day, _, *approx_counts in result:
        active_ids = [
            set().union(*(buyers[day - timedelta(offset)] for offset in range(days)))
            for days in (1, 7, 30)
        ]
        assert approx_counts == pytest.approx(
            [len(ids) for ids in (orders[day], *active_ids)], rel=0.05, abs=2
        )


def assert_best_sellers(estimated_df, fact_rows) -> None:
    frequencies = Counter(
        (day.replace(day=1), product_id) for _, _, product_id, day in fact_rows
    )
    monthly_counts = Counter(day.replace(day=1) for *_, day in fact_rows)
    best_sellers = {
        (row.order_month, row.product_id): row for row in estimated_df.collect()
    }
    assert {
        key
        for key, count in frequencies.items()
        if count >= 0.005 * monthly_counts[key[0]]
    } <= set(best_sellers)
    for key, row in best_sellers.items():
        assert row.month_rows == monthly_counts[row.order_month]
        assert frequencies[key] >= 0.0025 * row.month_rows
        assert abs(row.estimated_rows - frequencies[key]) <= math.ceil(
            0.0025 * row.month_rows
        )


def test_archive_estimates_are_within_tolerance(spark, archive):
    _, fact_rows = run_sql(
        archive,
        "SELECT order_id, customer_id, product_id, order_date FROM fact_history",
    )
    assert_activity_within_tolerance(
        sales.active_customers_approx(spark, archive), fact_rows
    )
    assert_best_sellers(sales.best_sellers_approx(spark, archive), fact_rows)


def test_high_cardinality_estimates_are_within_tolerance(many_facts):
    fact_rows = many_facts.collect()
    assert_activity_within_tolerance(estimates.active_customers(many_facts), fact_rows)
    assert_best_sellers(estimates.best_sellers(many_facts), fact_rows)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, archive):
    _, groups = run_sql(
        archive,
        f"""SELECT prediction, feature, coalesce(list(observed) FILTER (observed IS NOT NULL), [])
            FROM ({statement("feature_values")}) JOIN ({statement("customer_batch_scoring")}) USING (customer_id)
            GROUP BY ALL""",
    )
    result = {
        (row.cluster_id, row.feature): row
        for row in segments.feature_quantiles_approx(spark, archive).collect()
    }
    assert len(result) == len(groups)
    for cluster, feature, values in groups:
        row, count = result[cluster, feature], len(values)
        assert row.value_count == count
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in (values or [None])
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * count - 1
            )
