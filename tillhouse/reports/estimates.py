"""Approximate counts using mergeable sketches, which shuffle a few kilobytes per group instead of the raw IDs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.sales import truncate_to_month

ACTIVITY_PERIODS = (1, 7, 30)


def active_customers(facts_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct orders per order date and distinct buyers over trailing 1-, 7- and 30-day windows.

    The standard error of these HyperLogLog estimates is about `1.04 / sqrt(2 ** precision)`.
    """
    daily_sketches_df = facts_df.groupBy("order_date").agg(
        F.count("*").alias("facts"),
        F.expr(f"hll_sketch_estimate(hll_sketch_agg(order_id, {precision})) AS orders"),
        F.expr(f"hll_sketch_agg(customer_id, {precision}) AS buyers"),
    )
    buyer_estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {period}, buyers, NULL))) AS buyers_{period}d"
        )
        for period in ACTIVITY_PERIODS
    )
    return (
        daily_sketches_df.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVITY_PERIODS) - 1})) AS age"
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.expr("max(IF(age = 0, facts, NULL)) AS fact_rows"),
            F.expr("max(IF(age = 0, orders, NULL)) AS orders_estimate"),
            *buyer_estimates,
        )
        .filter("fact_rows IS NOT NULL")
    )


def best_sellers(facts_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all products with at least `min_share` of a month's rows, and none with less than half that share.

    A frequent-items sketch with `m` counters has a maximum error of `3.5 / m` of the row count. It is sized
    to keep the error under a quarter of `min_share`, and the threshold is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(14 / min_share)
    return (
        facts_df.groupBy(truncate_to_month("order_date"))
        .agg(
            F.count("*").alias("month_rows"),
            F.expr(f"approx_top_k(product_id, {top_k}, {num_counters}) AS top"),
        )
        .selectExpr(
            "order_month", "month_rows", "inline(top) AS (product_id, estimated_rows)"
        )
        .filter(F.col("estimated_rows") >= F.col("month_rows") * (0.75 * min_share))
        .select("order_month", "product_id", "month_rows", "estimated_rows")
    )
