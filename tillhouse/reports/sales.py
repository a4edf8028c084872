"""Sales by category, time, payment method and signup cohort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_decimal, null_to_zero, round_to_cents
from tillhouse.functions.parsing import ascii_lower, empty_to_null
from tillhouse.operators.aggregates import (
    bitmap_position_sql,
    aggregate_order_totals,
    combine_aggregates,
)
from tillhouse.operators.joins import HotIds
from tillhouse.operators.marts import GROUP_PROFIT, profit_terms
from tillhouse.scratch import materialize


def truncate_to_month(date_col: str, alias: str = "order_month") -> Column:
    """Truncate a date column to the first day of its month."""
    return F.trunc(date_col, "month").alias(alias)


def category_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales of known products by subcategory, category and grand total, labelled by `rollup_level`.

    Facts are pre-aggregated at the finest grain, so only the aggregates are replicated for the coarser levels.
    """
    grain = ["category", "subcategory"]
    keys = ["rollup_level", *grain]

    def expand_rollup_levels(df: DataFrame) -> DataFrame:
        levels = "stack(3, 'subcategory', category, subcategory, 'category', category, NULL, 'total', NULL, NULL)"
        return df.selectExpr(
            f"{levels} AS ({', '.join(keys)})", *df.drop(*grain).columns
        )

    enriched = HotIds.find(facts, "product_id").join(
        facts, products.select("product_id", *grain), "product_id"
    )
    # Each fact sets one bit in the order bitmap and one in the buyer bitmap, so one join serves both distinct counts.
    (order_block, order_bit), (buyer_block, buyer_bit) = bitmap_position_sql(
        facts, "order_id"
    ), bitmap_position_sql(facts, "customer_id")
    bits_expr = f"stack(2, {order_block}, NULL, {order_bit}, 0L, NULL, {buyer_block}, 0L, {buyer_bit})"
    block_cols = ["order_block", "buyer_block"]
    count_cols = ["total_orders", "buyers"]
    bit_or_aggs = [F.bit_or(name).alias(name) for name in count_cols]
    bitmaps = enriched.selectExpr(
        *grain, f"{bits_expr} AS ({', '.join(block_cols + count_cols)})"
    )
    bitmaps = (
        expand_rollup_levels(bitmaps.groupBy(*grain, *block_cols).agg(*bit_or_aggs))
        .groupBy(*keys, *block_cols)
        .agg(*bit_or_aggs)
    )
    counts = bitmaps.groupBy(*keys).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in count_cols)
    )
    product_totals = facts.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("net_amount").alias("net"),
        *profit_terms(),
    )
    totals = (
        expand_rollup_levels(product_totals.join(products, "product_id"))
        .groupBy(*keys)
        .agg(
            F.sum("units").alias("units_sold"),
            round_to_cents(F.sum("net")).alias("net_sales"),
            round_to_cents(F.expr(f"sum({GROUP_PROFIT})")).alias("profit"),
        )
    )
    return combine_aggregates(keys, counts, totals)


def top_products(performance: DataFrame, limit: int = 10) -> DataFrame:
    """Return each category's best sellers in `product_performance`, with their share of category net sales."""
    sold_products = performance.filter("net_sales IS NOT NULL")
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("net_sales"), "product_id"
    )
    # Aggregate the totals separately; a second window would pull a whole category into one task.
    top_n = sold_products.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).filter(F.col("sales_rank") <= limit)
    totals = sold_products.groupBy("category").agg(
        F.sum(to_decimal("net_sales")).cast("double").alias("category_net")
    )
    share_expr = "try_divide(net_sales, category_net) AS category_share"
    return combine_aggregates(["category"], top_n, totals).selectExpr(
        "product_id",
        "category",
        "sales_rank",
        "product_name",
        "net_sales",
        "profit",
        share_expr,
    )


def sales_trend(daily_sales: DataFrame) -> DataFrame:
    """Fill date gaps in the daily sales mart and add rolling 7-day, 7-day lagged and month-to-date net sales."""
    # The window is partitioned by month, so each month includes a seven-day lookback.
    date_spine = (
        daily_sales.selectExpr(
            "min(order_date) AS first_day", "max(order_date) AS final_day"
        )
        .selectExpr(
            "*",
            "explode(sequence(trunc(first_day, 'month'), final_day, INTERVAL 1 MONTH)) AS month",
        )
        .selectExpr(
            "month",
            "explode(sequence(greatest(month - 7, first_day), least(last_day(month), final_day))) AS order_date",
        )
    )
    month_window = Window.partitionBy("month").orderBy("order_date")
    net = F.col("net")
    is_in_month = F.col("order_date") >= F.col("month")
    measures = {
        "net_sales": net,
        "net_7d": F.sum(net).over(month_window.rowsBetween(-6, 0)),
        "net_week_before": F.lag(net, 7).over(month_window),
        "net_month_to_date": F.sum(F.when(is_in_month, net)).over(month_window),
    }
    return (
        date_spine.join(daily_sales, "order_date", "left")
        .withColumns(
            {
                "net": null_to_zero(to_decimal("net_sales")),
                "total_orders": null_to_zero("total_orders"),
            }
        )
        .withColumns({name: amount.cast("double") for name, amount in measures.items()})
        .filter(is_in_month)
        .select("order_date", "total_orders", *measures)
    )


def payment_mix(facts: DataFrame) -> DataFrame:
    """Aggregate orders by month and payment method. Methods are trimmed and ASCII-lowercased; blanks become null."""
    method = ascii_lower(empty_to_null(F.trim("payment_method")))
    keys = ["order_month", "payment_method"]
    payments = facts.select(
        truncate_to_month("order_date"),
        method.alias("payment_method"),
        "order_id",
        "net_amount",
    )
    totals = materialize(
        aggregate_order_totals(
            payments, keys, {"fact_rows": "1", "net_sales": "net_amount"}
        )
    )
    # Methods are free text, so a month may have too many for one task. One row per month is safe to broadcast.
    month_totals = F.broadcast(
        totals.groupBy("order_month").agg(F.sum("fact_rows").alias("month_rows"))
    )
    measures = round_to_cents("net_sales").alias("net_sales"), F.expr(
        "fact_rows / month_rows AS row_share"
    )
    return totals.join(month_totals, "order_month").select(
        *keys, "fact_rows", "total_orders", *measures
    )


def cohort_activity(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return active customers and net sales by monthly signup cohort and months since signup."""
    cohorts = customers.filter("signup_date IS NOT NULL").select(
        "customer_id", truncate_to_month("signup_date", "cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("customer_id").alias("cohort_size")
    )
    return (
        facts.groupBy("customer_id", truncate_to_month("order_date"))
        .agg(F.sum("net_amount").alias("net"))
        .join(cohorts, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("active_customers"),
            round_to_cents(F.sum("net")).alias("net_sales"),
        )
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "int(months_between(order_month, cohort_month)) AS month_offset",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS active_share",
            "net_sales",
        )
    )
