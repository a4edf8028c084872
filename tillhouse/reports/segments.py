"""Sales by customer segment, and customer migration between segments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import date_literal
from tillhouse.functions.money import to_decimal, null_to_zero, round_to_cents
from tillhouse.operators.aggregates import (
    repartition_by_id_block,
    count_distinct_ids,
    aggregate_order_totals,
    combine_aggregates,
)
from tillhouse.operators.joins import HotIds
from tillhouse.operators.marts import ROW_PROFIT, customer_measures, customer_totals
from tillhouse.segmentation.features import with_lifetime_and_recency
from tillhouse.segmentation.model import SegmentModel
from tillhouse.segmentation.scoring import assign_clusters, segment_name


def category_sales(
    facts: DataFrame, segments: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by segment and product category, with the share of the segment that bought in the category.

    Buyers and orders are counted separately, each with a partition count scaled to the number of facts.
    """
    # Safe to broadcast: one row per segment name, and a model has only a few.
    segment_sizes = F.broadcast(segments.groupBy("customer_segment").count())
    hot_ids = HotIds.find(facts, "customer_id", "product_id")
    facts_with_cost = hot_ids.join(
        facts, products.select("product_id", "category", "cost"), "product_id"
    )
    enriched = hot_ids.join(
        facts_with_cost,
        segments.select("customer_id", "customer_segment"),
        "customer_id",
    )
    keys = ["customer_segment", "category"]
    fact_count = facts.count()

    buyers = repartition_by_id_block(
        enriched, keys, "customer_id", fact_count, *hot_ids.salt("customer_id")
    )
    buyers = count_distinct_ids(buyers, keys, "customer_id", "buyers")
    measures = {
        "discounts": "discount",
        "net_sales": "net_amount",
        "profit": ROW_PROFIT,
    }
    orders = aggregate_order_totals(
        repartition_by_id_block(enriched, keys, "order_id", fact_count), keys, measures
    )
    sales = combine_aggregates(keys, buyers, orders).withColumns(
        {name: round_to_cents(name) for name in measures}
    )
    return sales.join(segment_sizes, "customer_segment").selectExpr(
        *sales.columns, "buyers / count AS buyer_share"
    )


def migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aggregate customer counts and spend by segment transition from `before` to `after`.

    A customer missing from either table has a null segment on that side.
    """
    old = before.selectExpr(
        "customer_id", "customer_segment AS from_segment", "total_spend AS spend_before"
    )
    new = after.selectExpr(
        "customer_id", "customer_segment AS to_segment", "total_spend AS spend_after"
    )
    spend_aggs = (
        null_to_zero(F.sum(to_decimal(name))).cast("double").alias(name)
        for name in ("spend_before", "spend_after")
    )
    transitions = old.join(new, "customer_id", "full").groupBy(
        "from_segment", "to_segment"
    )
    return transitions.agg(F.count("*").alias("customers"), *spend_aggs)


def monthly_history(
    facts: DataFrame,
    customers: DataFrame,
    model: SegmentModel,
    end_date: date,
    num_months: int = 12,
) -> DataFrame:
    """Return each buyer's segment as of the first day of each of the `num_months` months up to `end_date`.

    Only orders before each as-of date count. The facts are scanned once, aggregated by customer and month,
    and then accumulated into running totals.
    """
    last_month = date_literal(end_date.replace(day=1))
    first_month = f"add_months({last_month}, {1 - num_months})"
    eligible_facts = facts.filter(
        f"order_date < {last_month} AND {first_month} <= {last_month}"
    ).selectExpr(
        "*", f"greatest(last_day(order_date) + 1, {first_month}) AS counts_from"
    )
    window = Window.partitionBy("customer_id").orderBy("counts_from")
    window_columns = {
        **{
            name: F.sum(name).over(window)
            for name in ("total_orders", "total_units", "net_total", "net_count")
        },
        "first_order_date": F.min("first_order_date").over(window),
        "next_change": F.lead("counts_from").over(window),
    }
    as_of_dates = f"sequence(counts_from, coalesce(add_months(next_change, -1), {last_month}), INTERVAL 1 MONTH)"
    monthly_snapshots = (
        customer_totals(eligible_facts, "counts_from")
        .withColumns(window_columns)
        .join(customers.select("customer_id", "age"), "customer_id")
        .select(
            "customer_id", "age", "counts_from", "next_change", *customer_measures()
        )
        .selectExpr("*", f"explode({as_of_dates}) AS as_of_date")
    )
    return assign_clusters(
        with_lifetime_and_recency(monthly_snapshots, "as_of_date"), model
    ).select(
        *["as_of_date", "customer_id", "cluster_id"],
        segment_name("cluster_id", model.names).alias("customer_segment"),
        *["total_orders", "total_spend", "recency_days"],
    )
