"""Queries for the data marts and the sales reports built on the same fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import marts
from tillhouse.operators.dimensions import build_dimension_history
from tillhouse.plans.load import replace_dimension, stage_orders
from tillhouse.plans.marts import refresh_customer_360, refresh_product_performance
from tillhouse.plans.merge import merge_staged
from tillhouse.queries.shop import QueryContext
from tillhouse.reports import audit, estimates, history, sales
from tillhouse.schemas import CUSTOMERS, PRODUCTS, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Version
from tillhouse.sources.warehouse import Warehouse


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily sales mart and return it sorted by date."""
    ctx = QueryContext(spark, data_dir)
    ctx.warehouse.daily_sales.replace(marts.daily_sales(ctx.facts()))
    return ctx.warehouse.daily_sales.read().orderBy("order_date")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product mart with orders, units, sales, discounts and profit per product."""
    ctx = QueryContext(spark, data_dir)
    ctx.warehouse.product_performance.replace(
        marts.product_performance(ctx.facts(), ctx.products())
    )
    return ctx.warehouse.product_performance.read()


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer mart with attributes, lifetime totals and first and last order dates."""
    ctx = QueryContext(spark, data_dir)
    ctx.warehouse.customer_360.replace(marts.customer_360(ctx.facts(), ctx.customers()))
    return ctx.warehouse.customer_360.read()


def customer_360_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart, then refresh it after loading all order files and a newer snapshot."""
    ctx = QueryContext(spark, data_dir)
    merge_version = _refresh_before_and_after(ctx, CUSTOMERS, refresh_customer_360)
    refreshed_df = ctx.warehouse.customer_360.read_with_actions(merge_version)
    action_expr = "decode(merge_action, 'inserted', 'added', 'updated', 'changed', 'same') AS refresh_action"
    return refreshed_df.selectExpr("*", action_expr).drop("merge_action")


def product_performance_incremental_refresh(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the product mart, then refresh it incrementally from the merged changes and a newer snapshot."""
    ctx = QueryContext(spark, data_dir)
    _refresh_before_and_after(ctx, PRODUCTS, refresh_product_performance)
    return ctx.warehouse.product_performance.read()


def order_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the denormalized table of all orders with their customer and product attributes and profit."""
    ctx = QueryContext(spark, data_dir)
    ctx.warehouse.order_star.replace(
        marts.order_star(ctx.facts(), *ctx.stored_dimensions(CUSTOMERS, PRODUCTS))
    )
    return ctx.warehouse.order_star.read()


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mart totals by reporting the monthly sales excluded due to unknown products or customers."""
    ctx = QueryContext(spark, data_dir)
    return audit.mart_reconciliation(ctx.facts(), ctx.customers(), ctx.products())


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers, sales and profit by subcategory, by category and overall."""
    ctx = QueryContext(spark, data_dir)
    return sales.category_rollup(ctx.facts(), *ctx.stored_dimensions(PRODUCTS))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten products by net sales, with their share of the category."""
    return sales.top_products(product_performance(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with weekly, prior-week and month-to-date metrics."""
    return sales.sales_trend(daily_sales(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders and net sales by payment method."""
    return sales.payment_mix(QueryContext(spark, data_dir).facts())


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers and sales by signup cohort and order month."""
    ctx = QueryContext(spark, data_dir)
    return sales.cohort_activity(ctx.facts(), ctx.customers())


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and daily, weekly and monthly active buyers for each day."""
    return estimates.active_customers(QueryContext(spark, data_dir).facts())


def best_sellers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at least 0.5% of a month's orders, with approximate counts."""
    return estimates.best_sellers(QueryContext(spark, data_dir).facts())


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each customer dimension snapshot adds, removes and changes."""
    ctx = QueryContext(spark, data_dir)
    history_df = build_dimension_history(ctx.read_all(CUSTOMERS), CUSTOMERS)
    return history.snapshot_changes(history_df, ctx.dates(CUSTOMERS), CUSTOMERS)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price and cost history as validity periods (SCD Type 2)."""
    ctx = QueryContext(spark, data_dir)
    history_df = build_dimension_history(ctx.read_all(PRODUCTS), PRODUCTS)
    return history.price_periods(history_df, ctx.dates(PRODUCTS))


def profit_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's profit at current cost with its profit at the cost as of each order date."""
    ctx = QueryContext(spark, data_dir)
    history_df = build_dimension_history(ctx.read_all(PRODUCTS), PRODUCTS)
    return history.historic_profit(
        ctx.facts(), history_df, ctx.dates(PRODUCTS), ctx.products()
    )


def _refresh_before_and_after(
    ctx: QueryContext, feed: Feed, refresh: Callable[[Warehouse], Version]
) -> Version:
    """Refresh a mart as of the process date, then again after loading all orders and the newer snapshot."""
    warehouse = ctx.warehouse
    ctx.restore_facts()

    def initialize_mart() -> None:
        replace_dimension(warehouse, ctx.snapshot(feed, ctx.process_date))
        refresh(warehouse)
        replace_dimension(warehouse, ctx.snapshot(feed, ctx.caught_up_date))

    staged, _ = run_concurrently(
        ctx.spark,
        lambda: stage_orders(warehouse, ctx.checked_orders()),
        initialize_mart,
    )
    if staged:
        merge_staged(warehouse, list(staged))
    return refresh(warehouse)
