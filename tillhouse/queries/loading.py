"""Queries that load source files into dimensions, staging and quarantine."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.events import deduplicate_events
from tillhouse.operators.orders import parse_orders
from tillhouse.operators.validation import check_orders_strictly
from tillhouse.plans.load import load_dimension, run_load, stage_orders
from tillhouse.queries.shop import QueryContext
from tillhouse.reports.feeds import inferred_columns, snapshot_usage
from tillhouse.schemas import (
    CUSTOMERS,
    EVENTS,
    FEEDS,
    ORDERS,
    PRODUCTS,
    REJECTED_ORDER_SCHEMA,
    TYPED_ORDER_SCHEMA,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the process date from CSV files, and return its staged and quarantined orders."""
    ctx = QueryContext(spark, data_dir)
    ctx.deliver_for_load(*FEEDS)
    run_load(ctx.warehouse, ctx.process_date)
    staged_df = ctx.warehouse.staging.read()
    rejected_df = ctx.warehouse.quarantine.read()
    return staged_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *REJECTED_ORDER_SCHEMA
    )


def snapshot_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product snapshots that each process date loads, with their age and size."""
    ctx = QueryContext(spark, data_dir)
    ctx.deliver(CUSTOMERS, PRODUCTS)
    return snapshot_usage(ctx.warehouse.landing, ctx.dates(ORDERS))


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer dimension from the snapshot file in effect on the process date."""
    ctx = QueryContext(spark, data_dir)
    ctx.deliver_for_load(CUSTOMERS)
    return load_dimension(ctx.warehouse, CUSTOMERS, ctx.process_date).read()


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product dimension from the snapshot file in effect on the process date."""
    ctx = QueryContext(spark, data_dir)
    ctx.deliver_for_load(PRODUCTS)
    return load_dimension(ctx.warehouse, PRODUCTS, ctx.process_date).read()


def orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order row with parsed date and numeric columns, plus gross and net amounts."""
    return parse_orders(QueryContext(spark, data_dir).read_all(ORDERS)).select(
        "file_date", *TYPED_ORDER_SCHEMA
    )


def orders_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid orders from every file, partitioned by process date."""
    ctx = QueryContext(spark, data_dir)
    stage_orders(ctx.warehouse, ctx.checked_orders())
    return ctx.warehouse.staging.read().drop("etl_loaded_at")


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid orders from every file as CSV, listing all the validation rules each one fails."""
    ctx = QueryContext(spark, data_dir)
    stage_orders(ctx.warehouse, ctx.checked_orders())
    return ctx.warehouse.quarantine.read().drop("etl_loaded_at")


def orders_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or quarantine every input row, so that missing ids and duplicates are accounted for."""
    ctx = QueryContext(spark, data_dir)
    tagged_df = materialize(check_orders_strictly(ctx.read_all(ORDERS)))
    stage_orders(ctx.warehouse, tagged_df)
    rank_expr = "CAST(duplicate_rank AS int) AS duplicate_rank"
    return tagged_df.selectExpr(
        "file_date", "order_id", rank_expr, *ORDERS.attributes, "rejection_reason"
    )


def orders_known_id_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the process date, also rejecting orders whose customer or product is not in the effective snapshot."""
    ctx = QueryContext(spark, data_dir)
    ctx.deliver_for_load(*FEEDS)
    run_load(ctx.warehouse, ctx.process_date, known_ids_only=True)
    return ctx.warehouse.quarantine.read().drop("etl_loaded_at")


def events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by id across all event files."""
    ctx = QueryContext(spark, data_dir)
    ctx.deliver(EVENTS)
    return deduplicate_events(ctx.warehouse.landing.read_all(EVENTS))


def csv_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each feed with schema inference, and compare the inferred columns and types with the declared schema."""
    ctx = QueryContext(spark, data_dir)
    ctx.deliver(*FEEDS)
    inferred_dfs = run_concurrently(
        spark, *(partial(ctx.warehouse.landing.read_inferred, feed) for feed in FEEDS)
    )
    return reduce(DataFrame.unionByName, map(inferred_columns, inferred_dfs, FEEDS))
