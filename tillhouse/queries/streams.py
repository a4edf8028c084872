"""Streaming jobs run against an archived feed replayed as CSV files, with a restart halfway through."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.load import replace_dimension
from tillhouse.plans.marts import refresh_daily_sales
from tillhouse.queries.shop import QueryContext
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS
from tillhouse.streaming.feeds import follow_snapshots, log_arriving_events
from tillhouse.streaming.orders import (
    FILE_QUALITY_SCHEMA,
    merge_arriving_orders,
    refresh_segments,
    watch_order_quality,
)


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and upsert each order file into the fact table as it lands."""
    ctx = QueryContext(spark, data_dir)
    ctx.restore_facts()
    ctx.replay(ORDERS, merge_arriving_orders)
    return ctx.warehouse.fact_orders.read().drop("etl_loaded_at")


def stream_order_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data quality counts per incoming order file, flagging files with no valid orders."""
    ctx = QueryContext(spark, data_dir)
    ctx.replay(ORDERS, watch_order_quality)
    return ctx.warehouse.order_quality.read_or_empty(FILE_QUALITY_SCHEMA)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily sales mart as orders land, retracting the previous values of corrected orders."""
    ctx = QueryContext(spark, data_dir)
    ctx.restore_facts()
    initialize_mart = partial(refresh_daily_sales, ctx.warehouse)
    ctx.replay(
        ORDERS,
        partial(merge_arriving_orders, then=[refresh_daily_sales]),
        initialize_mart,
    )
    return ctx.warehouse.daily_sales.read()


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh customer features and segment labels as orders land."""
    ctx = QueryContext(spark, data_dir)
    ctx.restore_facts()
    refresh = partial(refresh_segments, model=ctx.model, as_of=ctx.caught_up_date)

    def initialize_segments() -> None:
        replace_dimension(ctx.warehouse, ctx.snapshot(CUSTOMERS, ctx.caught_up_date))
        refresh(ctx.warehouse)

    ctx.replay(
        ORDERS, partial(merge_arriving_orders, then=[refresh]), initialize_segments
    )
    return ctx.warehouse.segments.read()


def stream_events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each event to the event log exactly once as event files land."""
    ctx = QueryContext(spark, data_dir)
    ctx.replay(EVENTS, log_arriving_events)
    return ctx.warehouse.events.read_or_empty(EVENTS.columns)


def stream_dim_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product dimension whenever a newer snapshot lands; return it with that snapshot's date."""
    ctx = QueryContext(spark, data_dir)
    ctx.replay(PRODUCTS, partial(follow_snapshots, feed=PRODUCTS))
    dim_product = ctx.warehouse.dim_product
    snapshot_date = F.lit(dim_product.note("snapshot_date")).cast("date")
    return dim_product.read_or_empty(PRODUCTS.columns).withColumn(
        "snapshot_date", snapshot_date
    )
