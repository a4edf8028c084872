"""Data quality reports on the source files."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import validation
from tillhouse.operators.dimensions import look_up_in_snapshots
from tillhouse.operators.joins import HotIds
from tillhouse.queries.shop import QueryContext
from tillhouse.reports import feeds
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS


def order_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and rejected orders per process date, and flag whether that day's run can proceed."""
    return feeds.order_validation_summary(
        QueryContext(spark, data_dir).read_all(ORDERS)
    )


def rejection_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 rejected orders with the lowest ids for each process date."""
    return validation.rejection_preview(
        validation.filter_rejected_rows(QueryContext(spark, data_dir).checked_orders())
    )


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per day and validation rule, to show which rules cause the most rejections."""
    return feeds.rule_failures(QueryContext(spark, data_dir).read_all(ORDERS))


def order_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders duplicated within a file, flagging conflicting values and valid rows lost to deduplication."""
    return feeds.duplicate_conflicts(QueryContext(spark, data_dir).read_all(ORDERS))


def order_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date and numeric values in each file that are missing or silently parse to null."""
    return feeds.field_profile(QueryContext(spark, data_dir).read_all(ORDERS))


def order_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each staged order's customer and product exist in the snapshots in effect on its process date."""
    ctx = QueryContext(spark, data_dir)
    key_columns = ["file_date", "order_id", "customer_id", "product_id"]
    orders_df = ctx.staged_orders().select(key_columns)
    hot_ids = HotIds.find(ctx.read_all(ORDERS), "customer_id", "product_id")
    for feed in (CUSTOMERS, PRODUCTS):
        orders_df = look_up_in_snapshots(
            orders_df, ctx.read_all(feed), feed.key, ctx.dates(feed), hot_ids
        )
    return orders_df.select(
        *key_columns, "customer_known", "product_known", "customer_listed_on"
    )


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between order date and process date for each day's staged orders, with the amounts affected."""
    return feeds.order_lateness(QueryContext(spark, data_dir).staged_orders())


def event_redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication removes from each event file."""
    return feeds.event_redeliveries(QueryContext(spark, data_dir).read_all(EVENTS))
