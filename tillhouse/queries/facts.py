"""Queries that merge orders into the fact table and audit the results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_in_dates
from tillhouse.location import escape_glob
from tillhouse.operators.validation import quality_counts, filter_valid_rows
from tillhouse.plans.compaction import run_compaction
from tillhouse.plans.load import stage_orders
from tillhouse.plans.merge import merge_staged, run_backfill
from tillhouse.queries.shop import QueryContext
from tillhouse.reports import audit
from tillhouse.schemas import CUSTOMERS, FACT_KEY, ORDERS, PRODUCTS, TYPED_ORDER_SCHEMA
from tillhouse.scratch import materialize


def fact_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the process date's staged orders into the fact table; return it with each row's merge action."""
    ctx = QueryContext(spark, data_dir)
    ctx.restore_facts()
    days = [ctx.process_date]
    stage_orders(
        ctx.warehouse, ctx.checked_orders().filter(is_in_dates("file_date", days)), days
    )
    merge_version = merge_staged(ctx.warehouse, days)
    return ctx.warehouse.fact_orders.read_with_actions(merge_version).drop(
        "source_date"
    )


def orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and merge every orders file; return the fact rows with their source file dates."""
    ctx = QueryContext(spark, data_dir)
    _backfill(ctx)
    return ctx.warehouse.fact_orders.read().drop("etl_loaded_at")


def old_day_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the process date after all later dates; return the orders whose newer versions it overwrote."""
    ctx = QueryContext(spark, data_dir)
    _backfill(ctx)
    fact_table = ctx.warehouse.fact_orders
    staging = ctx.warehouse.staging
    if not staging.folder(ctx.process_date).exists():
        staging.store_empty(ctx.process_date)
    replay_version = merge_staged(ctx.warehouse, [ctx.process_date])
    overwritten_df = (
        fact_table.displaced(replay_version)
        .filter(F.col("source_date") > ctx.process_date)
        .selectExpr(
            *FACT_KEY,
            "source_date AS overwritten_date",
            "net_amount AS overwritten_net_amount",
        )
    )
    replayed_df = fact_table.read(replay_version).filter(
        is_in_dates("source_date", [ctx.process_date])
    )
    return replayed_df.select(*TYPED_ORDER_SCHEMA).join(overwritten_df, FACT_KEY)


def fact_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a week of files and then the rest, compacting after each; return all rows in the remaining data files."""
    ctx = QueryContext(spark, data_dir)
    ctx.restore_facts()
    table = ctx.warehouse.fact_orders
    cutoff_date = ctx.process_date + timedelta(weeks=1)
    counts = stage_orders(ctx.warehouse, ctx.checked_orders())
    for days in (
        [day for day in counts if day <= cutoff_date],
        [day for day in counts if day > cutoff_date],
    ):
        if days:
            merge_staged(ctx.warehouse, days)
        run_compaction(table, earlier_versions=0)
    return spark.read.parquet(
        *(escape_glob(folder.path) for folder in table.folders())
    ).select(*TYPED_ORDER_SCHEMA)


def fact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order in each day's merge as inserted, updated (with the changed columns) or unchanged."""
    ctx = QueryContext(spark, data_dir)
    return audit.change_log(ctx.facts(), materialize(ctx.staged_orders()))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's input order rows as dropped, duplicate, rejected, updated or inserted."""
    ctx = QueryContext(spark, data_dir)
    tagged = _materialize_validation_results(ctx)
    return audit.load_reconciliation(
        ctx.facts(),
        filter_valid_rows(tagged),
        quality_counts(ctx.read_all(ORDERS), tagged),
    )


def daily_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates whose published sales change once new, late and corrected orders are merged."""
    ctx = QueryContext(spark, data_dir)
    return audit.sales_restatement(ctx.facts(), ctx.staged_orders())


def orders_with_several_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders associated with more than one customer after all files are merged."""
    return audit.multi_customer_orders(
        QueryContext(spark, data_dir).caught_up_facts("order_date", "net_amount")
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined orders were later resent as valid records and which are still missing."""
    ctx = QueryContext(spark, data_dir)
    return audit.quarantine_resolution(
        ctx.facts(), _materialize_validation_results(ctx)
    )


def suspect_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with missing numeric values, a negative net amount, a future date or an unknown id."""
    ctx = QueryContext(spark, data_dir)
    return audit.anomalous_facts(
        ctx.facts(), *ctx.stored_dimensions(CUSTOMERS, PRODUCTS)
    )


def _materialize_validation_results(ctx: QueryContext) -> DataFrame:
    return materialize(
        ctx.checked_orders().select("file_date", *FACT_KEY, "rejection_reason")
    )


def _backfill(ctx: QueryContext) -> None:
    ctx.restore_facts()
    ctx.deliver(ORDERS)
    if days := ctx.warehouse.landing.dates(ORDERS):
        run_backfill(ctx.warehouse, days[0], days[-1])
