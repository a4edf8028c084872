"""Keep the stored marts in sync with the fact table.

Each mart records the fact table version it reflects in its metadata. A refresh starts from that version, so it
catches up on any number of merges, and an interrupted or repeated refresh never misses or double-counts a change.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators import increments, marts
from tillhouse.scratch import scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table, Version
from tillhouse.sources.warehouse import Warehouse


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild the three marts from the full fact table and the stored dimensions."""
    version = warehouse.fact_orders.require()
    facts_df = warehouse.fact_orders.read(version)

    def write(table: Table, df: DataFrame) -> None:
        table.replace(df, fact_version=version.number)

    run_concurrently(
        warehouse.spark,
        lambda: write(warehouse.daily_sales, marts.daily_sales(facts_df)),
        lambda: write(
            warehouse.product_performance,
            marts.product_performance(facts_df, warehouse.dim_product.read()),
        ),
        lambda: write(
            warehouse.customer_360,
            marts.customer_360(facts_df, warehouse.dim_customer.read()),
        ),
    )


def refresh_marts(warehouse: Warehouse) -> None:
    """Incrementally apply the merges since the marts were last written. The result matches `rebuild_marts`."""
    refresh_fns = (
        refresh_daily_sales,
        refresh_product_performance,
        refresh_customer_360,
    )
    run_concurrently(
        warehouse.spark, *(partial(refresh_fn, warehouse) for refresh_fn in refresh_fns)
    )


def refresh_daily_sales(warehouse: Warehouse) -> None:
    """Recompute sales for the dates whose orders have changed since the mart was last written."""
    _refresh_summary(
        warehouse,
        warehouse.daily_sales,
        marts.daily_sales,
        increments.adjust_daily_sales,
    )


def refresh_product_performance(warehouse: Warehouse) -> Version:
    """Overwrite the product mart from running totals, so that even a cost change needs no fact table scan."""
    totals_table = warehouse.product_totals
    totals_df = _refresh_summary(
        warehouse, totals_table, marts.product_totals, increments.adjust_product_totals
    )
    mart_df = marts.build_product_mart(warehouse.dim_product.read(), totals_df)
    return warehouse.product_performance.replace(
        mart_df, fact_version=totals_table.note("fact_version")
    )


def refresh_customer_totals(warehouse: Warehouse) -> DataFrame:
    """Apply the merges since the per-customer totals were last written, and return the totals.

    The totals include unknown ids, so a customer who first appears in a later snapshot gets their earlier orders.
    """
    return _refresh_summary(
        warehouse,
        warehouse.customer_totals,
        marts.customer_totals,
        increments.adjust_customer_totals,
    )


def refresh_customer_360(warehouse: Warehouse) -> Version:
    """Apply upserts and deletes to the customer mart so that it matches a full rebuild."""
    desired_df = marts.build_customer_mart(
        warehouse.dim_customer.read(), refresh_customer_totals(warehouse)
    )
    mart = warehouse.customer_360
    fact_version = warehouse.customer_totals.note("fact_version")
    if not mart.current():
        return mart.replace(desired_df, fact_version=fact_version)
    upserts_df, deletes_df = increments.compute_changeset(
        mart.read(), desired_df, mart.keys
    )
    return mart.merge(upserts_df, deletes_df, fact_version=fact_version)


def _refresh_summary(
    warehouse: Warehouse,
    summary: Table,
    build_fn: Callable[[DataFrame], DataFrame],
    update_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Refresh a summary with `update_fn` if the facts changed only through merges, else rebuild it with `build_fn`."""
    version = warehouse.fact_orders.require()
    synced_version = summary.note("fact_version")
    if synced_version != version.number:
        facts_df = warehouse.fact_orders.read(version)
        changes_df = (
            warehouse.fact_orders.changes(synced_version, version)
            if synced_version
            else None
        )
        with scratch_scope(warehouse.spark):
            summary_df = (
                build_fn(facts_df)
                if changes_df is None
                else update_fn(summary.read(), changes_df, facts_df)
            )
            summary.replace(summary_df, fact_version=version.number)
    return summary.read()
