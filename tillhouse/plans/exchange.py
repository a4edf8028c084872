"""Import an existing fact table into a warehouse, and publish warehouse tables for downstream tools."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingColumnsError
from tillhouse.location import Location, escape_glob
from tillhouse.operators.upsert import check_merge_keys
from tillhouse.schemas import (
    FACT_KEY,
    MONEY_TOTAL,
    STAGED_ORDER_SCHEMA,
    build_cast_exprs,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Version
from tillhouse.sources.warehouse import Warehouse

# The tables that a daily run publishes, each with the column whose sum a consumer can reconcile against.
CONTROL_COLUMNS = {
    "dim_customer": "age",
    "dim_product": "cost",
    "fact_orders": "net_amount",
    "daily_sales": "net_sales",
    "product_performance": "profit",
    "customer_360": "total_spend",
    "customer_segments": "cluster_id",
}


def import_facts(warehouse: Warehouse, history_df: DataFrame) -> Version:
    """Initialize the fact table with a copy of `history_df`, cast to the table's schema. Fail on duplicate keys."""
    if missing_columns := [
        name for name in STAGED_ORDER_SCHEMA if name not in history_df.columns
    ]:
        raise MissingColumnsError(
            f"the earlier facts lack the columns {', '.join(missing_columns)}"
        )
    _require_no_facts(warehouse)
    facts_df = history_df.selectExpr(
        *build_cast_exprs(warehouse.staging.columns),
        "CAST(NULL AS date) AS source_date",
    )
    check_merge_keys(facts_df.select(FACT_KEY))
    return warehouse.fact_orders.replace(facts_df)


def adopt_facts(
    warehouse: Warehouse, source_dir: str, *, keys_are_checked: bool = False
) -> Version:
    """Initialize the fact table from Parquet files with one row per order and customer, without modifying them.

    Files that already have the table's columns and types are registered in place. Others are imported.
    Duplicate or null keys raise an error; `keys_are_checked` skips this check for files registered in place.
    """
    source = Location(warehouse.spark, str(source_dir))
    if not source.exists():
        raise FileNotFoundError(f"{source} does not exist")
    history_df = warehouse.spark.read.parquet(escape_glob(source.path))
    if source.is_partitioned() or not warehouse.staging.columns.items() <= set(
        history_df.dtypes
    ):
        return import_facts(warehouse, history_df)
    _require_no_facts(warehouse)
    if not keys_are_checked:
        check_merge_keys(history_df.select(FACT_KEY))
    return warehouse.fact_orders.adopt(source, warehouse.fact_columns)


def publish_tables(
    warehouse: Warehouse,
    database: str,
    table_names: Iterable[str] = tuple(CONTROL_COLUMNS),
    table_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> list[str]:
    """Publish each table's current version as `<database>.<name>` in the session catalog; return those names.

    By default each is a view over the table's Parquet folders, so nothing is copied and readers see either the old
    rows or the new. With a `table_format` on the cluster's classpath, each is a copy written with `options`.
    """
    spark = warehouse.spark
    tables = {f"{database}.{name}": warehouse.table(name) for name in table_names}
    quoted_database = ".".join(
        f"`{part.replace('`', '``')}`" for part in database.split(".")
    )
    publish_tasks = [
        (
            partial(
                table.read().write.options(**options or {}).saveAsTable,
                target,
                table_format,
                "overwrite",
            )
            if table_format
            else partial(
                spark.sql,
                f"CREATE OR REPLACE VIEW {quoted_database}.{table.root.name} AS {table.as_sql()}",
            )
        )
        for target, table in tables.items()
    ]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_database}")
    run_concurrently(spark, *publish_tasks)
    return list(tables)


def control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the `row_count` and exact `control_total` of each table that a daily run published to `database`."""
    totals = (
        spark.table(f"{database}.{name}").selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST(coalesce(sum(CAST({column} AS {MONEY_TOTAL})), 0) AS {MONEY_TOTAL}) AS control_total",
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.union, totals)


def _require_no_facts(warehouse: Warehouse) -> None:
    if warehouse.fact_orders.current():
        raise FileExistsError(
            f"{warehouse.fact_orders.root} already holds a fact table"
        )
