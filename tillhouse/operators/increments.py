"""Incremental updates to stored aggregates, avoiding a full recompute.

`changes` holds the fact rows inserted (`sign` 1) or deleted (`sign` -1) since the aggregate was
stored, and `facts` is the fact table with those changes applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_in_dates
from tillhouse.operators.joins import prefilter_by_ids
from tillhouse.operators.marts import PRODUCT_SUMS, daily_sales
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.scratch import materialize


def adjust_daily_sales(
    mart: DataFrame, changes: DataFrame, facts: DataFrame
) -> DataFrame:
    """Recompute only the dates in `changes`. Their totals are rounded, so deltas cannot be applied."""
    is_affected = is_in_dates(
        "order_date",
        (day for (day,) in changes.select("order_date").distinct().collect()),
    )
    return mart.filter(~is_affected).unionByName(daily_sales(facts.filter(is_affected)))


def adjust_customer_totals(
    totals: DataFrame, changes: DataFrame, facts: DataFrame
) -> DataFrame:
    """Apply `changes` to stored `marts.customer_totals`.

    Counts and sums are updated with deltas. First and last order dates cannot be retracted that way, so they
    are recomputed from the current `facts` for the few customers whose order count decreased on some date.
    """
    daily_deltas = materialize(
        changes.groupBy("customer_id", "order_date").agg(
            F.expr("sum(sign) AS total_orders"),
            F.expr("sum(sign * coalesce(quantity, 0L)) AS total_units"),
            F.expr("sum(IF(sign > 0, net_amount, -net_amount)) AS net_total"),
            F.expr("sum(IF(net_amount IS NULL, 0, sign)) AS net_count"),
        )
    )
    added_date_sql = "IF(total_orders > 0, order_date, NULL)"
    deltas = daily_deltas.selectExpr(
        "*",
        f"{added_date_sql} AS first_order_date",
        f"{added_date_sql} AS last_order_date",
    )
    updated_totals = (
        totals.unionByName(deltas.drop("order_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_units").alias("total_units"),
            F.expr(
                f"CAST(IF(sum(net_count) > 0, sum(net_total), NULL) AS {MONEY_TOTAL}) AS net_total"
            ),
            F.sum("net_count").alias("net_count"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
        .filter("total_orders > 0")
    )
    # Materialize so Spark has size statistics and, if there are few ids, filters the facts before aggregating.
    customers_to_recompute = materialize(
        daily_deltas.filter("total_orders < 0").select("customer_id").distinct()
    )
    recomputed_dates = (
        facts.groupBy("customer_id")
        .agg(
            F.min("order_date").alias("true_first"),
            F.max("order_date").alias("true_last"),
        )
        .join(customers_to_recompute, "customer_id", "semi")
    )
    return (
        updated_totals.join(recomputed_dates, "customer_id", "left")
        .withColumn("first_order_date", F.coalesce("true_first", "first_order_date"))
        .withColumn("last_order_date", F.coalesce("true_last", "last_order_date"))
        .select(*totals.columns)
    )


def adjust_product_totals(
    totals: DataFrame, changes: DataFrame, facts: DataFrame
) -> DataFrame:
    """Apply `changes` to stored `marts.product_totals`. A sum reverts to null when no non-null values remain."""
    deltas = changes.groupBy("product_id").agg(
        *(
            F.expr(f"sum(IF(sign > 0, {expr}, -1L * {expr})) AS {name}")
            for name, expr in PRODUCT_SUMS.items()
        ),
        *(
            F.expr(f"sum(IF({expr} IS NULL, 0, sign)) AS {name}_count")
            for name, expr in PRODUCT_SUMS.items()
        ),
    )
    dtypes = dict(totals.dtypes)
    return (
        totals.unionByName(deltas, allowMissingColumns=True)
        .unionByName(
            _compute_order_count_deltas(changes, facts), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(
            *(
                F.expr(f"CAST(sum({name}) AS {dtypes[name]}) AS {name}")
                for name in dtypes
                if name != "product_id"
            )
        )
        .withColumns(
            {
                name: F.expr(f"IF({name}_count > 0, {name}, NULL)")
                for name in PRODUCT_SUMS
            }
        )
        .filter("total_orders > 0")
    )


def _compute_order_count_deltas(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the change in distinct orders per product. An order counts while it has a row for any customer."""
    keys = ["order_id", "product_id"]
    row_deltas = materialize(
        changes.groupBy(*keys).agg(F.sum("sign").alias("gained")).filter("gained != 0")
    )
    current_counts = (
        prefilter_by_ids(facts.select(*keys), row_deltas, "order_id")
        .groupBy(*keys)
        .count()
    )
    return (
        row_deltas.join(current_counts, keys, "left")
        .fillna(0, ["count"])
        .groupBy("product_id")
        .agg(
            F.expr("count_if(count > 0) - count_if(count - gained > 0) AS total_orders")
        )
    )


def compute_changeset(
    current: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert and the keys to delete so that `current` matches `desired`."""
    key_conditions = [f"wanted.{name} = stored.{name}" for name in keys]
    value_columns = [name for name in desired.columns if name not in keys]
    is_unchanged = F.expr(
        " AND ".join(
            key_conditions
            + [f"wanted.{name} <=> stored.{name}" for name in value_columns]
        )
    )
    upserts = desired.alias("wanted").join(
        current.alias("stored"), is_unchanged, "anti"
    )
    return upserts, current.select(*keys).join(desired, list(keys), "anti")
