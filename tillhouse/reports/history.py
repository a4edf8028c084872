"""Dimension history reconstructed from snapshots, since each load overwrites the dimension table.

`history` is the result of `dimensions.build_dimension_history`, with one row per id and snapshot, which bounds
the size of every window partition here. `dates` lists all snapshot dates, including those with no valid rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import changed_columns
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.marts import GROUP_PROFIT, profit_terms
from tillhouse.operators.snapshots import build_snapshot_sequence, with_snapshot_date
from tillhouse.schemas import Feed


def snapshot_changes(
    history: DataFrame, dates: Sequence[date], feed: Feed
) -> DataFrame:
    """Return the ids added, removed or changed in each snapshot relative to the previous snapshot."""
    key_window = Window.partitionBy(feed.key).orderBy("file_date")
    window_columns = {
        "listed_before": F.lag("file_date")
        .over(key_window)
        .eqNullSafe(F.col("previous_date")),
        "listed_after": F.lead("file_date")
        .over(key_window)
        .eqNullSafe(F.col("next_date")),
        "previous": F.lag(F.struct(*feed.attributes)).over(key_window),
    }
    # Each row emits up to two changes: added or changed in its own snapshot, and removed in the next.
    changes_expr = """stack(2,
        file_date, previous_date,
        CASE WHEN NOT listed_before THEN 'added' WHEN changed != '' THEN 'changed' END,
        IF(listed_before, changed, ''),
        next_date, file_date, IF(listed_after, NULL, 'removed'), ''
    ) AS (snapshot_date, previous_date, change_type, changed_columns)"""
    return (
        _with_adjacent_snapshot_dates(history, dates)
        .withColumns(window_columns)
        .withColumn("changed", changed_columns(feed.attributes, "previous"))
        .selectExpr(feed.key, changes_expr)
        .dropna()
        .select(
            "snapshot_date", feed.key, "previous_date", "change_type", "changed_columns"
        )
    )


def validity_periods(
    history: DataFrame, dates: Sequence[date], key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity periods, with `valid_to` exclusive.

    Returns one row per id and run of consecutive snapshots with the same values in `tracked_cols`.
    """
    key_window = Window.partitionBy(key).orderBy("file_date")
    expected_previous = F.struct(
        F.col("previous_date").alias("file_date"), *tracked_cols
    )
    continues_run = (
        F.lag(F.struct("file_date", *tracked_cols))
        .over(key_window)
        .eqNullSafe(expected_previous)
    )
    return (
        _with_adjacent_snapshot_dates(history, dates)
        .withColumn("run_start", F.when(~continues_run, F.col("file_date")))
        .withColumn("valid_from", F.max("run_start").over(key_window))
        .groupBy(key, "valid_from", *tracked_cols)
        .agg(F.max_by("next_date", "file_date").alias("valid_to"))
        .select(key, "valid_from", "valid_to", *tracked_cols)
    )


def price_periods(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the validity periods of each product's price and cost."""
    return validity_periods(history, dates, "product_id", ["price", "cost"])


def historic_profit(
    facts: DataFrame, history: DataFrame, dates: Sequence[date], products: DataFrame
) -> DataFrame:
    """Compute each product's profit at the cost as of each order date and at the current cost in `products`."""
    snapshot_totals = (
        with_snapshot_date(facts, "order_date", dates)
        .groupBy("product_id", "snapshot_date")
        .agg(F.count("*").alias("facts"), *profit_terms())
    )
    costs = history.selectExpr("product_id", "file_date AS snapshot_date", "cost")
    return (
        snapshot_totals.join(costs, ["product_id", "snapshot_date"], "left")
        .groupBy("product_id")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.expr("sum(IF(cost IS NULL, facts, 0)) AS uncosted_rows"),
            round_to_cents(F.expr(f"sum({GROUP_PROFIT})")).alias("historic_profit"),
            F.sum("costed_net").alias("costed_net"),
            F.sum("costed_units").alias("costed_units"),
        )
        .join(products.select("product_id", "cost"), "product_id", "left")
        .withColumn("current_profit", round_to_cents(F.expr(GROUP_PROFIT)))
        .drop("cost", "costed_net", "costed_units")
    )


def _with_adjacent_snapshot_dates(
    history: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add the previous and next snapshot dates to each row.

    The sequence has one row per snapshot and is broadcast; a shuffle join would put each snapshot in one task.
    """
    return history.join(
        F.broadcast(build_snapshot_sequence(history.sparkSession, dates)), "file_date"
    )
