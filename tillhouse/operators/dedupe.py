"""Skew-tolerant deduplication and ranking of rows that share a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import null_safe_join_condition
from tillhouse.scratch import materialize


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows where `key` is null."""
    return df.filter(F.col(key).isNotNull())


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key, ordered by default by the non-key columns (ascending, nulls last).

    Null keys form one group. Spark also applies this top-1 filter before the shuffle, so each task
    emits at most one row per key and even heavily duplicated keys cause no skew.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(order_by or _tiebreaker_columns(df, keys))
    )
    return (
        df.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def rank_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    task_rows: int = 100_000,
) -> DataFrame:
    """Add `duplicate_rank`, a 1-based row number per key, ordered by `order_by` and then the non-key columns.

    Every row is kept, so nothing can be reduced before the shuffle. Hot keys with more than `task_rows`
    rows are therefore ranked across multiple tasks, with the same result.
    """
    sort_columns = [*order_by, *_tiebreaker_columns(df, keys)]
    rank = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*sort_columns))
        .cast("bigint")
    )
    hot_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > task_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return df.withColumn("duplicate_rank", rank)
    df = df.alias("row")
    hot_keys = materialize(hot_keys).alias("crowded")
    is_hot_key = null_safe_join_condition(keys, "row", "crowded")
    unskewed = df.join(hot_keys, is_hot_key, "anti").withColumn("duplicate_rank", rank)
    return unskewed.unionByName(
        _rank_in_slices(
            df.join(hot_keys, is_hot_key, "semi"), keys, sort_columns, task_rows
        )
    )


def _rank_in_slices(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[Column], task_rows: int
) -> DataFrame:
    """Rank by collapsing identical rows, range-partitioning them and offsetting each slice by the rows before it."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses.
    sliced = materialize(
        distinct_rows.repartitionByRange(*keys, *sort_columns).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("_copies").alias("_rows"))
        .withColumn(
            "_offset",
            F.sum("_rows").over(running_window.partitionBy(*keys).orderBy("_slice"))
            - F.col("_rows"),
        )
    )
    running_counts = sliced.withColumn(
        "_seen",
        F.sum("_copies").over(
            running_window.partitionBy(*keys, "_slice").orderBy(*sort_columns)
        ),
    )
    rank_ranges = (
        running_counts.alias("row")
        .join(
            offsets.alias("slice"),
            null_safe_join_condition([*keys, "_slice"], "row", "slice"),
        )
        .selectExpr("row.*", "_offset + _seen AS _last")
    )
    # Explode identical rows in chunks of at most `task_rows`, distributing the chunks across tasks first.
    return (
        rank_ranges.selectExpr(
            "*",
            f"explode(sequence(_last - _copies + 1, _last, {task_rows}L)) AS _first",
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys, "_first")
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {task_rows} - 1, _last))) AS duplicate_rank",
        )
        .select(*df.columns, "duplicate_rank")
    )


def _tiebreaker_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in df.columns if name not in keys] or [
        F.asc(keys[0])
    ]
