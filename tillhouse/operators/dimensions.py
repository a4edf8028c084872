"""Build dimensions from snapshots and check the foreign keys of orders against them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import drop_null_keys, deduplicate_by_key
from tillhouse.operators.joins import HotIds
from tillhouse.operators.snapshots import Snapshot, with_snapshot_date
from tillhouse.schemas import Feed


def build_dimension(snapshot: Snapshot) -> DataFrame:
    """Select the feed's declared columns from a snapshot, dropping null keys and deduplicating by key."""
    feed = snapshot.feed
    return deduplicate_by_key(
        drop_null_keys(snapshot.rows, feed.key).select(*feed.columns), [feed.key]
    )


def build_dimension_history(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Build the dimension for every snapshot, with one row per key and `file_date`."""
    history = drop_null_keys(snapshots, feed.key).select(*feed.columns, "file_date")
    return deduplicate_by_key(history, [feed.key, "file_date"])


def flag_known_ids(
    df: DataFrame, dimension: DataFrame, key: str, hot_ids: HotIds | None = None
) -> DataFrame:
    """Add `<entity>_known`, true if `<entity>_id` is in the dimension. Pass `hot_ids` for unaggregated orders."""
    flag_column = f"{key.removesuffix('_id')}_known"
    known_ids = dimension.selectExpr(key, f"true AS {flag_column}")
    joined = (
        hot_ids.join(df, known_ids, key, "left")
        if hot_ids
        else df.join(known_ids, key, "left")
    )
    return joined.fillna({flag_column: False})


def look_up_in_snapshots(
    orders: DataFrame,
    snapshots: DataFrame,
    key: str,
    snapshot_dates: Sequence[date],
    hot_ids: HotIds,
) -> DataFrame:
    """Check each order's `<entity>_id` against the latest snapshot as of its `file_date`.

    Adds `<entity>_known` and, for unknown ids, `<entity>_listed_on`: the date of the first later snapshot with the id.
    """
    entity = key.removesuffix("_id")
    # Each set is bounded by the number of snapshots, however often the id is duplicated.
    dates_by_id = (
        drop_null_keys(snapshots, key)
        .groupBy(key)
        .agg(F.collect_set("file_date").alias("_listed"))
    )
    is_known_sql = "coalesce(array_contains(_listed, snapshot_date), false)"
    return hot_ids.join(
        with_snapshot_date(orders, "file_date", snapshot_dates),
        dates_by_id,
        key,
        "left",
    ).selectExpr(
        *orders.columns,
        f"{is_known_sql} AS {entity}_known",
        f"IF({is_known_sql}, NULL, array_min(filter(_listed, day -> day > file_date))) AS {entity}_listed_on",
    )
