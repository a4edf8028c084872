"""As-of lookups that find the latest snapshot on or before a given date."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import date_literal
from tillhouse.schemas import Feed
from tillhouse.session import create_small_df


class Snapshot(NamedTuple):
    """The raw rows of one full extract from a customer or product feed."""

    feed: Feed
    day: date
    rows: DataFrame


def find_snapshot_as_of(
    snapshot_dates: Iterable[date], as_of_date: date
) -> date | None:
    """Return the latest snapshot date on or before `as_of_date`, if any."""
    return max(
        (candidate for candidate in snapshot_dates if candidate <= as_of_date),
        default=None,
    )


def require_snapshot(
    snapshot_dates: Iterable[date], as_of_date: date, feed_name: str
) -> date:
    """Return the result of `find_snapshot_as_of`, raising `FileNotFoundError` if there is no snapshot."""
    if (snapshot_date := find_snapshot_as_of(snapshot_dates, as_of_date)) is None:
        raise FileNotFoundError(
            f"the {feed_name} feed has no snapshot in force on {as_of_date}"
        )
    return snapshot_date


def build_snapshot_sequence(
    spark: SparkSession, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build a DataFrame of each snapshot's `file_date`, `previous_date` and `next_date`."""
    padded = [None, *sorted(snapshot_dates), None]
    return create_small_df(
        spark,
        zip(padded, padded[1:], padded[2:]),
        "previous_date date, file_date date, next_date date",
    )


def with_snapshot_date(
    df: DataFrame, date_column: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Add the latest `snapshot_date` as of each row's date, or null before the first snapshot.

    This as-of lookup is an equi-join with a calendar table. The calendar has one row per day between the
    first and last snapshots regardless of data volume, so it is safe to broadcast.
    """
    if not snapshot_dates:
        return df.withColumn("snapshot_date", F.lit(None).cast("date"))
    calendar = build_snapshot_sequence(df.sparkSession, snapshot_dates).selectExpr(
        "file_date AS snapshot_date",
        "explode(sequence(file_date, coalesce(next_date - 1, file_date))) AS _day",
    )
    max_date_sql = date_literal(max(snapshot_dates))
    clamped = df.selectExpr(
        "*",
        f"IF({date_column} > {max_date_sql}, {max_date_sql}, {date_column}) AS _day",
    )
    return clamped.join(F.broadcast(calendar), "_day", "left").drop("_day")
