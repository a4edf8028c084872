"""Deduplication for the site's event log, which has at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.joins import prefilter_by_ids
from tillhouse.schemas import UNREADABLE_ID


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per `event_id`. Events with a null id are deduplicated to one row rather than dropped.

    Rows with an unparseable id are excluded; the load jobs quarantine them.
    """
    parseable_events = (
        events.filter(F.isnull(UNREADABLE_ID))
        if UNREADABLE_ID in events.columns
        else events
    )
    return deduplicate_by_key(
        parseable_events.drop("file_date", UNREADABLE_ID), ["event_id"]
    )


def filter_new_events(events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return events whose id is not in `event_log`. The log is prefiltered by id to reduce the shuffle."""
    logged_ids = event_log.select("event_id")
    seen_ids = prefilter_by_ids(logged_ids, events, "event_id").unionByName(
        logged_ids.filter("event_id IS NULL")
    )
    return events.join(seen_ids.toDF("seen_id"), F.expr("event_id <=> seen_id"), "anti")
