"""Streaming jobs for the event and snapshot feeds. See `arrivals.start_feed_stream` for the `every` trigger interval."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillhouse.location import Location
from tillhouse.operators.snapshots import Snapshot
from tillhouse.plans.load import append_events, replace_dimension
from tillhouse.schemas import EVENTS, Feed
from tillhouse.sources.landing import parse_file_date
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import start_feed_stream


def log_arriving_events(
    warehouse: Warehouse, feed: Feed = EVENTS, every: str | None = None
) -> StreamingQuery:
    """Append new events to the event log, deduplicating against its full history. Files without IDs are reported.

    With `schemas.EVENT_LINES` as `feed`, a separate log stores every field as a string, including unknown fields.

    The log itself tracks which IDs have been ingested. Streaming `dropDuplicates` would also keep them all in the
    state store, since no watermark applies, and would cause skew by sending every duplicate of a hot key to one task.
    """
    job_name = warehouse.event_log(feed).root.name
    return start_feed_stream(
        warehouse, feed, job_name, partial(append_events, warehouse, feed), every
    )


def follow_snapshots(
    warehouse: Warehouse, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Overwrite a dimension whenever a newer snapshot lands. Stale snapshots are ignored and invalid ones reported."""

    def process_files(files: list[Location]) -> None:
        accepted_files = warehouse.landing.take_in(feed, files).accepted
        latest_date = max(
            (parse_file_date(feed, file.name) for file in accepted_files), default=None
        )
        if latest_date and latest_date.isoformat() > (
            warehouse.dimension(feed).note("snapshot_date") or ""
        ):
            replace_dimension(
                warehouse,
                Snapshot(
                    feed, latest_date, warehouse.landing.read_day(feed, latest_date)
                ),
            )

    return start_feed_stream(
        warehouse, feed, f"{feed.name}_snapshots", process_files, every
    )
