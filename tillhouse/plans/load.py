"""Load one process date's files into both dimensions, the staging table and the quarantine."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.errors import NoValidOrdersError
from tillhouse.location import Location
from tillhouse.operators import validation
from tillhouse.operators.dimensions import build_dimension, flag_known_ids
from tillhouse.operators.events import deduplicate_events, filter_new_events
from tillhouse.operators.joins import HotIds
from tillhouse.operators.orders import add_load_timestamp
from tillhouse.operators.snapshots import Snapshot
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, UNREADABLE_ID, Feed
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.csv_files import CSV_OPTIONS
from tillhouse.sources.tables import Table, Version
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OrderCounts:
    """Total, valid and rejected counts of the orders that reached validation for one process date."""

    total: int = 0
    valid: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: snapshot dates, order counts, up to 20 rejected orders, and the rejected event files."""

    process_date: date
    customer_snapshot: date
    product_snapshot: date
    orders: OrderCounts
    first_rejects: list[dict]
    refused_event_files: dict[str, str]


def run_load(
    warehouse: Warehouse,
    process_date: date,
    *,
    strict: bool = False,
    known_ids_only: bool = False,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Load one process date. A rerun overwrites that date's outputs.

    A missing input fails before anything is written. If no order is valid, the quarantine is written
    for debugging, the dimensions are left unchanged, and `NoValidOrdersError` is raised.
    `strict` also quarantines duplicates and rows without an id, which are otherwise dropped.
    `known_ids_only` rejects orders whose customer or product is not in the effective snapshot.
    """
    landing = warehouse.landing
    orders_df = landing.read_day(ORDERS, process_date)
    customers = landing.snapshot(CUSTOMERS, process_date)
    products = landing.snapshot(PRODUCTS, process_date)
    landing.require_files(EVENTS)

    tagged_df = (
        validation.check_orders_strictly(orders_df)
        if strict
        else validation.check_orders(orders_df)
    )
    if known_ids_only:
        hot_ids = HotIds.find(orders_df, "customer_id", "product_id")
        for snapshot in (customers, products):
            join_key = snapshot.feed.key
            tagged_df = flag_known_ids(
                tagged_df, snapshot.rows.select(join_key).distinct(), join_key, hot_ids
            )
        rules = validation.STRICT_RULES if strict else validation.STANDARD_RULES
        tagged_df = validation.tag_rejections(
            tagged_df, rules | validation.KNOWN_ID_RULES
        )
    counts = stage_orders(warehouse, tagged_df, [process_date], loaded_at)[process_date]

    if not counts.valid:
        _report_rejects(warehouse, process_date)
        raise NoValidOrdersError(
            f"none of the {counts.total} orders of {process_date} is valid"
        )
    first_rejects, *_, rejected_files = run_concurrently(
        warehouse.spark,
        partial(_report_rejects, warehouse, process_date),
        partial(replace_dimension, warehouse, customers),
        partial(replace_dimension, warehouse, products),
        partial(load_events, warehouse),
    )
    return LoadReport(
        process_date, customers.day, products.day, counts, first_rejects, rejected_files
    )


def stage_orders(
    warehouse: Warehouse,
    tagged_df: DataFrame,
    days: Iterable[date] = (),
    loaded_at: datetime | None = None,
) -> dict[date, OrderCounts]:
    """Overwrite the staging and quarantine partitions for every date in `tagged_df`; return order counts by date.

    `days` lists dates to overwrite even if their files contain no orders. Empty partitions are still
    written, so that no stale data remains from an earlier run of the same date.
    """
    timestamped_df = add_load_timestamp(
        tagged_df, loaded_at or datetime.now(UTC).replace(tzinfo=None)
    )
    with cached(timestamped_df):
        counts = dict.fromkeys(days, OrderCounts())
        counts |= {
            day: OrderCounts(*values)
            for day, *values in validation.validation_counts(timestamped_df).collect()
        }
        valid_counts = {day: day_counts.valid for day, day_counts in counts.items()}
        rejected_counts = {
            day: day_counts.rejected for day, day_counts in counts.items()
        }
        # Keep the duplicate rank, if present, until the write: it spreads identical rows across tasks.
        rejected_df = validation.append_unreadable_ids_to_reasons(
            timestamped_df.filter(validation.IS_REJECTED)
        )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.staging.replace_dates,
                validation.filter_valid_rows(timestamped_df),
                valid_counts,
            ),
            partial(warehouse.quarantine.replace_dates, rejected_df, rejected_counts),
        )
    counts = dict(sorted(counts.items()))
    for day, day_counts in counts.items():
        log.info(
            "%s: %d orders, %d valid, %d rejected",
            day,
            day_counts.total,
            day_counts.valid,
            day_counts.rejected,
        )
    return counts


def load_dimension(warehouse: Warehouse, feed: Feed, as_of: date) -> Table:
    """Overwrite a dimension from the snapshot in effect on `as_of`."""
    return replace_dimension(warehouse, warehouse.landing.snapshot(feed, as_of))


def replace_dimension(warehouse: Warehouse, snapshot: Snapshot) -> Table:
    """Fully overwrite a dimension, dropping ids that are not in the snapshot."""
    table = warehouse.dimension(snapshot.feed)

    def write_dimension(df: DataFrame) -> Version:
        return table.replace(
            build_dimension(snapshot._replace(rows=df)),
            snapshot_date=snapshot.day.isoformat(),
        )

    _store_and_quarantine(warehouse, snapshot.feed, snapshot.rows, write_dimension)
    return table


def load_events(warehouse: Warehouse) -> dict[str, str]:
    """Load all event files into the event log, deduplicated by id; return rejection reasons by file name.

    The log tracks the files it has ingested, so a daily run reads only new ones. If an ingested file has
    since been modified or removed, the log is rebuilt.
    """
    landing = warehouse.landing
    ingested_files = warehouse.events.note("files")
    landing_files = {
        name: list(fingerprint)
        for name, fingerprint in landing.footprints(EVENTS).items()
    }
    if ingested_files and all(
        landing_files.get(name) == fingerprint
        for name, fingerprint in ingested_files.items()
    ):
        new_files = [
            landing.root / EVENTS.name / name
            for name in landing_files
            if name not in ingested_files
        ]
        return append_events(warehouse, EVENTS, new_files)
    events_df, _, rejected_files = landing.take_in(
        EVENTS, landing.require_files(EVENTS)
    )
    accepted_files = {
        name: fingerprint
        for name, fingerprint in landing_files.items()
        if name not in rejected_files
    }

    def write_events(df: DataFrame) -> Version:
        return warehouse.events.replace(deduplicate_events(df), files=accepted_files)

    _store_and_quarantine(warehouse, EVENTS, events_df, write_events)
    return rejected_files


def append_events(
    warehouse: Warehouse, feed: Feed, files: Sequence[Location]
) -> dict[str, str]:
    """Append the events in `files` that are not yet in the log; return rejection reasons by file name."""
    event_log = warehouse.event_log(feed)
    landing = warehouse.landing
    events_df, accepted_files, rejected_files = landing.take_in(feed, files)
    ingested_files = (event_log.note("files") or {}) | {
        file.name: landing.footprint(file) for file in accepted_files
    }

    def write_events(df: DataFrame) -> Version:
        if not event_log.current():
            return event_log.append(deduplicate_events(df), files=ingested_files)
        with cached(deduplicate_events(df)) as batch:
            return event_log.append(
                filter_new_events(batch, event_log.read()).hint("rebalance"),
                files=ingested_files,
            )

    if accepted_files:
        _store_and_quarantine(warehouse, feed, events_df, write_events)
    return rejected_files


def _store_and_quarantine(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    write_fn: Callable[[DataFrame], Version],
) -> None:
    """Write a snapshot or events, count rows with an unparseable id in the same pass, then quarantine those as CSV."""
    if UNREADABLE_ID not in df.columns:
        write_fn(df)
        return
    observation = Observation()
    version = write_fn(df.observe(observation, F.count(UNREADABLE_ID).alias("lines")))
    malformed_df = df.filter(F.isnotnull(UNREADABLE_ID))
    # Spark reports no observed count for a plan that turns out to be empty.
    if observation.get.get("lines") != 0 and not malformed_df.isEmpty():
        quarantine_dir = (
            warehouse.unreadable_lines / feed.name / f"version={version.number}"
        )
        malformed_df.write.options(**CSV_OPTIONS).csv(quarantine_dir.path)
        log.warning(
            "lines whose %s is no integer were set aside in %s; are the ids text?",
            feed.key,
            quarantine_dir,
        )


def _report_rejects(warehouse: Warehouse, process_date: date) -> list[dict]:
    preview_df = validation.rejection_preview(
        warehouse.quarantine.read([process_date])
    ).drop("file_date")
    rejects = [row.asDict() for row in preview_df.collect()]
    for reject in rejects:
        log.info(
            "rejected %s", " ".join(f"{name}={value}" for name, value in reject.items())
        )
    return rejects
