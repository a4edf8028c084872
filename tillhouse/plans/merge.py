"""Merge staged orders into the fact table for one or more process dates."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.location import Location
from tillhouse.operators.upsert import get_latest_versions
from tillhouse.operators.validation import check_orders
from tillhouse.plans.load import OrderCounts, stage_orders
from tillhouse.schemas import FACT_KEY, ORDERS, STAGED_ORDER_SCHEMA
from tillhouse.sources.landing import parse_file_date
from tillhouse.sources.tables import Version
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Order counts per delivered date, the dates with nothing to merge, and rejection reasons by file name."""

    orders: dict[date, OrderCounts]
    without_file: list[date]
    without_valid_orders: list[date]
    refused_files: dict[str, str]


def merge_staged(
    warehouse: Warehouse, days: Sequence[date], *, keep_newer: bool = False
) -> Version:
    """Upsert the staging partitions for `days` into the fact table, as if applied sequentially, oldest first.

    The merge key is order and customer, so an order resent under another customer gets a second row.
    The last write wins even if its date is older, unless `keep_newer` is set to preserve rows from later files.
    """
    for day in days:
        if not warehouse.staging.folder(day).exists():
            raise FileNotFoundError(f"{day} has not been staged")
    staged = warehouse.staging.read(days).select(*STAGED_ORDER_SCHEMA, "file_date")
    source_df = (
        get_latest_versions(staged)
        if len(days) > 1
        else staged.withColumnRenamed("file_date", "source_date")
    )

    table = warehouse.fact_orders
    high_watermark = table.note("newest_source_date") or date.min.isoformat()
    min_date = min(days).isoformat()
    if keep_newer and high_watermark > min_date:
        newer_df = (
            table.read()
            .filter(f"source_date > DATE'{min_date}'")
            .selectExpr(*FACT_KEY, "source_date AS stored")
        )
        source_df = source_df.join(newer_df, FACT_KEY, "left").filter(
            F.expr("stored IS NULL OR stored <= source_date")
        )
    return table.merge(
        source_df, newest_source_date=max(high_watermark, max(days).isoformat())
    )


def load_and_merge(
    warehouse: Warehouse,
    files: Sequence[Location],
    *,
    keep_newer: bool = False,
    loaded_at: datetime | None = None,
) -> tuple[dict[date, OrderCounts], dict[str, str]]:
    """Stage, quarantine and merge orders files; return order counts by date and rejection reasons by file name.

    If a file is rejected, any data previously staged for its date is left unchanged.
    """
    orders_df, accepted_files, rejected_files = warehouse.landing.take_in(ORDERS, files)
    days = [parse_file_date(ORDERS, file.name) for file in accepted_files]
    counts = stage_orders(warehouse, check_orders(orders_df), days, loaded_at)
    if days_to_merge := [day for day, day_counts in counts.items() if day_counts.valid]:
        merge_staged(warehouse, days_to_merge, keep_newer=keep_newer)
    return counts, rejected_files


def run_backfill(
    warehouse: Warehouse, first: date, last: date, *, loaded_at: datetime | None = None
) -> BackfillReport:
    """Load and merge the orders files for an inclusive range of process dates.

    All files are read in one pass and merged in a single commit, so an interrupted backfill is safe to
    rerun. Dates without a usable file or without a valid order are reported and do not block the others.
    """
    if first > last:
        raise UsageError(f"the range from {first} to {last} is empty")
    date_range = [
        first + timedelta(days=offset) for offset in range((last - first).days + 1)
    ]
    file_dates = [
        day for day in warehouse.landing.dates(ORDERS) if first <= day <= last
    ]
    files = [warehouse.landing.file(ORDERS, day) for day in file_dates]
    counts, rejected_files = load_and_merge(warehouse, files, loaded_at=loaded_at)

    report = BackfillReport(
        orders=counts,
        without_file=[day for day in date_range if day not in file_dates],
        without_valid_orders=[
            day for day, day_counts in counts.items() if not day_counts.valid
        ],
        refused_files=rejected_files,
    )
    for day in report.without_file:
        log.info("%s: no orders file", day)
    for day in report.without_valid_orders:
        log.info("%s: no valid order", day)
    return report
