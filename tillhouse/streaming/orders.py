"""Streaming jobs for the orders feed. See `arrivals.start_feed_stream` for the `every` trigger interval."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql.streaming import StreamingQuery

from tillhouse.location import Location
from tillhouse.operators.marts import build_customer_mart
from tillhouse.operators.validation import check_orders, quality_counts
from tillhouse.plans.marts import refresh_customer_totals
from tillhouse.plans.merge import load_and_merge
from tillhouse.schemas import ORDERS, to_ddl
from tillhouse.segmentation.features import customer_features
from tillhouse.segmentation.model import SegmentModel
from tillhouse.segmentation.scoring import segment_customers
from tillhouse.session import create_small_df
from tillhouse.sources.landing import parse_file_date
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import start_feed_stream

log = logging.getLogger(__name__)

FILE_QUALITY_SCHEMA = {
    "file_date": "date",
    "raw_rows": "bigint",
    "total_count": "bigint",
    "valid_count": "bigint",
    "rejected_count": "bigint",
    "passed": "boolean",
}


def merge_arriving_orders(
    warehouse: Warehouse,
    then: Sequence[Callable[[Warehouse], object]] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Stage and merge each new orders file, quarantining invalid rows, then run the refresh callbacks in `then`.

    The fact table has a single writer, so all downstream tables are refreshed from this stream.
    Each order keeps the values from its latest file, even if files arrive out of order. A file with a
    missing column is reported and skipped; backfill its date once it is corrected.
    """

    def process_files(files: list[Location]) -> None:
        load_and_merge(warehouse, files, keep_newer=True)
        if warehouse.fact_orders.current():
            for refresh in then:
                refresh(warehouse)

    return start_feed_stream(warehouse, ORDERS, "merge_orders", process_files, every)


def refresh_segments(
    warehouse: Warehouse,
    model: SegmentModel,
    as_of: date | None = None,
    lifetime: str | None = None,
) -> None:
    """Rebuild the segments from the running per-customer totals, without re-aggregating the full fact table.

    Recency is calculated relative to `as_of`, which defaults to today in UTC.
    """
    customers_df = build_customer_mart(
        warehouse.dim_customer.read(), refresh_customer_totals(warehouse)
    )
    features_df = customer_features(
        customers_df, as_of or datetime.now(UTC).date(), model.agreed_lifetime(lifetime)
    )
    warehouse.segments.replace(segment_customers(features_df, model))


def watch_order_quality(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row of quality metrics per orders file. Files with no valid orders are flagged without failing."""
    table = warehouse.order_quality
    landing = warehouse.landing

    def process_files(files: list[Location]) -> None:
        existing_metrics = {
            row.file_date: row
            for row in table.read_or_empty(FILE_QUALITY_SCHEMA).collect()
        }
        # Zero-byte files never appear in a micro-batch, so find them by listing the directory.
        entries = (landing.root / ORDERS.name).entries()
        empty_file_dates = {
            parse_file_date(ORDERS, name)
            for name, is_dir, (size, _) in entries
            if not is_dir and not size
        }
        file_dates = {parse_file_date(ORDERS, file.name) for file in files} | (
            empty_file_dates - {None, *existing_metrics}
        )
        new_metrics = {
            file_date: (file_date, 0, 0, 0, 0, False)
            for file_date in sorted(file_dates)
        }
        raw_df = landing.take_in(ORDERS, files).rows
        new_metrics |= {
            row[0]: row
            for row in quality_counts(raw_df, check_orders(raw_df))
            .select(*FILE_QUALITY_SCHEMA)
            .collect()
        }
        for file_date, (*_, passed) in new_metrics.items():
            if not passed:
                log.warning("%s: the orders file has no valid order", file_date)
        table.replace(
            create_small_df(
                warehouse.spark,
                (existing_metrics | new_metrics).values(),
                to_ddl(FILE_QUALITY_SCHEMA),
            ).coalesce(1)
        )

    return start_feed_stream(warehouse, ORDERS, "order_quality", process_files, every)
