"""The end-to-end daily pipeline: load, merge, marts, segments and publish."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any
from urllib.parse import quote

from tillhouse.location import Location
from tillhouse.operators.snapshots import find_snapshot_as_of
from tillhouse.plans.exchange import publish_tables
from tillhouse.plans.load import load_events, replace_dimension, run_load
from tillhouse.plans.marts import rebuild_marts, refresh_marts
from tillhouse.plans.merge import BackfillReport, merge_staged, run_backfill
from tillhouse.plans.segments import run_scoring, write_features
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS
from tillhouse.segmentation.features import scoring_input
from tillhouse.segmentation.model import load_model
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily(
    warehouse: Warehouse,
    logical_date: date,
    model_dir: str,
    *,
    run_id: str | None = None,
    incremental: bool = False,
    strict: bool = False,
    known_ids_only: bool = False,
    lifetime: str | None = None,
    publish_to: str | None = None,
    publish_format: str | None = None,
    loaded_at: datetime | None = None,
) -> dict[str, Any]:
    """Process the day before `logical_date`, and return each stage's report as plain JSON values.

    Each stage is idempotent and starts only after the previous one succeeds, so an interrupted run
    can be retried. A retry with the same `run_id` skips completed stages, unless an input file,
    the model or an option has changed.

    With `incremental`, the marts are refreshed from the merged changes instead of fully rebuilt. With
    `publish_to`, the run ends by publishing its tables to that database; see `publish_tables`. See `run_load`
    for `strict` and `known_ids_only`. `lifetime` defaults to the model's setting and must not conflict with it.
    """
    process_date = logical_date - timedelta(days=1)
    model = load_model(warehouse.spark, model_dir)
    lifetime = model.agreed_lifetime(lifetime)

    def load() -> dict:
        report = run_load(
            warehouse,
            process_date,
            strict=strict,
            known_ids_only=known_ids_only,
            loaded_at=loaded_at,
        )
        return asdict(report)

    def merge() -> dict:
        version = merge_staged(warehouse, [process_date])
        return {
            "fact_version": version.number,
            "updated_rows": version.merges[-1].overwritten,
        }

    def marts() -> dict:
        (refresh_marts if incremental else rebuild_marts)(warehouse)
        return {"fact_version": warehouse.daily_sales.note("fact_version")}

    def segments() -> dict:
        write_features(warehouse, process_date, lifetime)
        scoring_report, _ = run_concurrently(
            warehouse.spark,
            lambda: run_scoring(warehouse, model),
            lambda: warehouse.scoring_input.replace(
                scoring_input(warehouse.features.read())
            ),
        )
        return asdict(scoring_report)

    def publish() -> dict:
        return {
            "tables": publish_tables(warehouse, publish_to, table_format=publish_format)
        }

    checkpoint_dir = None
    if run_id:
        options = model, strict, known_ids_only, lifetime, publish_to, publish_format
        input_digest = _input_digest(warehouse, process_date, options)
        checkpoint_dir = (
            warehouse.runs / f"{process_date}_{quote(run_id, safe='')}_{input_digest}"
        )
    stages = [load, merge, marts, segments, *([publish] if publish_to else [])]
    return {stage.__name__: _run_stage_once(stage, checkpoint_dir) for stage in stages}


def run_catch_up(
    warehouse: Warehouse, first: date, last: date, as_of: date | None = None
) -> BackfillReport:
    """Backfill a warehouse, which may be empty, from the orders files for a range of process dates.

    Dimensions are overwritten from the snapshots in effect on `as_of` (default `last`); if either is missing,
    nothing is written. The event log and the three marts are also updated. Rejected files and dates without
    a valid order are reported but do not fail the run.
    """
    snapshots = [
        warehouse.landing.snapshot(feed, as_of or last)
        for feed in (CUSTOMERS, PRODUCTS)
    ]
    report, rejected_event_files, *_ = run_concurrently(
        warehouse.spark,
        partial(run_backfill, warehouse, first, last),
        lambda: load_events(warehouse) if warehouse.landing.files(EVENTS) else {},
        *(partial(replace_dimension, warehouse, snapshot) for snapshot in snapshots),
    )
    if not warehouse.fact_orders.current():
        warehouse.fact_orders.replace(
            warehouse.fact_orders.read_or_empty(warehouse.fact_columns)
        )
    rebuild_marts(warehouse)
    return replace(report, refused_files=report.refused_files | rejected_event_files)


def _input_digest(warehouse: Warehouse, process_date: date, options: tuple) -> str:
    """Return a hash that changes whenever an input file is added, removed or redelivered, or an option changes."""
    landing = warehouse.landing
    feed_dates = [
        (feed, find_snapshot_as_of(landing.dates(feed), process_date))
        for feed in (CUSTOMERS, PRODUCTS)
    ]
    files = [
        landing.file(feed, day)
        for feed, day in [(ORDERS, process_date), *feed_dates]
        if day
    ]
    fingerprints = {
        file.name: landing.footprint(file) for file in files
    } | landing.footprints(EVENTS)
    return hashlib.sha256(repr((fingerprints, options)).encode()).hexdigest()[:16]


def _run_stage_once(
    stage: Callable[[], dict], checkpoint_dir: Location | None
) -> dict[str, Any]:
    """Run a stage and checkpoint its report, or return the report checkpointed by an earlier attempt."""
    file_name = f"{stage.__name__}.json"
    if checkpoint_dir and (checkpoint_dir / file_name).exists():
        log.info("%s: stage %s is already done", checkpoint_dir.name, stage.__name__)
        return json.loads((checkpoint_dir / file_name).first_line())
    report_json = json.dumps(stage(), default=str)
    if checkpoint_dir:
        checkpoint_dir.publish(file_name, report_json)
    return json.loads(report_json)
