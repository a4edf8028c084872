"""Run a job against a data root, and print its report as JSON."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.plans.compaction import run_compaction
from tillhouse.plans.daily import run_catch_up, run_daily
from tillhouse.plans.exchange import adopt_facts, import_facts, publish_tables
from tillhouse.plans.load import run_load
from tillhouse.plans.marts import rebuild_marts, refresh_daily_sales, refresh_marts
from tillhouse.plans.merge import run_backfill
from tillhouse.plans.segments import (
    run_refinement,
    run_scoring,
    run_training,
    write_features,
)
from tillhouse.queries import (
    deliveries,
    facts,
    loading,
    quality,
    sales,
    segments,
    streams,
)
from tillhouse.reports import live
from tillhouse.schemas import CUSTOMERS, EVENT_LINES, PRODUCTS, TEXT_ID_COLUMNS
from tillhouse.segmentation import kmeans
from tillhouse.segmentation.model import load_model
from tillhouse.session import build_session
from tillhouse.sources.csv_files import DEFAULT_DIALECT, Dialect
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.feeds import follow_snapshots, log_arriving_events
from tillhouse.streaming.orders import (
    merge_arriving_orders,
    refresh_segments,
    watch_order_quality,
)

log = logging.getLogger("tillhouse")

Options = argparse.Namespace

PREVIEW_ROWS = 20


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `tillhouse.queries`, keyed by name."""
    return {
        name: function
        for module in (loading, deliveries, quality, facts, sales, segments, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def adopt(warehouse: Warehouse, options: Options) -> Any:
    """Initialize the fact table from existing Parquet files or a catalog table, without modifying the source."""
    if options.table:
        return {
            "fact_version": import_facts(
                warehouse, warehouse.spark.table(options.table)
            ).number
        }
    return {"fact_version": adopt_facts(warehouse, options.facts).number}


def load(warehouse: Warehouse, options: Options) -> Any:
    """Load one process date's files into the dimension, staging and quarantine tables."""
    return asdict(
        run_load(
            warehouse,
            options.process_date,
            strict=options.strict,
            known_ids_only=options.known_ids_only,
        )
    )


def daily(warehouse: Warehouse, options: Options) -> Any:
    """Load, merge, rebuild the marts and publish segments for the day before the logical date."""
    return run_daily(
        warehouse,
        options.logical_date,
        options.model,
        run_id=options.run_id,
        incremental=options.incremental,
        strict=options.strict,
        known_ids_only=options.known_ids_only,
        lifetime=options.lifetime,
        publish_to=options.database,
        publish_format=options.format,
    )


def backfill(warehouse: Warehouse, options: Options) -> Any:
    """Load and merge the order files for a range of process dates."""
    result = asdict(
        (run_catch_up if options.everything else run_backfill)(
            warehouse, options.first, options.last
        )
    )
    return result | {
        "orders": {day.isoformat(): counts for day, counts in result["orders"].items()}
    }


def marts(warehouse: Warehouse, options: Options) -> Any:
    """Refresh the three marts and the feature table from the stored facts and dimensions."""
    (refresh_marts if options.incremental else rebuild_marts)(warehouse)
    write_features(warehouse, options.as_of, options.lifetime or "activity")
    return {"fact_version": warehouse.customer_360.note("fact_version")}


def train(warehouse: Warehouse, options: Options) -> Any:
    """Train a segmentation model on the feature table and save it."""
    params = {
        "clusters": options.clusters,
        "starts": options.starts,
        "seed": options.seed,
    }
    features = warehouse.features
    return asdict(
        run_training(
            features.read(), options.model, lifetime=features.note("lifetime"), **params
        )
    )


def refine(warehouse: Warehouse, options: Options) -> Any:
    """Refit a model's centroids to the feature table and save a new model with the same segment names."""
    model = load_model(warehouse.spark, options.model)
    model.agreed_lifetime(warehouse.features.note("lifetime"))
    return asdict(
        run_refinement(warehouse.features.read(), model, options.refined_model)
    )


def score(warehouse: Warehouse, options: Options) -> Any:
    """Score the feature table with a stored model and publish the segments."""
    return asdict(run_scoring(warehouse, load_model(warehouse.spark, options.model)))


def stream(warehouse: Warehouse, options: Options) -> Any:
    """Process the files that have arrived since this stream last ran."""
    refresh_callbacks = [refresh_daily_sales]
    if options.model:
        model = load_model(warehouse.spark, options.model)
        refresh_callbacks.append(
            partial(
                refresh_segments,
                model=model,
                as_of=options.as_of,
                lifetime=options.lifetime,
            )
        )
    start_stream = {
        "orders": partial(merge_arriving_orders, then=refresh_callbacks),
        "quality": watch_order_quality,
        "events": log_arriving_events,
        "event_lines": partial(log_arriving_events, feed=EVENT_LINES),
        "customers": partial(follow_snapshots, feed=CUSTOMERS),
        "products": partial(follow_snapshots, feed=PRODUCTS),
    }[options.job]
    streaming_query = start_stream(warehouse, every=options.every)
    streaming_query.awaitTermination()
    return {"stream": options.job, "id": streaming_query.id}


def sql(warehouse: Warehouse, options: Options) -> Any:
    """Run a Spark SQL query over the stored tables, each registered as a view named after its directory."""
    warehouse.create_views()
    return _write_or_preview(warehouse.spark.sql(options.statement), options.output)


def report(warehouse: Warehouse, options: Options) -> Any:
    """Run a named report over the source files and the stored tables."""
    return _write_or_preview(
        live.build_report(warehouse, options.name, options.model), options.output
    )


def publish(warehouse: Warehouse, options: Options) -> Any:
    """Publish stored tables to a catalog database, as views or copies, for tools that read through the catalog."""
    return publish_tables(
        warehouse,
        options.database,
        options.tables,
        options.format,
        dict(options.option),
    )


def query(warehouse: Warehouse, options: Options) -> Any:
    """Run a named report or job over the Parquet archive at the data root, without modifying the archive."""
    return _write_or_preview(
        discover_queries()[options.name](warehouse.spark, options.root), options.output
    )


def compact(warehouse: Warehouse, options: Options) -> Any:
    """Compact a table's merges into one directory, and list the directories its retained versions no longer need."""
    return asdict(
        run_compaction(warehouse.table(options.table), options.earlier_versions)
    )


def unused(warehouse: Warehouse, options: Options) -> Any:
    """List the directories referenced only by older table versions. Nothing is deleted."""
    tables = warehouse.stored_tables().values()
    return [
        stale.path
        for table in tables
        for stale in table.unused_paths(options.keep_versions)
    ]


def _write_or_preview(df: DataFrame, output_path: str | None) -> Any:
    if output_path:
        df.write.parquet(output_path)
        return {"output": output_path, "columns": dict(df.dtypes)}
    return {"first_rows": [row.asDict() for row in df.take(PREVIEW_ROWS)]}


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return key, value


_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_KEY_VALUE_ARG_OPTIONS = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def _add_command(
    commands,
    run: Callable,
    *,
    dates: Sequence[str] = (),
    folders: Sequence[str] = (),
    reads_csv: bool = False,
) -> argparse.ArgumentParser:
    """Add a subcommand with required date and directory arguments, taking its name and help text from `run`."""
    parser = commands.add_parser(
        run.__name__, help=run.__doc__, description=run.__doc__
    )
    parser.set_defaults(run=run, **asdict(DEFAULT_DIALECT))
    for flag in ("--root", *folders):
        parser.add_argument(flag, required=True, metavar="FOLDER")
    for flag in dates:
        parser.add_argument(flag, required=True, **_DATE_ARG_OPTIONS)
    parser.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_ARG_OPTIONS)
    parser.add_argument(
        "--text-id",
        action="append",
        default=[],
        choices=TEXT_ID_COLUMNS,
        help="an id that is text",
    )
    if reads_csv:
        parser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )
        parser.add_argument(
            "--literal",
            action="store_true",
            help="match column names by case, and refuse 17.0 for 17",
        )
        parser.add_argument(
            "--escape",
            help="the character before a quote inside a CSV field (default: a quote)",
        )
    return parser


def _add_loading_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    source_group = add_command(adopt).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--facts", metavar="FOLDER", help="Parquet data")
    source_group.add_argument(
        "--table", metavar="NAME", help="a table in the session's catalog"
    )

    load_parser = add_command(load, dates=["--process-date"], reads_csv=True)
    daily_parser = add_command(
        daily, dates=["--logical-date"], folders=["--model"], reads_csv=True
    )
    daily_parser.add_argument(
        "--run-id", help="a restart with the same id skips the finished stages"
    )
    daily_parser.add_argument(
        "--database", help="end by publishing the tables in this catalog database"
    )
    daily_parser.add_argument(
        "--format", help="publish copies in this table format instead of views"
    )
    backfill_parser = add_command(backfill, dates=["--first", "--last"], reads_csv=True)
    backfill_parser.add_argument(
        "--everything",
        action="store_true",
        help="also load dimensions, events and marts",
    )
    marts_parser = add_command(marts, dates=["--as-of"])
    stream_parser = add_command(stream, reads_csv=True)
    stream_parser.add_argument(
        "job",
        choices=["orders", "quality", "events", "event_lines", "customers", "products"],
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep watching, for example '1 minute'"
    )
    stream_parser.add_argument(
        "--model", metavar="FOLDER", help="with 'orders': keep the segments current too"
    )
    stream_parser.add_argument(
        "--as-of",
        help="the day that recency counts to (default: today)",
        **_DATE_ARG_OPTIONS,
    )

    for parser in (load_parser, daily_parser):
        parser.add_argument(
            "--strict",
            action="store_true",
            help="quarantine missing ids and surplus copies too",
        )
        parser.add_argument(
            "--known-ids-only",
            action="store_true",
            help="reject unknown customers and products",
        )
    for parser in (daily_parser, marts_parser):
        parser.add_argument(
            "--incremental",
            action="store_true",
            help="adjust the marts instead of rebuilding them",
        )
    for parser in (daily_parser, marts_parser, stream_parser):
        parser.add_argument(
            "--lifetime",
            choices=["activity", "tenure"],
            help="count a customer's lifetime between their orders or since signup (default: as the model does)",
        )


def _add_model_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    train_parser = add_command(train, folders=["--model"])
    train_parser.add_argument(
        "--clusters", type=int, default=kmeans.DEFAULT_NUM_CLUSTERS
    )
    train_parser.add_argument("--starts", type=int, default=kmeans.DEFAULT_NUM_STARTS)
    train_parser.add_argument("--seed", type=int, default=kmeans.DEFAULT_SEED)
    add_command(refine, folders=["--model", "--refined-model"])
    add_command(score, folders=["--model"])


def _add_reading_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    sql_parser = add_command(sql)
    report_parser = add_command(report, reads_csv=True)
    query_parser = add_command(query)
    sql_parser.add_argument("statement")
    report_parser.add_argument(
        "--model", metavar="FOLDER", help="for the reports about a stored model"
    )
    for parser, names in (
        (report_parser, live.REPORTS),
        (query_parser, discover_queries()),
    ):
        parser.add_argument(
            "name", choices=sorted(names), metavar="name", help="one of: %(choices)s"
        )
    for parser in (sql_parser, report_parser, query_parser):
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for all rows as Parquet (default: preview)",
        )

    publish_parser = add_command(publish)
    publish_parser.add_argument("tables", nargs="+", metavar="table")
    publish_parser.add_argument("--database", required=True)
    publish_parser.add_argument(
        "--format", help="publish copies in this table format instead of views"
    )
    publish_parser.add_argument(
        "--option", help="an option of the format's writer", **_KEY_VALUE_ARG_OPTIONS
    )
    compact_parser = add_command(compact)
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--earlier-versions", type=int, default=7, help="how many to leave readable"
    )
    add_command(unused).add_argument(
        "--keep-versions",
        type=int,
        default=7,
        help="the newest versions to leave readable",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="command")
    )
    _add_loading_commands(add_command)
    _add_model_commands(add_command)
    _add_reading_commands(add_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"tillhouse {options.run.__name__}", dict(options.conf))
    dialect = Dialect(options.multiline, options.escape, options.literal)
    warehouse = Warehouse(spark, options.root, dialect, options.text_id)
    try:
        result = options.run(warehouse, options)
    except (TillhouseError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    print(json.dumps(result, default=str, indent=2))
    return 0
