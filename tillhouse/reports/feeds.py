"""Data quality reports on the source files and the effects of cleaning them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import LIST_SEPARATOR
from tillhouse.operators.dedupe import drop_null_keys
from tillhouse.operators.joins import prefilter_by_ids
from tillhouse.operators.orders import FIELD_PARSERS, ORDER_FILE_KEY, parse_orders
from tillhouse.operators.snapshots import find_snapshot_as_of
from tillhouse.operators.validation import (
    ORDER_RULES,
    check_orders,
    quality_counts,
    tag_rejections,
)
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillhouse.scratch import materialize
from tillhouse.session import create_small_df
from tillhouse.sources.landing import LandingZone


def snapshot_usage(landing: LandingZone, process_dates: Sequence[date]) -> DataFrame:
    """List the snapshots loaded for each process date, with their ages and row counts. Only those files are read."""
    return _feed_usage(landing, CUSTOMERS, process_dates).unionByName(
        _feed_usage(landing, PRODUCTS, process_dates)
    )


def _feed_usage(
    landing: LandingZone, feed: Feed, process_dates: Sequence[date]
) -> DataFrame:
    available_dates = landing.dates(feed)
    snapshot_dates = {
        day: find_snapshot_as_of(available_dates, day) for day in process_dates
    }
    row_counts_df = (
        landing.read(feed, sorted(set(snapshot_dates.values()) - {None}))
        .groupBy(F.col("file_date").alias("snapshot_date"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct(feed.key).alias("dimension_rows"),
        )
    )
    return (
        create_small_df(
            row_counts_df.sparkSession,
            snapshot_dates.items(),
            "process_date date, snapshot_date date",
        )
        .join(row_counts_df, "snapshot_date", "left")
        .withColumns(
            {
                "feed": F.lit(feed.name),
                "age_days": F.datediff("process_date", "snapshot_date"),
            }
        )
        .fillna(0, ["raw_rows", "dimension_rows"])
        .select(
            "process_date",
            "feed",
            "snapshot_date",
            "age_days",
            "raw_rows",
            "dimension_rows",
        )
    )


def inferred_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Report each column's inferred type, declared type and non-null count, to detect schema drift."""
    column_stats = (
        F.struct(
            F.lit(position).alias("column_pos"),
            F.lit(name).alias("column_name"),
            F.lit(inferred_type).alias("inferred_type"),
            F.lit(feed.columns.get(name)).cast("string").alias("declared_type"),
            F.count("*").alias("total_rows"),
            F.count(f"column_{position}").alias("filled_rows"),
        )
        for position, (name, inferred_type) in enumerate(rows.dtypes, start=1)
    )
    renamed_df = rows.toDF(
        *(f"column_{position}" for position in range(1, len(rows.columns) + 1))
    )
    return renamed_df.agg(F.array(*column_stats).alias("all")).select(
        F.lit(feed.name).alias("feed"), F.inline("all")
    )


def field_profile(raw_df: DataFrame) -> DataFrame:
    """Count missing, unparsable and parsed values per file and typed order field, with the most common bad value."""
    field_checks = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).isNull().alias("missing"),
            F.when(parse(F.col(name)).isNull(), F.col(name)).alias("unparsable"),
        )
        for name, parse in FIELD_PARSERS.items()
    )
    return (
        raw_df.select("file_date", F.inline(F.array(*field_checks)))
        .groupBy("file_date", "field_name", "missing", "unparsable")
        .count()
        .groupBy("file_date", "field_name")
        .agg(
            F.expr("sum(IF(missing, count, 0)) AS missing_rows"),
            F.expr("sum(IF(unparsable IS NOT NULL, count, 0)) AS unparsable_rows"),
            F.expr(
                "sum(IF(missing OR unparsable IS NOT NULL, 0, count)) AS parsed_rows"
            ),
            F.expr(
                "min(IF(unparsable IS NULL, NULL, struct(-count, unparsable))).unparsable AS top_unparsable"
            ),
        )
    )


def duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Report orders duplicated within a file, with version counts and whether deduplication keeps a valid row."""
    sort_keys = ", ".join(f"{name} IS NULL, {name}" for name in ORDERS.attributes)
    # Count by key first to avoid shuffling the full text of the many non-duplicate rows.
    duplicates_df = materialize(
        drop_null_keys(raw_df, "order_id")
        .groupBy(*ORDER_FILE_KEY)
        .count()
        .filter("count > 1")
    )
    versions_df = (
        prefilter_by_ids(raw_df, duplicates_df, "order_id")
        .groupBy("file_date", *ORDERS.columns)
        .count()
        .selectExpr("*", f"struct({sort_keys}) AS precedence")
    )
    return (
        tag_rejections(parse_orders(versions_df))
        .selectExpr(
            *ORDER_FILE_KEY, "count", "precedence", "rejection_reason = '' AS valid"
        )
        .groupBy(*ORDER_FILE_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.count_if("valid").alias("valid_versions"),
            F.min_by("valid", "precedence").alias("survivor_valid"),
        )
        .filter("copies > 1")
        .select(
            "file_date",
            "order_id",
            "copies",
            "versions",
            "valid_versions",
            "survivor_valid",
        )
    )


def order_validation_summary(raw_df: DataFrame) -> DataFrame:
    """Return total, valid and rejected order counts per file, and whether that day's run can proceed."""
    return quality_counts(raw_df, check_orders(raw_df)).drop("raw_rows", "null_id_rows")


def rule_failures(raw_df: DataFrame) -> DataFrame:
    """Report failed orders, orders failing only that rule, and the failure rate per file and validation rule."""
    file_dates_df = raw_df.select("file_date").distinct()
    reason_counts_df = (
        check_orders(raw_df).groupBy("file_date", "rejection_reason").count()
    )
    rule_failed = (
        f"array_contains(split(rejection_reason, '{LIST_SEPARATOR}'), rule_code)"
    )
    return (
        file_dates_df.join(reason_counts_df, "file_date", "left")
        .withColumn("rule_code", F.explode(F.lit(list(ORDER_RULES))))
        .groupBy("file_date", "rule_code")
        .agg(
            F.expr(f"sum(IF({rule_failed}, count, 0)) AS failed_orders"),
            F.expr(
                "sum(IF(rejection_reason = rule_code, count, 0)) AS sole_reason_orders"
            ),
            F.expr(f"sum(IF({rule_failed}, count, 0)) / sum(count) AS failure_rate"),
        )
    )


def order_lateness(staged_df: DataFrame) -> DataFrame:
    """Group each file's staged orders by days from order date to file date; a negative lag means future-dated."""
    lags_df = staged_df.groupBy(
        "file_date", F.datediff("file_date", "order_date").alias("lag_days")
    ).agg(F.count("*").alias("staged_orders"), F.sum("net_amount").alias("net_total"))
    window = Window.partitionBy("file_date")
    num_orders = F.sum("staged_orders")
    return lags_df.withColumn(
        "cumulative_share",
        num_orders.over(window.orderBy("lag_days")) / num_orders.over(window),
    )


def event_redeliveries(events_df: DataFrame) -> DataFrame:
    """Count null-ID rows, redelivered events, new events and within-file duplicates for each event file.

    Files without a date in their name are treated as one file with a null `file_date`, ordered last.
    """
    event_counts_df = events_df.groupBy("event_id", "file_date").count()
    first_seen = F.min("file_date").over(Window.partitionBy("event_id"))
    return (
        event_counts_df.withColumn(
            "is_first", F.col("file_date").eqNullSafe(first_seen)
        )
        .groupBy("file_date")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.expr("sum(IF(event_id IS NULL, count, 0)) AS null_id_rows"),
            F.expr(
                "count_if(event_id IS NOT NULL AND NOT is_first) AS redelivered_events"
            ),
            F.expr("count_if(event_id IS NOT NULL AND is_first) AS new_events"),
            F.expr("sum(IF(event_id IS NULL, 0, count - 1)) AS repeat_rows"),
        )
    )
