"""Tests for streaming jobs with late-arriving files, restarts and replayed micro-batches."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    august,
    deliver,
    run_sql,
    session_settings,
    write_text,
)
from tillhouse.plans import merge
from tillhouse.plans.load import load_events
from tillhouse.plans.marts import refresh_daily_sales
from tillhouse.queries import sql
from tillhouse.queries.streams import (
    stream_dim_product_refresh,
    stream_events_dedupe,
    stream_order_quality,
)
from tillhouse.schemas import EVENTS, ORDERS, PRODUCTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.feeds import follow_snapshots, log_arriving_events
from tillhouse.streaming.orders import merge_arriving_orders, watch_order_quality


def read_stored_orders(warehouse):
    return warehouse.fact_orders.read().selectExpr(
        "order_id", "quantity", "day(source_date)"
    )


def test_batch_replay_after_failure_is_idempotent(warehouse):
    def fail_after_merge(_warehouse):
        raise RuntimeError("stopped after the merge")

    deliver(
        warehouse,
        ORDERS,
        august(1),
        "1,1,10,2026-08-01,1,5,,",
        "2,1,10,2026-07-30,1,5,,",
        "3,,10,2026,1,5,,",
    )
    merge_arriving_orders(warehouse, [refresh_daily_sales]).awaitTermination()
    deliver(warehouse, ORDERS, august(2), "2,1,10,2026-08-01,4,5,,")
    with pytest.raises(StreamingQueryException, match="stopped after the merge"):
        merge_arriving_orders(warehouse, [fail_after_merge]).awaitTermination()
    merge_arriving_orders(warehouse, [refresh_daily_sales]).awaitTermination()

    assert_rows_equal(read_stored_orders(warehouse), [(1, 1, 1), (2, 4, 2)])
    assert_rows_equal(
        warehouse.daily_sales.read(), [(august(1), 2, 5, 25.0, 0.0, 25.0)]
    )
    assert_rows_equal(
        warehouse.quarantine.read().select("file_date", "order_id"), [(august(1), 3)]
    )


def test_late_file_inserts_orders_without_overwriting_newer_records(warehouse):
    deliver(warehouse, ORDERS, august(4), "1,,10,2026-08-04,1,5,,")
    merge_arriving_orders(warehouse, [refresh_daily_sales]).awaitTermination()
    assert warehouse.fact_orders.current() is None

    deliver(warehouse, ORDERS, august(5), "1,1,10,2026-08-05,5,5,,")
    merge_arriving_orders(warehouse).awaitTermination()
    deliver(
        warehouse,
        ORDERS,
        august(2),
        "1,1,10,2026-08-02,2,5,,",
        "2,1,10,2026-08-02,2,5,,",
    )
    merge_arriving_orders(warehouse).awaitTermination()
    assert_rows_equal(read_stored_orders(warehouse), [(1, 5, 5), (2, 2, 2)])


def test_file_with_old_modification_time_is_not_skipped(warehouse):
    deliver(warehouse, EVENTS, august(2), "1,,,view,,")
    log_arriving_events(warehouse).awaitTermination()
    deliver(
        warehouse,
        EVENTS,
        august(1),
        "2,,,view,,",
        "1,7,,view,,",
        ",,,view,,",
        ",,,search,,",
    )
    # A file restored from backup keeps its original modification time.
    os.utime(
        warehouse.landing.file(EVENTS, august(1)).path, (0, time.time() - 1000 * 86_400)
    )
    log_arriving_events(warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.events.read().select("event_id", "customer_id"),
        [(1, None), (2, None), (None, None)],
    )


def test_event_stream_ingests_any_non_hidden_csv_file(warehouse):
    for filename, event_id in {
        "clicks.csv": 1,
        "_draft.csv": 2,
        "clicks.csv.bak": 3,
    }.items():
        write_text(
            (warehouse.landing.root / "events" / filename).path,
            f"event_id\n{event_id}\n",
        )
    log_arriving_events(warehouse).awaitTermination()
    assert_rows_equal(warehouse.events.read(), [(1, *[None] * 5)])


def test_feed_without_files_returns_empty_results(spark, odd_archive, tmp_path):
    for table in ("raw_orders", "raw_events", "raw_products"):
        spark.read.parquet(f"{odd_archive}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for query in (
        stream_order_quality,
        stream_events_dedupe,
        stream_dim_product_refresh,
    ):
        assert query(spark, tmp_path).isEmpty()


def test_quality_stream_handles_late_files_and_flags_files_without_valid_rows(
    warehouse, caplog
):
    deliver(
        warehouse,
        ORDERS,
        august(3),
        "1,1,10,2026,1,5,,",
        "1,1,10,2026,1,5,,",
        "2,1,10,2026,0,5,,",
    )
    deliver(warehouse, ORDERS, august(4))
    watch_order_quality(warehouse).awaitTermination()
    deliver(warehouse, ORDERS, august(1), ",1,10,2026,1,5,,")
    watch_order_quality(warehouse).awaitTermination()
    assert_rows_equal(
        warehouse.order_quality.read(),
        [
            (august(1), 1, 0, 0, 0, False),
            (august(3), 3, 2, 1, 1, True),
            (august(4), 0, 0, 0, 0, False),
        ],
    )
    assert [message[:10] for message in caplog.messages if "no valid" in message] == [
        "2026-08-04",
        "2026-08-01",
    ]


def test_late_arriving_stale_snapshot_is_ignored(warehouse):
    for days, expected in [((2, 5), 5), ((3,), 5), ((1, 9), 9)]:
        for day in days:
            deliver(
                warehouse, PRODUCTS, august(day), f"{day},Kettle,Home,Kitchen,100,55"
            )
        follow_snapshots(warehouse, PRODUCTS).awaitTermination()
        assert_rows_equal(
            warehouse.dim_product.read().select("product_id"), [(expected,)]
        )


def test_stream_matches_backfill_with_schema_drift_and_restart(
    spark, warehouse, tmp_path
):
    header = ",".join(ORDERS.columns)
    csv_by_day = {
        1: f"{header}\n1,1,10,2026-08-01,1,5,,\n2,1,10,2026-08-01,1,5,,\n",
        2: f'\nchannel,{header}\nweb,2,1,10,2026-08-02,2,5,,"card\nweb,3,1,10,2026-08-02,2,5,,\n',
        3: f"{header.replace('quantity', 'qty')}\n1,1,10,2026-08-03,3,5,,\n",
        4: ",".join(reversed(ORDERS.columns)) + "\r\ncash,,5,4,2026-08-04,10,1,3\n",
    }
    batch_warehouse = Warehouse(spark, tmp_path / "batch")
    for day, text in csv_by_day.items():
        for target in (warehouse, batch_warehouse):
            write_text(target.landing.file(ORDERS, august(day)).path, text)
        if day % 2 == 0:
            merge_arriving_orders(warehouse).awaitTermination()
    assert list(
        merge.run_backfill(batch_warehouse, august(1), august(4)).refused_files
    ) == ["orders_2026-08-03.csv"]
    assert_rows_equal(read_stored_orders(warehouse), [(1, 1, 1), (2, 2, 2), (3, 4, 4)])
    assert_dataframes_equal(
        *(
            target.fact_orders.read().drop("etl_loaded_at")
            for target in (warehouse, batch_warehouse)
        )
    )


def test_large_file_is_split_across_partitions(spark, warehouse, monkeypatch):
    partition_counts = []
    original_check = merge.check_orders
    monkeypatch.setattr(
        merge,
        "check_orders",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_check(df),
    )
    deliver(
        warehouse,
        ORDERS,
        august(1),
        *(f"{order_id},1,10,2026-08-01,1,5,," for order_id in range(4000)),
    )
    # The binaryFile.maxLength limit makes the stream fail if file discovery reads file contents.
    conf = {
        "spark.sql.files.maxPartitionBytes": "30k",
        "spark.sql.sources.binaryFile.maxLength": "1",
    }
    with session_settings(spark, conf):
        merge_arriving_orders(warehouse).awaitTermination()
    assert partition_counts == [4]
    assert warehouse.fact_orders.read().count() == 4000


def test_incomplete_directory_is_deferred_until_success_marker_exists(warehouse):
    directory = warehouse.landing.file(EVENTS, august(1))
    write_text((directory / "part-0.csv").path, "event_id\n1\n")
    log_arriving_events(warehouse).awaitTermination()
    assert warehouse.events.current() is None
    write_text((directory / "_SUCCESS").path, "")
    for _ in range(2):
        log_arriving_events(warehouse).awaitTermination()
    assert (warehouse.events.read().count(), warehouse.events.require().number) == (
        1,
        1,
    )


def test_daily_load_skips_files_already_ingested_by_stream(warehouse):
    deliver(warehouse, EVENTS, august(1), "1,,,view,,")
    load_events(warehouse)
    deliver(warehouse, EVENTS, august(2), "2,,,view,,")
    log_arriving_events(warehouse).awaitTermination()
    version_after_stream = warehouse.events.require()
    load_events(warehouse)
    assert warehouse.events.require() == version_after_stream


def test_running_stream_ingests_new_files(warehouse, tmp_path):
    query = log_arriving_events(warehouse, every="100 milliseconds")
    try:
        landing_path = Path(warehouse.landing.file(EVENTS, august(1)).path)
        write_text(tmp_path / "upload", ",".join(EVENTS.columns) + "\n1,,,view,,\n")
        landing_path.parent.mkdir(parents=True)
        (tmp_path / "upload").rename(landing_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(warehouse.events.read().select("event_id"), [(1,)])


def test_event_stream_deduplicates_by_event_id(spark, odd_archive):
    deduplicated_rows = [
        tuple(row) for row in stream_events_dedupe(spark, odd_archive).collect()
    ]
    _, source_rows = run_sql(
        odd_archive,
        """SELECT event_id, customer_id, product_id, nullif(event_type, ''), event_time, nullif(referrer, '')
           FROM raw_events""",
    )
    assert set(deduplicated_rows) <= set(source_rows)
    assert (
        len(deduplicated_rows)
        == len({row[0] for row in deduplicated_rows})
        == len({row[0] for row in source_rows})
    )
