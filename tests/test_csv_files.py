"""Finding and reading delivered files. Their damaged contents are made up for the tests."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.odd_archive import EDGE_CASE_STRINGS
from tests.support import (
    assert_rows_equal,
    august,
    deliver,
    run_sql,
    session_settings,
    write_text,
)
from tillhouse.errors import MissingColumnsError
from tillhouse.plans.load import load_dimension, load_events
from tillhouse.plans.merge import run_backfill
from tillhouse.queries.loading import csv_inferred_read
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, UNREADABLE_ID, to_ddl
from tillhouse.session import create_small_df
from tillhouse.sources.csv_files import Dialect
from tillhouse.sources.warehouse import Warehouse

ORDERS_HEADER = ",".join(ORDERS.columns)
CLEAN_FILE = (
    ORDERS_HEADER
    + "\n"
    + "".join(f"{order_id},1,10,2026-08-01,1,5,,card\n" for order_id in range(100))
)
MALFORMED_FILES = {
    "unclosed quote": CLEAN_FILE.replace("card\n10,", '"card\n10,'),
    "two unclosed quotes": CLEAN_FILE.replace("card\n10,", '"card\n10,').replace(
        "card\n50,", '"card\n50,'
    ),
    "stray quote": CLEAN_FILE.replace("card\n10,", '5" voucher\n10,'),
    "mixed line endings": CLEAN_FILE.replace("\n", "\r\n", 1),
    "blank first line": f"\n{CLEAN_FILE}",
}


def test_edge_case_strings_round_trip_in_multiline_mode(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, Dialect(multiline=True))
    # Cover each string in a middle field, in the last field, and in the first row of a file.
    rows = [
        (n, None, None, text, None, text, august(1))
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows += [(*row[:-1], date.fromordinal(738_000 + row[0])) for row in rows]
    warehouse.landing.deliver(
        EVENTS,
        create_small_df(spark, rows, to_ddl({**EVENTS.columns, "file_date": "date"})),
    )
    assert_rows_equal(warehouse.landing.read_all(EVENTS).drop(UNREADABLE_ID), rows)


def test_columns_are_matched_by_name_in_each_file(warehouse):
    landing = warehouse.landing
    deliver(
        warehouse, CUSTOMERS, august(1), "1,Ada,30,Pune,2026-01-01", "x,,old,,never"
    )
    windows_csv = "﻿City,remark,signup_date,age,name,customer_id\r\nGoa,hi,,41,Bo,2\r\n"
    write_text(landing.file(CUSTOMERS, august(2)).path, windows_csv)
    assert_rows_equal(
        landing.read_all(CUSTOMERS),
        [
            (1, "Ada", 30, "Pune", date(2026, 1, 1), None, august(1)),
            (None, None, None, None, None, "x", august(1)),
            (2, "Bo", 41, "Goa", None, None, august(2)),
        ],
    )


def test_reads_rows_with_missing_or_extra_fields(warehouse):
    deliver(warehouse, CUSTOMERS, august(1), "1,Ada", "2,Bo,41,Goa,2026-01-01,surplus")
    assert_rows_equal(
        warehouse.landing.read_all(CUSTOMERS).select("customer_id", "city"),
        [(1, None), (2, "Goa")],
    )


@pytest.mark.parametrize("content", ["customer_id,name\n1,Ada\n", ""])
def test_snapshot_with_missing_columns_raises_without_fallback(warehouse, content):
    deliver(warehouse, CUSTOMERS, august(1), "1,Ada,30,Pune,2026-01-01")
    write_text(warehouse.landing.file(CUSTOMERS, august(2)).path, content)
    with pytest.raises(MissingColumnsError, match="age, city, signup_date"):
        warehouse.landing.snapshot(CUSTOMERS, august(2))


def test_selects_latest_snapshot_as_of_date(warehouse):
    for day in (20, 21, 23):
        deliver(warehouse, CUSTOMERS, august(day))
    feed_dir = warehouse.landing.root / "customers"
    invalid_names = [
        "customers_2026-08-22.csv.bak",
        "old_customers_2026-08-22.csv",
        "customers_2026-02-30.csv",
    ]
    for name in [
        *invalid_names,
        "archive/customers_2026-08-22.csv",
        "customers_2026-08-30.csv/half-written.csv",
    ]:
        write_text((feed_dir / name).path, "not a snapshot")
    Path(feed_dir.path, "customers_2026-08-22.csv").mkdir()

    assert [
        warehouse.landing.snapshot(CUSTOMERS, august(day)).day.day
        for day in (20, 22, 23, 31)
    ] == [20, 21, 23, 23]
    with pytest.raises(FileNotFoundError):
        warehouse.landing.snapshot(CUSTOMERS, august(19))


def test_event_files_allow_any_name_and_require_only_event_id(warehouse):
    feed_dir = warehouse.landing.root / "events"
    deliver(warehouse, EVENTS, august(1), "1,,,view,,app")
    write_text((feed_dir / "clicks.csv").path, "device,event_id\nphone,2\n")
    for ignored_name in ("_draft.csv", "clicks.csv.bak"):
        write_text((feed_dir / ignored_name).path, "event_id\n3\n")
    events_df = warehouse.landing.read_all(EVENTS).select(
        "event_id", "referrer", "file_date"
    )
    assert_rows_equal(events_df, [(1, "app", august(1)), (2, None, None)])

    write_text((feed_dir / "anonymous.csv").path, "device\nphone\n")
    with pytest.raises(MissingColumnsError, match="event_id"):
        warehouse.landing.read_all(EVENTS)


def test_multipart_delivery_takes_file_date_from_directory_name(warehouse):
    part_file = warehouse.landing.file(ORDERS, august(2)) / "orders_2026-08-01.csv"
    write_text(part_file.path, ",".join(ORDERS.columns) + "\n1,1,10,2026-08-01,1,5,,\n")
    with pytest.raises(FileNotFoundError):
        warehouse.landing.read_day(ORDERS, august(2))
    write_text((warehouse.landing.file(ORDERS, august(2)) / "_SUCCESS").path, "")
    assert_rows_equal(
        warehouse.landing.read_all(ORDERS).select("order_id", "file_date"),
        [(1, august(2))],
    )


def test_missing_files_raise_file_not_found(warehouse):
    deliver(warehouse, ORDERS, august(21))
    with pytest.raises(FileNotFoundError):
        warehouse.landing.read_day(ORDERS, august(22))
    with pytest.raises(FileNotFoundError):
        warehouse.landing.read_all(EVENTS)


@pytest.mark.parametrize("damage", MALFORMED_FILES)
@pytest.mark.parametrize(("task_bytes", "least_tasks"), [("128m", 1), ("500", 6)])
def test_malformed_lines_drop_no_orders_at_any_partition_count(
    spark, warehouse, damage, task_bytes, least_tasks
):
    write_text(warehouse.landing.file(ORDERS, august(1)).path, MALFORMED_FILES[damage])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        orders_df = warehouse.landing.read_day(ORDERS, august(1))
        assert orders_df.rdd.getNumPartitions() >= least_tasks
        expected_methods = dict.fromkeys(range(100), "card") | (
            {9: '5" voucher'} if damage == "stray quote" else {}
        )
        assert_rows_equal(
            orders_df.select("order_id", "payment_method"), expected_methods.items()
        )


@pytest.mark.parametrize("damage", MALFORMED_FILES)
def test_multiline_mode_stages_all_orders_or_writes_nothing(spark, tmp_path, damage):
    warehouse = Warehouse(spark, tmp_path, Dialect(multiline=True))
    write_text(warehouse.landing.file(ORDERS, august(1)).path, MALFORMED_FILES[damage])
    if damage in ("stray quote", "blank first line"):
        assert (
            run_backfill(warehouse, august(1), august(1)).orders[august(1)].valid == 100
        )
    else:
        with pytest.raises(
            (PySparkException, Py4JJavaError), match="orders_2026-08-01.csv"
        ):
            run_backfill(warehouse, august(1), august(1))
        assert warehouse.root.names() == ["raw"]


def test_snapshot_and_event_rows_with_unparseable_ids_are_quarantined(spark, warehouse):
    deliver(warehouse, CUSTOMERS, august(1), "1,Ada,30,Pune,", "guest,Bo,41,Goa,")
    assert_rows_equal(
        load_dimension(warehouse, CUSTOMERS, august(1)).read().select("name"),
        [("Ada",)],
    )
    for day, ids in {1: ["e-1", "e-2"], 2: ["3", "e-4"], 3: ["e-5"]}.items():
        deliver(
            warehouse,
            EVENTS,
            august(day),
            *(f"{event_id},,,view,," for event_id in ids),
        )
        load_events(warehouse)
    assert_rows_equal(warehouse.events.read().select("event_id"), [(3,)])
    for feed, ids in {
        "customers": ["guest"],
        "events": ["e-1", "e-2", "e-4", "e-5"],
    }.items():
        assert_rows_equal(
            spark.read.csv(f"{warehouse.root}/rejected/{feed}", header=True).select(
                UNREADABLE_ID
            ),
            zip(ids),
        )


def test_directory_names_are_not_treated_as_glob_patterns(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "shop [eu] {1} 50%")
    deliver(warehouse, CUSTOMERS, august(1), "1,Ada,30,Pune,")
    customers_df = warehouse.landing.read_all(CUSTOMERS).select(
        "customer_id", "file_date"
    )
    warehouse.dim_customer.replace(customers_df)
    warehouse.dim_customer.merge(customers_df)
    assert_rows_equal(warehouse.dim_customer.read(), [(1, august(1))])


def test_infers_schema_from_values(warehouse):
    deliver(warehouse, ORDERS, august(1), "5000000000,1,10,2026-08-01,2,9.5,,card")
    deliver(warehouse, ORDERS, august(2), "5000000001,2,10,2026-08-02,two,10,,cash")
    inferred_types = [
        sql_type for _, sql_type in warehouse.landing.read_inferred(ORDERS).dtypes
    ]
    assert inferred_types == [
        "bigint",
        "int",
        "int",
        "date",
        "string",
        "double",
        "string",
        "string",
    ]


def test_inferred_read_includes_all_rows_and_columns(spark, sample_archive):
    profile = {
        (row.feed, row.column_name): row
        for row in csv_inferred_read(spark, sample_archive).collect()
    }
    _, [counts] = run_sql(
        sample_archive, "SELECT count(*), count(order_id) FROM raw_orders"
    )
    assert (
        profile["orders", "order_id"].total_rows,
        profile["orders", "order_id"].filled_rows,
    ) == counts
    assert profile["customers", "signup_date"].inferred_type == "date"
    assert profile["products", "blurb"].declared_type is None
