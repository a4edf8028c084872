"""Tests for the daily pipeline and its stages, from CSV ingestion to customer segmentation."""

from dataclasses import replace
from datetime import date

import pytest

from tests.small_shop import (
    LOGICAL_DATE,
    ORDER_LINES,
    PROCESS_DATE,
    SPEND_MODEL,
    write_landing_files,
    seed_warehouse,
)
from tests.support import (
    LOADED_AT,
    assert_rows_equal,
    assert_dataframes_equal,
    august,
    deliver,
    write_text,
)
from tillhouse.errors import InvalidModelError, NoValidOrdersError
from tillhouse.plans import daily
from tillhouse.plans.daily import run_daily
from tillhouse.plans.exchange import CONTROL_COLUMNS
from tillhouse.plans.load import OrderCounts, load_events, run_load
from tillhouse.plans.merge import merge_staged, run_backfill
from tillhouse.plans.segments import run_scoring
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, TEXT_ID_COLUMNS
from tillhouse.segmentation.model import save_model
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_arguments, **_keywords):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory) -> str:
    model_path = str(tmp_path_factory.mktemp("model"))
    save_model(spark, SPEND_MODEL, model_path)
    return model_path


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory, model_dir) -> tuple[Warehouse, dict]:
    warehouse = seed_warehouse(Warehouse(spark, tmp_path_factory.mktemp("finished")))
    return warehouse, run_daily(warehouse, LOGICAL_DATE, model_dir, loaded_at=LOADED_AT)


def test_run_reports_counts_and_rejects(finished):
    _, report = finished
    assert report["load"]["orders"] == {"total": 7, "valid": 5, "rejected": 2}
    assert (
        report["load"]["customer_snapshot"],
        report["load"]["product_snapshot"],
    ) == ("2026-08-21", "2026-08-22")
    assert [reject["order_id"] for reject in report["load"]["first_rejects"]] == [
        105,
        106,
    ]
    assert report["segments"] == {"scored": 3, "failed": 0}


def test_rejects_are_written_to_date_partition_as_csv_with_header(spark, finished):
    warehouse, _ = finished
    rejected_df = spark.read.csv(
        f"{warehouse.root}/rejected/orders/process_date=2026-08-22", header=True
    )
    assert_rows_equal(
        rejected_df.select("order_id", "etl_loaded_at", "rejection_reason"),
        [
            ("105", "2026-08-23 01:30:00.000000", "NULL_CUSTOMER_ID, INVALID_QUANTITY"),
            (
                "106",
                "2026-08-23 01:30:00.000000",
                "NULL_PRODUCT_ID, NULL_ORDER_DATE, INVALID_PRICE",
            ),
        ],
    )


def test_upserts_facts_on_order_id_and_customer_id(finished):
    warehouse, _ = finished
    assert_rows_equal(
        warehouse.fact_orders.read().selectExpr(
            "order_id", "customer_id", "day(order_date)", "net_amount"
        ),
        [
            *[(90, 1, 20, 100), (100, 1, 22, 190), (101, 1, 22, 20), (101, 2, 20, 40)],
            *[(102, 2, 21, -50), (103, 9, 22, 30), (104, 2, 22, None)],
        ],
    )


def test_marts_and_segments_match_hand_computed_values(finished):
    warehouse, _ = finished
    assert_rows_equal(
        warehouse.daily_sales.read(),
        [
            (august(20), 2, 3, 140.0, 0.0, 140.0),
            (august(21), 1, 1, 100.0, 150.0, -50.0),
            (august(22), 4, 6, 250.0, 15.0, 240.0),
        ],
    )
    assert_rows_equal(
        warehouse.product_performance.read(),
        [
            (10, "Kettle", "Home", "Kitchen", 4, 4, 400.0, 165.0, 240.0, 20.0),
            (11, "Cable", "Tech", "Parts", 1, 3, 60.0, 0.0, 60.0, None),
        ],
    )
    assert_rows_equal(
        warehouse.customer_360.read(),
        [
            (
                1,
                "C1",
                30,
                "Pune",
                date(2026, 1, 1),
                3,
                4,
                310.0,
                103.33,
                august(20),
                august(22),
            ),
            (
                2,
                "C2",
                45,
                "Delhi",
                date(2026, 6, 1),
                3,
                3,
                -10.0,
                -5.0,
                august(20),
                august(22),
            ),
            (3, "C3", None, "Goa", august(1), 0, 0, 0.0, 0.0, None, None),
        ],
    )
    assert_rows_equal(
        warehouse.segments.read(),
        [
            (1, 1, "High-Value Customers", 3, 310.0, 103.33, 2, 0),
            (2, 2, "Emerging Customers", 3, -10.0, -5.0, 2, 0),
            (3, 0, "Regular Customers", 0, 0.0, 0.0, None, None),
        ],
    )


@pytest.mark.parametrize("run_id", [None, "nightly/1"])
def test_retry_after_crash_matches_uninterrupted_run(
    finished, warehouse, model_dir, run_id
):
    def run_pipeline() -> None:
        run_daily(
            warehouse, LOGICAL_DATE, model_dir, run_id=run_id, loaded_at=LOADED_AT
        )

    seed_warehouse(warehouse)
    original_commit = Table._commit

    def fail_fact_commit(table: Table, version):
        return (
            stop()
            if table == warehouse.fact_orders
            else original_commit(table, version)
        )

    for target, attr, stub, fact_count in [
        (Table, "_commit", fail_fact_commit, 3),
        (daily, "rebuild_marts", stop, 7),
    ]:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target, attr, stub)
            run_pipeline()
        assert warehouse.fact_orders.read().count() == fact_count
        assert warehouse.daily_sales.current() is None
    run_pipeline()

    baseline, _ = finished
    assert warehouse.stored_tables().keys() == baseline.stored_tables().keys()
    for name, table in baseline.stored_tables().items():
        assert_dataframes_equal(warehouse.stored_tables()[name].read(), table.read())
    assert_dataframes_equal(warehouse.staging.read(), baseline.staging.read())
    assert_dataframes_equal(warehouse.quarantine.read(), baseline.quarantine.read())
    assert warehouse.dim_customer.require().number == (1 if run_id else 3)


def test_corrected_file_is_loaded_and_published_with_same_run_id(
    spark, warehouse, model_dir
):
    def run_nightly() -> dict:
        return run_daily(
            warehouse,
            LOGICAL_DATE,
            model_dir,
            run_id="nightly",
            publish_to="nightly_shop",
        )

    seed_warehouse(warehouse)
    assert run_nightly() == run_nightly()
    assert warehouse.fact_orders.require().number == 2

    deliver(warehouse, ORDERS, PROCESS_DATE)
    with pytest.raises(NoValidOrdersError):
        run_nightly()
    assert spark.table("nightly_shop.fact_orders").count() == 7

    deliver(
        warehouse,
        ORDERS,
        PROCESS_DATE,
        ORDER_LINES[0],
        "105,3,10,2026-08-22,1,100.00,0.00,card",
    )
    assert run_nightly()["load"]["orders"] == {"total": 2, "valid": 2, "rejected": 0}
    assert spark.table("nightly_shop.fact_orders").count() == 8
    for name in CONTROL_COLUMNS:
        assert_dataframes_equal(
            spark.newSession().table(f"nightly_shop.{name}"),
            warehouse.table(name).read(),
        )


def test_supports_string_ids(spark, tmp_path, model_dir):
    warehouse = Warehouse(spark, tmp_path, text_ids=TEXT_ID_COLUMNS)
    event_ids = [f"00000000-0000-4000-8000-00000000000{digit}" for digit in "1a2"]
    orders = [
        "ORD-1,1,SKU-9,2026-08-22,2,10,,",
        "ORD-1,2,SKU-9,2026-08-22,1,10,,",
        "ord-1,1,sku-9,2026-08-22,1,7,,",
    ]
    deliver(
        warehouse, ORDERS, PROCESS_DATE, *orders, "ORD-2,guest,SKU-9,2026-08-22,1,10,,"
    )
    deliver(
        warehouse,
        ORDERS,
        august(23),
        "ORD-1,1,SKU-9,2026-08-22,5,10,,",
        "0'1,1,SKU-9,2026-08-23,1,10,,",
    )
    deliver(warehouse, CUSTOMERS, PROCESS_DATE, "1,Ada,30,Pune,")
    deliver(warehouse, PRODUCTS, PROCESS_DATE, "SKU-9,Kettle,Home,Kitchen,10,4")
    deliver(
        warehouse,
        EVENTS,
        PROCESS_DATE,
        *(f"{event_id},1,SKU-9,view,," for event_id in event_ids[:2]),
    )
    run_daily(warehouse, LOGICAL_DATE, model_dir, incremental=True)
    deliver(
        warehouse,
        EVENTS,
        august(23),
        *(f"{event_id},1,SKU-9,view,," for event_id in event_ids[1:]),
    )
    run_daily(warehouse, august(24), model_dir, incremental=True, known_ids_only=True)

    expected_sales = [
        (august(22), 2, 6, 57.0, 0.0, 57.0),
        (august(23), 1, 1, 10.0, 0.0, 10.0),
    ]
    expected_product = "SKU-9", "Kettle", "Home", "Kitchen", 2, 6, 60.0, 0.0, 60.0, 36.0
    assert_rows_equal(warehouse.daily_sales.read(), expected_sales)
    assert_rows_equal(warehouse.product_performance.read(), [expected_product])
    assert_rows_equal(
        warehouse.customer_360.read().select(
            "customer_id", "total_orders", "total_spend"
        ),
        [(1, 3, 67.0)],
    )
    assert_rows_equal(warehouse.events.read().select("event_id"), zip(event_ids))
    assert_rows_equal(
        warehouse.quarantine.read().select("order_id", "rejection_reason"),
        [("ORD-2", "NULL_CUSTOMER_ID")],
    )


def test_non_integer_order_id_is_quarantined_with_raw_value(warehouse):
    deliver(
        warehouse,
        ORDERS,
        august(1),
        *(f"{order_id},1,10,2026-08-01,1,5,," for order_id in (1, "A", "B", "B", "")),
    )
    assert run_backfill(warehouse, august(1), august(1)).orders == {
        august(1): OrderCounts(3, 1, 2)
    }
    reasons_df = warehouse.quarantine.read().select("rejection_reason")
    assert_rows_equal(
        reasons_df, [("UNREADABLE_ORDER_ID: A",), ("UNREADABLE_ORDER_ID: B",)]
    )

    write_text(warehouse.landing.file(ORDERS, august(1)).path, "\n")
    assert (
        "no header"
        in run_backfill(warehouse, august(1), august(1)).refused_files[
            "orders_2026-08-01.csv"
        ]
    )
    assert warehouse.staging.read().count() == 1


def test_scoring_requires_lifetime_definition_used_in_training(
    spark, warehouse, tmp_path
):
    save_model(spark, replace(SPEND_MODEL, lifetime="tenure"), str(tmp_path / "model"))
    with pytest.raises(InvalidModelError, match="tenure"):
        run_daily(
            seed_warehouse(warehouse),
            LOGICAL_DATE,
            str(tmp_path / "model"),
            lifetime="activity",
        )
    run_daily(warehouse, LOGICAL_DATE, str(tmp_path / "model"))
    assert (
        warehouse.segments.read()
        .filter("customer_id = 3")
        .first()
        .customer_lifetime_days
        == 21
    )
    with pytest.raises(InvalidModelError, match="tenure"):
        run_scoring(warehouse, replace(SPEND_MODEL, lifetime="activity"))


def test_incremental_runs_match_full_runs(spark, tmp_path, model_dir):
    def run_two_days(incremental: bool) -> Warehouse:
        warehouse = seed_warehouse(Warehouse(spark, tmp_path / str(incremental)))
        deliver(
            warehouse,
            ORDERS,
            august(23),
            "90,1,11,2026-08-23,5,20,0,card",
            "107,9,12,2026-08-23,1,50,0,card",
        )
        for logical_date in (august(23), august(24)):
            run_daily(
                warehouse,
                logical_date,
                model_dir,
                incremental=incremental,
                loaded_at=LOADED_AT,
            )
        return warehouse

    full, incremental = run_concurrently(
        spark, lambda: run_two_days(False), lambda: run_two_days(True)
    )
    for name, table in full.stored_tables().items():
        assert_dataframes_equal(incremental.stored_tables()[name].read(), table.read())


@pytest.mark.parametrize(("lines", "rejected"), [(ORDER_LINES[6:], 2), ([], 0)])
def test_run_without_valid_orders_fails_before_merge(
    warehouse, model_dir, lines, rejected
):
    seed_warehouse(warehouse)
    deliver(warehouse, ORDERS, PROCESS_DATE, *lines)
    with pytest.raises(NoValidOrdersError):
        run_daily(warehouse, LOGICAL_DATE, model_dir)
    assert warehouse.quarantine.read().count() == rejected
    assert list(warehouse.stored_tables()) == ["fact_orders"]
    assert warehouse.fact_orders.require().number == 1


def test_missing_orders_file_fails_before_any_write(warehouse, model_dir):
    write_landing_files(warehouse)
    with pytest.raises(FileNotFoundError, match="orders_2026-08-23.csv"):
        run_daily(warehouse, august(24), model_dir)
    assert warehouse.root.names() == ["raw"]
    with pytest.raises(FileNotFoundError, match="not been staged"):
        merge_staged(warehouse, [PROCESS_DATE])


def test_strict_options_reject_more_rows_and_reload_overwrites_only_its_partition(
    warehouse,
):
    write_landing_files(warehouse)
    deliver(
        warehouse,
        ORDERS,
        august(23),
        "200,1,10,2026-08-23,1,5,,",
        "201,1,10,2026-08-23,0,5,,",
    )
    run_load(warehouse, august(23))
    assert run_load(
        warehouse, PROCESS_DATE, strict=True, known_ids_only=True
    ).orders == OrderCounts(9, 4, 5)

    deliver(warehouse, ORDERS, PROCESS_DATE, ORDER_LINES[0])
    assert run_load(warehouse, PROCESS_DATE).orders == OrderCounts(1, 1, 0)
    assert_rows_equal(
        warehouse.staging.read().select("file_date", "order_id"),
        [(PROCESS_DATE, 100), (august(23), 200)],
    )
    assert_rows_equal(
        warehouse.quarantine.read().select("file_date", "order_id"), [(august(23), 201)]
    )


def test_event_log_appends_new_files_and_rebuilds_when_loaded_file_changes(warehouse):
    def load_and_collect_ids() -> list:
        load_events(warehouse)
        return [
            row.event_id
            for row in warehouse.events.read().orderBy("event_id").collect()
        ]

    write_landing_files(warehouse)
    assert load_and_collect_ids() == [None, 1, 2]
    deliver(warehouse, EVENTS, august(23), "2,5,,search,,", "3,,,view,,", ",,,view,,")
    assert load_and_collect_ids() == [None, 1, 2, 3]
    assert len(warehouse.events.require().paths) == 2
    deliver(warehouse, EVENTS, august(23), "4,,,view,,")
    assert load_and_collect_ids() == [None, 1, 2, 4]


def test_backfill_reports_and_skips_gaps_and_replay_overwrites_newer_rows(warehouse):
    def read_facts():
        return warehouse.fact_orders.read().selectExpr(
            "order_id", "quantity", "day(source_date)"
        )

    deliver(
        warehouse,
        ORDERS,
        august(1),
        "1,1,10,2026-08-01,1,5,,",
        "2,1,10,2026-08-01,1,5,,",
    )
    deliver(warehouse, ORDERS, august(3), "2,1,10,2026-08-01,0,5,,")
    deliver(warehouse, ORDERS, august(4))
    deliver(warehouse, ORDERS, august(5), "1,1,10,2026-07-01,7,5,,")
    deliver(warehouse, ORDERS, august(6), "3,1,10,2026-08-06,1,5,,")
    for _ in range(2):
        report = run_backfill(warehouse, august(1), august(5))
        assert (report.without_file, report.without_valid_orders) == (
            [august(2)],
            [august(3), august(4)],
        )
        assert_rows_equal(read_facts(), [(1, 7, 5), (2, 1, 1)])
    merge_staged(warehouse, [august(1)])
    assert_rows_equal(read_facts(), [(1, 1, 1), (2, 1, 1)])
