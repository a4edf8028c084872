"""Tests for order deduplication and validation rules."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    august,
    order_lines,
)
from tillhouse.operators import validation
from tillhouse.operators.dedupe import deduplicate_by_key, rank_duplicates
from tillhouse.session import create_small_df


def make_order_line(
    order_id,
    customer_id=1,
    product_id=10,
    order_date="2026-08-22",
    quantity="1",
    price="5",
    day=22,
):
    return (
        august(day),
        order_id,
        customer_id,
        product_id,
        order_date,
        quantity,
        price,
        None,
        "card",
    )


def test_deduplicate_keeps_first_row_in_ascending_order_with_nulls_last(spark):
    rows = [(1, None, "a"), (1, 2, "z"), (1, 3, "b"), (None, 5, "x"), (None, 4, "y")]
    rows += [(2, 1, "\U0001f600"), (2, 1, "～")]
    deduplicated_df = deduplicate_by_key(
        create_small_df(spark, rows * 2, "id int, n int, text string"), ["id"]
    )
    assert_rows_equal(deduplicated_df, [(1, 2, "z"), (None, 4, "y"), (2, 1, "～")])
    assert_dataframes_equal(
        deduplicate_by_key(deduplicated_df, ["id"]), deduplicated_df
    )


def test_deduplicate_supports_custom_ordering(spark):
    df = create_small_df(spark, [(1, 2), (1, 9), (1, None)], "id int, version int")
    assert_rows_equal(deduplicate_by_key(df, ["id"], [F.desc("version")]), [(1, 9)])


def test_rank_duplicates_matches_row_number_for_skewed_keys(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 1, 1, rng.randrange(99)]), rng.choice([None, *range(9)]))
        for _ in range(900)
    ]
    skewed_df = create_small_df(spark, rows, "id int, value int")
    rank = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy(F.asc_nulls_last("value")))
        .cast("bigint")
    )
    assert_dataframes_equal(
        rank_duplicates(skewed_df, ["id"], task_rows=7),
        skewed_df.withColumn("duplicate_rank", rank),
    )


def test_rejection_reason_lists_all_failed_rules_in_order(spark):
    lines = [
        make_order_line(1),
        make_order_line(2, customer_id=None, quantity="0.5"),
        make_order_line(3, None, None, "soon", "-1", "0"),
        make_order_line(4, quantity=None, price="NaN"),
        make_order_line(5, customer_id=999, product_id=999, order_date="2099"),
        make_order_line(None),
    ]
    assert_rows_equal(
        validation.check_orders(order_lines(spark, lines)).select(
            "order_id", "rejection_reason"
        ),
        [
            (1, ""),
            (2, "NULL_CUSTOMER_ID, INVALID_QUANTITY"),
            (
                3,
                "NULL_CUSTOMER_ID, NULL_PRODUCT_ID, NULL_ORDER_DATE, INVALID_QUANTITY, INVALID_PRICE",
            ),
            (4, ""),
            (5, ""),
        ],
    )


def test_deduplicates_per_file_on_raw_strings_before_validation(spark):
    lines = [
        make_order_line(1, quantity="0"),
        make_order_line(1),
        make_order_line(1, day=23),
        make_order_line(2, quantity="9"),
        make_order_line(2, quantity="10"),
    ]
    checked_df = validation.check_orders(order_lines(spark, lines))
    assert_rows_equal(
        checked_df.select("file_date", "order_id", "quantity", "rejection_reason"),
        [
            (august(22), 1, 0, "INVALID_QUANTITY"),
            (august(23), 1, 1, ""),
            (august(22), 2, 10, ""),
        ],
    )


def test_strict_validation_rejects_null_and_duplicate_order_ids(spark):
    raw_df = order_lines(
        spark,
        [
            make_order_line(1),
            make_order_line(1),
            make_order_line(None),
            make_order_line(None, price="-1"),
        ],
    )
    checked_df = validation.check_orders_strictly(raw_df)
    assert_rows_equal(
        validation.filter_rejected_rows(checked_df).select(
            "order_id", "rejection_reason"
        ),
        [
            (1, "DUPLICATE_ORDER_ID"),
            (None, "NULL_ORDER_ID, INVALID_PRICE"),
            (None, "NULL_ORDER_ID, DUPLICATE_ORDER_ID"),
        ],
    )
    assert_dataframes_equal(
        validation.filter_valid_rows(checked_df),
        validation.filter_valid_rows(validation.check_orders(raw_df)),
    )


def test_file_without_order_ids_is_counted_and_fails_quality_check(spark):
    raw_df = order_lines(
        spark,
        [
            make_order_line(1),
            make_order_line(1),
            make_order_line(2, price="0"),
            make_order_line(None, day=23),
        ],
    )
    assert_rows_equal(
        validation.quality_counts(raw_df, validation.check_orders(raw_df)),
        [(august(22), 3, 0, 2, 1, 1, True), (august(23), 1, 1, 0, 0, 0, False)],
    )
