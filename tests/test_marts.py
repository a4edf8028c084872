"""Tests for rounding and incremental refresh in the data marts."""

import random

from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    make_fact_row,
    create_facts_df,
)
from tillhouse.operators import marts
from tillhouse.plans.marts import refresh_marts
from tillhouse.schemas import CUSTOMERS, PRODUCTS, to_ddl
from tillhouse.session import create_small_df


def customers(spark, ids, name="C"):
    return create_small_df(
        spark, [(n, name, 30, None, None) for n in ids], to_ddl(CUSTOMERS.columns)
    )


def products(spark, ids, cost=2):
    return create_small_df(
        spark, [(n, "P", None, None, 5, cost) for n in ids], to_ddl(PRODUCTS.columns)
    )


def test_amounts_are_summed_exactly_then_rounded_half_away_from_zero(spark):
    rows = [make_fact_row(n, 1, day=1, price="0.0015") for n in range(10)]
    rows += [
        make_fact_row(10, 1, day=2, price="1", discount="2.005"),
        make_fact_row(11, 1, day=3, quantity=None),
    ]
    sales_df = marts.daily_sales(create_facts_df(spark, rows)).selectExpr(
        "day(order_date)", "total_units", "net_sales"
    )
    assert_rows_equal(sales_df, [(1, 10, 0.02), (2, 1, -1.01), (3, None, None)])


def test_average_just_below_half_cent_rounds_down(spark):
    facts_df = spark.range(50_000).selectExpr(
        "1L AS customer_id",
        "1 AS quantity",
        "DATE'2026-08-01' AS order_date",
        "CAST(IF(id = 0, 0.0049, 0.005) AS decimal(18,4)) AS net_amount",
    )
    assert (
        marts.customer_360(facts_df, customers(spark, [1])).first().average_order_value
        == 0
    )


def test_incremental_refresh_matches_full_rebuild_after_random_merges(spark, warehouse):
    rng = random.Random(3)

    def generate_random_facts(count: int):
        keys = sorted({(rng.randrange(12), rng.randrange(5)) for _ in range(count)})
        column_choices = [
            range(14),
            range(1, 29),
            [None, 1, 3],
            [None, "9.995", "20"],
            [None, "0", "30"],
        ]
        return create_facts_df(
            spark,
            [make_fact_row(*key, *map(rng.choice, column_choices)) for key in keys],
        )

    warehouse.fact_orders.replace(generate_random_facts(40))
    for step, merge_count in enumerate([0, 1, 2]):
        for _ in range(merge_count):
            warehouse.fact_orders.merge(generate_random_facts(45))
        warehouse.dim_customer.replace(
            customers(spark, range(step, step + 4), f"C{step // 2}")
        )
        warehouse.dim_product.replace(
            products(spark, range(step, step + 12), cost=step)
        )
        refresh_marts(warehouse)

        facts_df = warehouse.fact_orders.read()
        assert_dataframes_equal(
            warehouse.daily_sales.read(), marts.daily_sales(facts_df)
        )
        assert_dataframes_equal(
            warehouse.product_totals.read(), marts.product_totals(facts_df)
        )
        assert_dataframes_equal(
            warehouse.customer_totals.read(), marts.customer_totals(facts_df)
        )
        rebuilt_df = marts.product_performance(facts_df, warehouse.dim_product.read())
        assert_dataframes_equal(warehouse.product_performance.read(), rebuilt_df)
        assert_dataframes_equal(
            warehouse.customer_360.read(),
            marts.customer_360(facts_df, warehouse.dim_customer.read()),
        )

    before_df = warehouse.customer_360.read()
    refresh_marts(warehouse)
    assert warehouse.customer_360.require().merges[-1].overwritten == 0
    assert_dataframes_equal(warehouse.customer_360.read(), before_df)
