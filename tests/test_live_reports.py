"""Tests that compare warehouse reports with results computed directly from the source archive."""

from importlib.resources import files

import pytest

from tests.support import assert_matches_sql, deliver, write_text
from tillhouse.operators.validation import check_orders
from tillhouse.plans.load import load_dimension, stage_orders
from tillhouse.plans.marts import rebuild_marts
from tillhouse.plans.merge import run_backfill
from tillhouse.plans.segments import run_scoring
from tillhouse.queries import sql
from tillhouse.queries.shop import QueryContext
from tillhouse.reports.live import REPORTS, build_report
from tillhouse.schemas import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from tillhouse.segmentation.features import customer_features

# This query reads the fact table after all orders files are merged; the others read its pre-merge state.
POST_MERGE_CHECK = "orders_with_several_customers"


@pytest.fixture(scope="module")
def shop(spark, odd_archive) -> QueryContext:
    ctx = QueryContext(spark, odd_archive)
    warehouse = ctx.warehouse
    ctx.restore_facts()
    ctx.deliver(*FEEDS)
    stage_orders(warehouse, check_orders(warehouse.landing.read_all(ORDERS)))
    for feed in (CUSTOMERS, PRODUCTS):
        load_dimension(warehouse, feed, ctx.process_date)
    rebuild_marts(warehouse)
    warehouse.features.replace(
        customer_features(warehouse.customer_360.read(), ctx.process_date)
    )
    run_scoring(warehouse, ctx.model)
    return ctx


def test_report_includes_newly_merged_orders(spark, odd_archive):
    ctx = QueryContext(spark, odd_archive)
    ctx.restore_facts()
    ctx.deliver(ORDERS)
    run_backfill(ctx.warehouse, ctx.process_date, ctx.caught_up_date)
    assert_matches_sql(
        build_report(ctx.warehouse, POST_MERGE_CHECK),
        odd_archive,
        sql.statement(POST_MERGE_CHECK),
    )
