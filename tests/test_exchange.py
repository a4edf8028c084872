"""Tests for bootstrapping from an existing fact table and publishing tables to the catalog."""

import pytest
from pyspark.sql import functions as F

from tests.small_shop import STORED_FACTS
from tests.support import assert_rows_equal, create_facts_df
from tillhouse.errors import MergeKeyError, MissingColumnsError
from tillhouse.plans.exchange import adopt_facts, import_facts, publish_tables


@pytest.fixture
def history(spark):
    return create_facts_df(spark, STORED_FACTS).drop("source_date")


@pytest.mark.parametrize(
    ("price_type", "partitions", "copied"),
    [
        ("decimal(18,4)", [], False),
        ("double", [], True),
        ("decimal(18,4)", ["order_date"], True),
    ],
)
def test_adopt_copies_facts_only_when_schema_or_partitioning_differs(
    warehouse, history, tmp_path, price_type, partitions, copied
):
    history_path = str(tmp_path / "history")
    history.withColumn("price", F.col("price").cast(price_type)).write.parquet(
        history_path, partitionBy=partitions
    )
    assert (
        adopt_facts(warehouse, history_path).base != [f"file://{history_path}"]
    ) == copied
    assert_rows_equal(warehouse.fact_orders.read(), STORED_FACTS)
    with pytest.raises(FileExistsError):
        adopt_facts(warehouse, history_path)


def test_import_and_adopt_reject_missing_columns_or_duplicate_keys(
    warehouse, history, tmp_path
):
    with pytest.raises(MissingColumnsError, match="net_amount"):
        import_facts(warehouse, history.drop("net_amount"))
    with pytest.raises(MergeKeyError):
        import_facts(warehouse, history.union(history))
    history.union(history).write.parquet(str(tmp_path / "doubled"))
    with pytest.raises(MergeKeyError):
        adopt_facts(warehouse, tmp_path / "doubled")
    assert warehouse.fact_orders.current() is None


def test_publish_overwrites_catalog_table(spark, warehouse):
    for rows in (STORED_FACTS, STORED_FACTS[:1]):
        warehouse.fact_orders.replace(create_facts_df(spark, rows))
        assert publish_tables(warehouse, "curated", ["fact_orders"], "orc") == [
            "curated.fact_orders"
        ]
        assert_rows_equal(spark.table("curated.fact_orders"), rows)


def test_publish_writes_nothing_if_any_table_is_missing(spark, warehouse, history):
    import_facts(warehouse, history)
    with pytest.raises(FileNotFoundError):
        publish_tables(warehouse, "untouched", ["fact_orders", "daily_sales"])
    assert not spark.catalog.databaseExists("untouched")
