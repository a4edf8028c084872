"""Tests for cluster-scale behavior: data skew, predicate pushdown, and task retries."""

import random
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    august,
    make_fact_row,
    create_facts_df,
    get_physical_plan,
    session_settings,
)
from tillhouse.operators import aggregates, joins, marts
from tillhouse.operators.aggregates import count_distinct_ids, build_id_bitmaps
from tillhouse.operators.joins import (
    BROADCAST_KEYS,
    HotIds,
    prefilter_by_ids,
    anti_join_keys,
    with_join_hint,
)
from tillhouse.operators.upsert import upsert
from tillhouse.queries import facts as fact_queries
from tillhouse.queries import sales as sales_queries
from tillhouse.queries.shop import QueryContext
from tillhouse.reports import sales, segments
from tillhouse.schemas import FACT_KEY
from tillhouse.scratch import materialize, create_scratch_dir, scratch_scope
from tillhouse.segmentation.scoring import score_features
from tillhouse.session import create_small_df
from tillhouse.sources import dated

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def shop(spark, sample_archive):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield QueryContext(spark, sample_archive)


def test_deduplication_and_top_n_drop_rows_before_shuffle(shop):
    top_products = sales.top_products(
        materialize(marts.product_performance(shop.facts(), shop.products()))
    )
    for df in (shop.checked_orders(), shop.customers(), top_products):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial",
            get_physical_plan(df),
        )


def test_facts_are_column_pruned_and_aggregated_before_dimension_join(shop):
    plan = get_physical_plan(
        marts.customer_360(shop.facts(), materialize(shop.customers()))
    )
    assert plan.index("SortMergeJoin") < plan.index("partial_sum")
    assert re.search(
        r"FileScan parquet \[customer_id#\w+,order_date#\w+,quantity#\w+,net_amount#\w+\]",
        plan,
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (sales_queries.daily_sales, 1),
        (sales_queries.daily_sales_trend, 1),
        (sales_queries.payment_method_mix, 1),
        (sales_queries.category_sales_rollup, 2),
    ],
)
def test_queries_minimize_fact_table_scans(
    spark, shop, sample_archive, monkeypatch, query, scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(get_physical_plan(query(spark, sample_archive)))
    assert "".join(plans).count("fact_history.parquet") == scans


def test_restatement_aggregates_only_changed_dates(spark, shop, sample_archive):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            fact_queries.daily_sales_restatement(spark, sample_archive)
        )
    scans = [line for line in plan.splitlines() if "fact_history.parquet" in line]
    assert scans and all("In(order_date" in scan for scan in scans)


def test_staging_read_lists_only_requested_partitions(spark, warehouse):
    orders = create_facts_df(
        spark, [make_fact_row(day, 1, day=day) for day in (1, 2, 3)]
    ).selectExpr("*", "order_date AS file_date")
    warehouse.staging.replace_dates(orders, {august(day): 1 for day in (1, 2, 3)})
    result_df = warehouse.staging.read([august(2), august(9)])
    assert [Path(file).parent.name for file in result_df.inputFiles()] == [
        "process_date=2026-08-02"
    ]
    assert_rows_equal(result_df.select("file_date", "order_id"), [(august(2), 2)])


def test_scoring_avoids_shuffles_and_python_udfs(shop):
    plan = get_physical_plan(score_features(materialize(shop.features()), shop.model))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_prefilter_pushes_id_range_down_to_scan(spark, shop):
    filtered_df = prefilter_by_ids(
        shop.facts(), spark.range(5, 9).toDF("order_id"), "order_id"
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,8)"
            in get_physical_plan(filtered_df)
        )


@pytest.mark.parametrize("blocks", [joins.BITMAP_BLOCKS, 4])
@pytest.mark.parametrize("outliers", [[], [-(2**63), 2**63 - 1]])
def test_prefilter_keeps_all_matches_with_bounded_bitmap_size(
    spark, monkeypatch, blocks, outliers
):
    monkeypatch.setattr(joins, "BITMAP_BLOCKS", blocks)
    bitmaps, original_broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: bitmaps.append(df) or original_broadcast(df)
    )
    lookup_ids = [*range(-2000, 2000, 97), 7, 7, *outliers]
    target_df = create_small_df(
        spark, zip([*range(-3000, 3000), None, *outliers]), "id bigint"
    )

    retained_ids = [
        row.id
        for row in prefilter_by_ids(
            target_df,
            create_small_df(spark, zip([*lookup_ids, None]), "id bigint"),
            "id",
        ).collect()
    ]
    assert len(retained_ids) == len(set(retained_ids)) and set(retained_ids) >= set(
        lookup_ids
    )
    assert bitmaps[0].count() <= blocks + 1
    if len(lookup_ids) <= blocks:
        assert set(retained_ids) == set(lookup_ids)
    else:
        assert len([row_id for row_id in retained_ids if -2000 <= row_id < 2000]) < 1000


def test_prefilter_supports_string_ids(spark):
    target_df = spark.range(3000).selectExpr("concat('ORD-', id) AS id")
    assert_dataframes_equal(
        prefilter_by_ids(target_df, target_df.filter("id LIKE '%07'"), "id"),
        target_df.filter("id LIKE '%07'"),
    )


def test_prefilter_with_no_ids_returns_no_rows(spark):
    assert prefilter_by_ids(spark.range(5), spark.range(0), "id").isEmpty()


def test_distinct_counts_are_exact_for_any_ids(spark):
    rng = random.Random(4)
    ids = [
        *range(-130, 130),
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(63) for _ in range(50)),
        None,
    ]
    pairs = [(rng.choice(["a", "b", None]), rng.choice(ids)) for _ in range(2000)] + [
        ("without ids", None)
    ]
    df = create_small_df(spark, pairs, "label string, id bigint")
    expected = df.groupBy("label").agg(F.count_distinct("id")).collect()
    for id_type in ("bigint", "string"):
        assert_rows_equal(
            count_distinct_ids(
                df.withColumn("id", df.id.cast(id_type)), ["label"], "id", "ids"
            ),
            expected,
        )


@pytest.mark.parametrize("count", [300, 900])
def test_segment_sales_partition_count_scales_with_fact_rows(spark, monkeypatch, count):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100, raising=False)
    # Each order has one row for customer 0 and one for another customer, making 0 a hot key.
    facts = create_facts_df(
        spark, [make_fact_row(i // 2, i % 2 * i, i // 2 % 2) for i in range(count)]
    )
    customer_segments = spark.range(count).selectExpr(
        "id AS customer_id", "'Regular' AS customer_segment"
    )
    products = create_small_df(
        spark,
        [(0, "Toys", 4), (1, None, None)],
        "product_id bigint, category string, cost int",
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        report = segments.category_sales(facts, customer_segments, products)
        buyer_count = count // 4 + 1
        order_count = count // 4
        net_sales = count * 5.0
        profits = {"Toys": count * 3.0, None: None}
        expected = [
            (
                "Regular",
                category,
                buyer_count,
                order_count,
                0.0,
                net_sales,
                profits[category],
                buyer_count / count,
            )
            for category in profits
        ]
        assert_rows_equal(report, expected)
        repartitions = re.findall(
            r"hashpartitioning\(.*shiftright\((\w+)#.* (\d+)\), REPARTITION",
            get_physical_plan(report),
        )
    assert repartitions == [
        ("customer_id", str(count // 100)),
        ("order_id", str(count // 100)),
    ]


def test_sequential_ids_are_packed_into_bitmaps(spark):
    assert build_id_bitmaps(spark.range(6400), [], "id").count() == 100


def test_small_upsert_does_not_shuffle_target(shop):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        upsert(shop.facts(), shop.facts().limit(9), FACT_KEY)
    )


def test_anti_join_above_broadcast_threshold_avoids_shuffling_most_target_rows(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 10)
    monkeypatch.setattr(joins, "BITMAP_BLOCKS", 8)
    unmatched_df = anti_join_keys(
        spark.range(3000), spark.range(0, 3000, 30).selectExpr("int(id) AS id"), 100
    )
    assert_rows_equal(
        unmatched_df, [(row_id,) for row_id in range(3000) if row_id % 30]
    )
    assert re.search(
        r"Union\n.*BroadcastHashJoin.*LeftAnti.*\n.*Range",
        get_physical_plan(unmatched_df),
    )


def test_join_hint_broadcasts_only_up_to_key_count_threshold(spark):
    ids = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        ids.join(with_join_hint(ids, BROADCAST_KEYS), "id", "anti")
    )
    assert "SortMergeJoin" in get_physical_plan(
        ids.join(with_join_hint(ids, BROADCAST_KEYS + 1), "id", "anti")
    )


@pytest.mark.parametrize(
    ("how", "hot"), [("inner", "7"), ("left", "7"), ("left", "NULL")]
)
def test_skew_join_distributes_hot_key_across_partitions(spark, how, hot):
    customer_id_expr = f"IF(id % 3 = 0, {hot}, nullif(id % 500, 1)) AS customer_id"
    orders = spark.range(30_000).selectExpr("id AS order_id", customer_id_expr)
    customers = spark.range(400).selectExpr("id AS customer_id", "id * 2 AS age")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = HotIds.find(orders, "customer_id").join(
            orders, customers, "customer_id", how
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 2 * sum(partition_sizes) / 16
        assert_dataframes_equal(joined_df, orders.join(customers, "customer_id", how))


def test_only_large_date_partitions_are_written_by_multiple_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(dated, "ROWS_PER_SLICE", 20)
    orders = create_facts_df(
        spark,
        [
            make_fact_row(order_id, 1, day=1 if order_id < 200 else 2)
            for order_id in range(210)
        ],
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        row_counts = {august(1): 200, august(2): 10}
        warehouse.staging.replace_dates(
            orders.selectExpr("*", "order_date AS file_date"), row_counts
        )
    rows_per_file = (
        warehouse.staging.read()
        .groupBy("file_date", F.input_file_name())
        .count()
        .collect()
    )
    assert max(row["count"] for row in rows_per_file) < 100
    assert [row["count"] for row in rows_per_file if row.file_date == august(2)] == [10]
    assert sum(row["count"] for row in rows_per_file) == 210


def test_merge_succeeds_after_task_retries(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    source_df = create_facts_df(
        spark, [make_fact_row(order_id, 1, quantity=2) for order_id in range(50)]
    )
    warehouse.fact_orders.replace(
        create_facts_df(spark, [make_fact_row(order_id, 1) for order_id in range(10)])
    )
    warehouse.fact_orders.merge(
        source_df.repartition(3).mapInArrow(fail_first_attempt, source_df.schema)
    )
    assert_dataframes_equal(warehouse.fact_orders.read(), source_df)


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert Path(create_scratch_dir(spark).path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = create_scratch_dir(spark)
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert existing_df.count() == materialize(spark.range(3)).count() == 3
