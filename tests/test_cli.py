"""End-to-end CLI tests, from the initial load through model retraining."""

import json

import pytest

from tests.small_shop import SPEND_MODEL, STORED_FACTS, write_landing_files
from tests.support import august, deliver, create_facts_df
from tillhouse.cli import main
from tillhouse.schemas import ORDERS, PRODUCTS
from tillhouse.segmentation.model import save_model


@pytest.fixture
def run(warehouse, capsys):
    def run_command(name: str, *args, root=warehouse.root):
        assert main([name, "--root", str(root), *map(str, args)]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_cli_runs_pipeline_end_to_end(spark, warehouse, run, tmp_path):
    history_path = tmp_path / "history"
    model_path = tmp_path / "model"
    create_facts_df(spark, STORED_FACTS).drop("source_date").write.parquet(
        str(history_path)
    )
    write_landing_files(warehouse)

    assert run("adopt", "--facts", history_path) == {"fact_version": 1}
    assert run("load", "--process-date", "2026-08-22")["orders"] == {
        "total": 7,
        "valid": 5,
        "rejected": 2,
    }
    assert run("backfill", "--first", "2026-08-21", "--last", "2026-08-22")[
        "without_file"
    ] == ["2026-08-21"]
    assert run("marts", "--as-of", "2026-08-22") == {"fact_version": 2}
    assert [
        cluster["customers"]
        for cluster in run("train", "--model", model_path)["clusters"]
    ] == [1, 1, 1]
    assert run(
        "refine", "--model", model_path, "--refined-model", tmp_path / "refined"
    )["sizes"] == [1, 1, 1]
    assert run("score", "--model", tmp_path / "refined") == {"scored": 3, "failed": 0}
    assert run("daily", "--logical-date", "2026-08-23", "--model", model_path)[
        "marts"
    ] == {"fact_version": 3}
    assert run("stream", "products")["stream"] == "products"

    high_value_sql = """SELECT name FROM customer_segments JOIN dim_customer USING (customer_id)
              WHERE customer_segment = 'High-Value Customers'"""
    assert run("sql", high_value_sql) == {"first_rows": [{"name": "C1"}]}
    assert (
        len(run("report", "cluster_profile", "--model", model_path)["first_rows"]) == 3
    )
    assert run("publish", "--database", "small_shop", "fact_orders") == [
        "small_shop.fact_orders"
    ]
    assert run(
        "adopt", "--table", "small_shop.fact_orders", root=tmp_path / "copy"
    ) == {"fact_version": 1}
    assert run("compact", "fact_orders")["version"] == 4
    assert run("unused", "--keep-versions", 1)
    assert run("unused") == []


@pytest.mark.parametrize(
    ("field", "flags"), [('"a ""b"", c"', []), (r'"a \"b\", c"', ["--escape", "\\"])]
)
def test_parses_doubled_and_escaped_quotes(warehouse, run, field, flags):
    deliver(warehouse, ORDERS, august(1), f"1,1,10,2026-08-01,1,5,,{field}")
    deliver(warehouse, PRODUCTS, august(1), f"10,{field},Home,Kitchen,100,55")
    run("backfill", "--first", august(1), "--last", august(1), *flags)
    run("stream", "products", *flags)
    assert warehouse.fact_orders.read().first().payment_method == 'a "b", c'
    assert warehouse.dim_product.read().first().product_name == 'a "b", c'


def test_query_command_writes_all_rows(spark, run, sample_archive, tmp_path):
    run("query", "orders_typed", "--output", tmp_path / "typed", root=sample_archive)
    raw_count = spark.read.parquet(f"{sample_archive}/raw_orders.parquet").count()
    assert spark.read.parquet(str(tmp_path / "typed")).count() == raw_count


def test_missing_input_logs_error_and_exits_nonzero(warehouse, caplog):
    assert (
        main(["load", "--root", warehouse.root.path, "--process-date", "2026-08-22"])
        == 1
    )
    assert "has not been delivered" in caplog.text


def test_daily_command_applies_validation_and_lifetime_flags(
    spark, warehouse, run, tmp_path
):
    write_landing_files(warehouse)
    save_model(spark, SPEND_MODEL, str(tmp_path / "model"))
    flags = ["--strict", "--known-ids-only", "--lifetime", "tenure"]
    report = run(
        "daily", "--logical-date", "2026-08-23", "--model", tmp_path / "model", *flags
    )
    assert report["load"]["orders"] == {"total": 9, "valid": 4, "rejected": 5}
    assert (
        warehouse.segments.read()
        .filter("customer_id = 3")
        .first()
        .customer_lifetime_days
        == 21
    )
