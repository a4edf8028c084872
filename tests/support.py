"""Helpers for building small test inputs and comparing Spark results with expected rows."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import FACT_SCHEMA, ORDERS, Feed, to_ddl
from tillhouse.segmentation.features import FEATURES
from tillhouse.session import build_session, create_small_df
from tillhouse.sources.warehouse import Warehouse

LOADED_AT = datetime(2026, 8, 23, 1, 30)
# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def start_session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    spark = build_session("tests", settings)
    spark.sparkContext.setLogLevel("FATAL")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def august(day: int) -> date:
    return date(2026, 8, day)


def make_fact_row(
    order_id, customer_id, product_id=10, day=20, quantity=1, price="10", discount="0"
) -> tuple:
    """Build a fact table row dated in August, computing its gross and net amounts."""
    price, discount = (
        None if text is None else Decimal(text) for text in (price, discount)
    )
    gross = None if quantity is None or price is None else quantity * price
    net = None if gross is None or discount is None else gross - discount
    amounts = (price, discount, gross, net)
    return (
        order_id,
        customer_id,
        product_id,
        august(day),
        quantity,
        *amounts,
        "cash",
        LOADED_AT,
        None,
    )


def create_facts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, to_ddl(FACT_SCHEMA))


def order_lines(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of raw order lines with file_date as the first column."""
    return create_small_df(spark, rows, to_ddl({"file_date": "date", **ORDERS.columns}))


def create_features_df(spark: SparkSession, vectors: Iterable[Sequence]) -> DataFrame:
    """Create a feature DataFrame with sequential customer ids starting at 0."""
    schema = to_ddl({"customer_id": "bigint", **dict.fromkeys(FEATURES, "double")})
    return create_small_df(
        spark,
        ((customer_id, *vector) for customer_id, vector in enumerate(vectors)),
        schema,
    )


def write_text(path: Path | str, text: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())


def deliver(warehouse: Warehouse, feed: Feed, day: date, *lines: str) -> None:
    """Write one CSV file with the feed's header to the landing zone."""
    write_text(
        warehouse.landing.file(feed, day).path,
        "".join(f"{x}\n" for x in (",".join(feed.columns), *lines)),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(
    archive_dir: Path | str, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a directory's Parquet tables and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.execute(query)
        return [
            (name, _to_spark_type(str(dtype).lower()))
            for name, dtype, *_ in result.description
        ], result.fetchall()


def assert_matches_sql(actual: DataFrame, archive_dir: Path | str, query: str) -> None:
    columns, rows = run_sql(archive_dir, query)
    assert actual.dtypes == columns, f"columns {actual.dtypes}, expected {columns}"
    assert_rows_equal(actual, rows)


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert (
        actual.dtypes == expected.dtypes
    ), f"columns {actual.dtypes}, expected {expected.dtypes}"
    assert_rows_equal(actual, expected.collect())


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance, all other values exactly."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _to_spark_type(dtype: str) -> str:
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else SPARK_TYPES.get(dtype, dtype)
    )


def _sort_key(row: tuple) -> tuple:
    def canonicalize(value) -> str:
        return (
            str(Decimal(value).normalize())
            if isinstance(value, int | Decimal)
            else repr(value)
        )

    exact_keys = [
        "" if isinstance(value, float | list) else canonicalize(value) for value in row
    ]
    return exact_keys, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
