"""Tests that compare every exact query with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.support import assert_matches_sql
from tillhouse.cli import discover_queries
from tillhouse.queries import sql

QUERIES = discover_queries()
STATEMENTS = {
    name: sql.statement(name)
    for name in QUERIES
    if (files(sql) / f"{name}.sql").is_file()
}

# Queries that cannot be verified with reference SQL, grouped by the module that tests them.
TESTED_ELSEWHERE = {
    "test_csv_files": {"csv_inferred_read"},
    "test_estimates": {
        "active_customers_approx",
        "best_sellers_approx",
        "feature_quantiles_approx",
    },
    "test_training": {
        "segment_model_training",
        "segment_training_report",
        "segment_model_round_trip",
        "retrain_and_resegment",
        "segment_model_refine",
        "segment_count_sweep",
        "segment_start_stability",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each mostly waits on short Spark jobs."""

    def compare(name: str, archive: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, archive).drop("etl_loaded_at"),
            archive,
            STATEMENTS[name],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["archive"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["odd_archive", "sample_archive"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, archive):
    comparisons[name, archive].result()
