"""Tests for versioned table storage, merges and compaction."""

import json
from dataclasses import asdict, replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillhouse.errors import ConcurrentWriteError, MergeKeyError, UsageError
from tillhouse.location import Location
from tillhouse.operators import joins
from tillhouse.operators.upsert import upsert
from tillhouse.plans.compaction import run_compaction
from tillhouse.session import create_small_df
from tillhouse.sources.tables import Table

MERGE_KEYS = ["id", "owner"]
COLUMNS = {"id": "bigint", "owner": "bigint", "value": "string"}
TARGET_ROWS = [(1, 1, "a"), (2, 1, "b"), (3, 1, "c")]
SOURCE_ROWS = [(2, 1, None), (3, 2, "other owner"), (4, 1, "new")]
MERGED_ROWS = [
    (1, 1, "a"),
    (2, 1, None),
    (3, 1, "c"),
    (3, 2, "other owner"),
    (4, 1, "new"),
]


@pytest.fixture
def rows(spark):
    return lambda values: create_small_df(
        spark, values, "id bigint, owner bigint, value string"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Location(spark, str(tmp_path / "table")), MERGE_KEYS)


@pytest.mark.parametrize("broadcast_keys", [joins.BROADCAST_KEYS, 0])
def test_merge_updates_matched_rows_and_inserts_unmatched_rows(
    table, rows, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    table.replace(rows(TARGET_ROWS))
    merged_version = table.merge(rows(SOURCE_ROWS))
    actions = ["kept", "updated", "kept", "inserted", "inserted"]
    assert_rows_equal(
        table.read_with_actions(merged_version),
        [(*row, action) for row, action in zip(MERGED_ROWS, actions)],
    )
    assert_rows_equal(table.displaced(merged_version), [(2, 1, "b")])
    assert_rows_equal(
        upsert(rows(TARGET_ROWS), rows(SOURCE_ROWS), MERGE_KEYS), MERGED_ROWS
    )


@pytest.mark.parametrize("history", [1_000, 50_000])
def test_merge_writes_only_changed_rows(spark, table, history):
    table.replace(
        spark.range(0, history, 1, 10).selectExpr("id", "1L AS owner", "'old' AS value")
    )
    existing_paths = {directory.path for directory in table.folders()}
    table.merge(
        spark.range(0, history, history // 10).selectExpr(
            "id", "1L AS owner", "'new' AS value"
        )
    )
    new_paths = {directory.path for directory in table.folders()} - existing_paths
    assert spark.read.parquet(*new_paths).count() == 2 * 10
    assert_rows_equal(
        table.read().groupBy("value").count(), [("new", 10), ("old", history - 10)]
    )


def test_dataframe_and_sql_reads_match_before_and_after_compacting_merges(
    spark, table, rows
):
    table.replace(rows(TARGET_ROWS), day="monday")
    table.merge(rows(SOURCE_ROWS))
    table.merge(rows([(4, 1, "newer")]), deletes=rows([(1, 1, None), (2, 1, None)]))
    table.merge(rows([(1, 1, "back")]))
    expected = [(1, 1, "back"), (3, 1, "c"), (3, 2, "other owner"), (4, 1, "newer")]
    for _ in range(2):
        assert_rows_equal(table.read(), expected)
        assert_rows_equal(spark.sql(table.as_sql()), expected)
        compacted_version = table.fold()
    assert (
        compacted_version.number,
        len(compacted_version.paths),
        compacted_version.notes,
    ) == (5, 1, {"day": "monday"})


def test_repeated_or_empty_merge_leaves_rows_unchanged(table, rows):
    for source in (TARGET_ROWS, SOURCE_ROWS, SOURCE_ROWS, []):
        table.merge(rows(source))
    assert_rows_equal(table.read(), MERGED_ROWS)


@pytest.mark.parametrize("source", [[(9, 1, "x"), (9, 1, "x")], [(9, None, "x")]])
def test_merge_rejects_duplicate_or_null_keys(table, rows, source):
    with pytest.raises(MergeKeyError):
        table.merge(rows(source))
    assert table.current() is None


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(TARGET_ROWS))
    failing_df = (
        rows(SOURCE_ROWS)
        .repartition(2)
        .withColumn("value", F.expr("IF(id = 4, raise_error('disk full'), value)"))
    )
    for write in (table.merge, table.replace, table.append):
        with pytest.raises(PySparkException, match="disk full"):
            write(failing_df)
    assert_rows_equal(table.read(), TARGET_ROWS)


def test_current_version_lookup_does_not_scan_version_history(
    spark, table, rows, monkeypatch
):
    first_version = table.replace(rows(TARGET_ROWS))
    for version_number in range(2, 5001):
        version_json = json.dumps(asdict(replace(first_version, number=version_number)))
        Path(table.root.path, f"_versions/{version_number:010d}.json").write_text(
            version_json
        )
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "names")
    for max_calls in (40, 1):
        exists_calls.clear()
        assert table.require().number == 5000
        assert len(exists_calls) <= max_calls


def test_reader_keeps_snapshot_when_used_to_overwrite_same_table(table, rows):
    table.replace(rows(TARGET_ROWS), day="monday")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"), day="tuesday")
    assert_rows_equal(snapshot_df, TARGET_ROWS)
    assert_rows_equal(table.read(), TARGET_ROWS[:1])
    assert table.note("day") == "tuesday"


def test_merge_and_compaction_preserve_adopted_external_files(
    spark, table, rows, tmp_path
):
    history_dir = tmp_path / "history"
    for batch in (TARGET_ROWS[:1], TARGET_ROWS[1:]):
        rows(batch).write.parquet(str(history_dir), mode="append")
    original_contents = {file: file.read_bytes() for file in history_dir.iterdir()}
    table.adopt(Location(spark, str(history_dir)), COLUMNS)
    table.append(rows([(7, 7, "later")]))
    table.merge(rows(SOURCE_ROWS))
    run_compaction(table, earlier_versions=0)
    assert_rows_equal(table.read(), [*MERGED_ROWS, (7, 7, "later")])
    assert {
        file: file.read_bytes() for file in history_dir.iterdir()
    } == original_contents


def test_adopt_rejects_partitioned_data_and_existing_tables(
    spark, table, rows, tmp_path
):
    rows(TARGET_ROWS).write.partitionBy("owner").parquet(str(tmp_path / "history"))
    with pytest.raises(ValueError, match="partitioned"):
        table.adopt(Location(spark, str(tmp_path / "history")), COLUMNS)
    table.replace(rows(TARGET_ROWS))
    with pytest.raises(ConcurrentWriteError):
        table.adopt(Location(spark, str(tmp_path / "history/owner=1")), COLUMNS)


def test_change_feed_spans_merges_but_not_overwrites(table, rows):
    table.replace(rows(TARGET_ROWS))
    table.merge(rows([(2, 1, "b2")]))
    version = table.merge(rows([(2, 1, "b3")]), deletes=rows([(1, 1, None)]))
    assert_rows_equal(
        table.changes(1, version).select("value", "sign"),
        [("b", -1), ("b3", 1), ("a", -1)],
    )
    assert_rows_equal(
        table.changes(2, version).select("value", "sign"),
        [("b2", -1), ("b3", 1), ("a", -1)],
    )
    assert table.changes(3, table.fold()).isEmpty()
    assert table.changes(1, table.replace(rows(TARGET_ROWS))) is None


def test_unused_paths_lists_directories_unreferenced_by_retained_versions(table, rows):
    first_version = table.replace(rows(TARGET_ROWS))
    table.replace(rows(SOURCE_ROWS))
    assert [directory.name for directory in table.unused_paths()] == first_version.paths
    assert table.unused_paths(keep_versions=2) == []
    assert Path((table.root / first_version.base[0]).path).exists()
    with pytest.raises(UsageError):
        table.unused_paths(keep_versions=0)


def test_compaction_deletes_own_unused_files_and_only_reports_those_of_other_applications(
    table, rows
):
    table.replace(rows(TARGET_ROWS))
    merged_version = table.merge(rows(SOURCE_ROWS))
    other_app_dir = table.root / "data-of-another-run"
    rows(TARGET_ROWS).write.parquet(other_app_dir.path)

    assert run_compaction(table, earlier_versions=1).left_to_remove == [
        other_app_dir.path
    ]
    assert_rows_equal(table.read(merged_version), MERGED_ROWS)
    report = run_compaction(table, earlier_versions=0)
    assert {directory.name for directory in table.folders()} == {
        *table.require().base,
        other_app_dir.name,
    }
    assert (
        report.after.files < report.before.files
        and report.after.bytes < report.before.bytes
    )
    assert_rows_equal(table.read(), MERGED_ROWS)


def test_failed_compaction_leaves_table_unchanged(table, rows, monkeypatch):
    table.replace(rows(TARGET_ROWS))
    table.merge(rows(SOURCE_ROWS))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "_commit")
        run_compaction(table, earlier_versions=0)
    assert_rows_equal(table.read(), MERGED_ROWS)
    run_compaction(table, earlier_versions=0)
    assert len(table.folders()) == 1


def test_merge_auto_compaction_preserves_base_files_and_table_contents(
    spark, tmp_path, monkeypatch
):
    def create_df(values: dict):
        return create_small_df(spark, values.items(), "id bigint, value int")

    monkeypatch.setattr("tillhouse.sources.tables.MOST_MERGES", 4)
    table, expected = Table(
        Location(spark, str(tmp_path / "endless")), ["id"]
    ), dict.fromkeys(range(20), -1)
    first_version = table.replace(create_df(expected))
    for step in range(7):
        # Each step deletes a base row and a previously merged row, and reinserts a deleted row.
        upserts, deletes = dict.fromkeys(
            [19, step - 2, 100 + step], step
        ), dict.fromkeys([step, 98 + step], 0)
        version = table.merge(create_df(upserts), create_df(deletes))
        previous, expected = expected, {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert version.base == first_version.base and len(version.merges) <= 4
        assert_rows_equal(table.read(), expected.items())

    assert_rows_equal(spark.sql(table.as_sql()), expected.items())
    assert_rows_equal(table.read(table.version(version.number - 1)), previous.items())
    added = expected.items() - previous.items()
    removed = previous.items() - expected.items()
    expected_changes = [(*row, 1) for row in added] + [(*row, -1) for row in removed]
    assert_rows_equal(table.changes(version.number - 1, version), expected_changes)
    assert table.changes(first_version.number, version) is None


def test_append_auto_compaction_rewrites_only_small_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.tables.MOST_APPENDS", 4)
    table = Table(Location(spark, str(tmp_path / "log")))
    (large_dir,) = table.append(spark.range(1000)).base
    for row_id in range(1000, 1008):
        version = table.append(spark.range(row_id, row_id + 1))
        assert large_dir in version.base and len(version.base) <= 4
    assert_rows_equal(table.read(), zip(range(1008)))
