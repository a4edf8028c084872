"""Test line deduplication against Python and SQL reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, session_settings
from tillhouse.llm import queries, sql
from tillhouse.llm.frames import salted_join
from tillhouse.llm.line_dedup import drop_repeated_lines, remove_boilerplate

FOOTER = "All rights are reserved here."


def dedup_lines_brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def make_shuffled_line_rows() -> list[tuple]:
    rng = random.Random(3)
    line_pool = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f" {FOOTER}",
        "É" * 20,
        "é" * 20,
        "\U0001f600" * 19,
        "short",
        "",
    ]
    line_pool += [generate_text(seed, 8) for seed in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=5))) for doc_id in range(100, 140)
    ]
    return [
        *rows,
        rows[0],
        (101, FOOTER),
        (None, FOOTER),
        (99, f"{FOOTER}\nown\n" * 20_000),
        (200, f"{FOOTER}\n" * 2),
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + make_shuffled_line_rows(), []]
)
def test_line_dedup_matches_brute_force(spark, rows):
    assert_rows_equal(
        drop_repeated_lines(create_documents_df(spark, rows)),
        dedup_lines_brute_force(rows),
    )


def test_remove_boilerplate_preserves_schema_and_drops_only_emptied_documents(spark):
    docs = create_documents_df(
        spark, [(1, FOOTER), (2, f"own\n{FOOTER}"), (3, FOOTER), (4, "")]
    )
    clean_df = remove_boilerplate(docs)
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "text", "doc"),
        [(2, "own", "clash"), (3, FOOTER, "clash"), (4, "", "clash")],
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 500) AS line"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = salted_join(
            skewed_df,
            skewed_df.groupBy("line").count(),
            "line",
            "count",
            spread_by="id",
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 16


def test_query_matches_reference_sql(spark, sample_archive):
    assert_matches_sql(
        queries.line_dedup(spark, sample_archive), sample_archive, sql.KEPT_LINE_DIGESTS
    )
