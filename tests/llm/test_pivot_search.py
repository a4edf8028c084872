"""Tests for exact top-k search, compared with brute-force scoring."""

import math
import random
import re
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan
from tillhouse.llm import queries, sql
from tillhouse.llm.pivot_search import (
    Block,
    choose_pivots,
    build_pivot_index,
    quantize,
    search_embeddings,
    top_k,
)
from tillhouse.scratch import materialize
from tillhouse.session import create_small_df

INVALID_EMBEDDINGS = [
    (900, None),
    (901, [None, 1.0]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (904, [1e30]),
    (None, [1.0]),
]


def create_embeddings_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["vector", "distances", "score", "rank"], F.lit("clash")
    )
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).withColumns(conflicting_columns)


def test_top_k_matches_brute_force_across_blocks_with_ties_and_ragged_vectors(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.uniform(-3, 3) * rng.random() for _ in range(4)])
        for vec_id in range(-5, 200)
    ]
    rows += [(vec_id, [2.0, 2.0, -1.0, 0.5]) for vec_id in range(200, 300)]
    rows += [(300, []), (301, [9.0]), (302, [1.0] * 9)]
    vectors_df = materialize(
        quantize(create_embeddings_df(spark, [*rows, rows[0], *INVALID_EMBEDDINGS]))
    )
    index_df = materialize(
        build_pivot_index(
            vectors_df, choose_pivots(vectors_df, count=6, sample_rows=50)
        )
    )

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 5 == 0 or vec_id > 300):
        scores = sorted(
            (-sum(map(mul, quantized[query_id], quantized[vec_id])), vec_id)
            for vec_id in quantized
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:5], 1)
        ]
    assert_rows_equal(
        top_k(
            index_df.filter("vec_id % 5 = 0 OR vec_id > 300"),
            index_df,
            query_block=30,
            row_block=110,
        ),
        expected,
    )


def test_small_table_uses_default_parallelism_and_shuffles_each_side_once(spark):
    vectors_df = materialize(
        quantize(
            create_embeddings_df(
                spark, [(vec_id, [vec_id / 7]) for vec_id in range(20)]
            )
        )
    )
    index_df = materialize(build_pivot_index(vectors_df, choose_pivots(vectors_df)))
    exchanges = re.findall(
        r"Exchange (\w+)\((.*?), (\d+)\)", get_physical_plan(top_k(index_df, index_df))
    )
    partition_counts = [int(count) for _, key, count in exchanges if "task" in key]
    assert partition_counts == [spark.sparkContext.defaultParallelism] * 2


@pytest.mark.parametrize("size", [2**10, 2**13, 2**24, 2**28])
def test_distinguishes_scores_differing_by_one_at_any_magnitude(size):
    rng = np.random.default_rng(size)
    points = np.column_stack(
        [rng.choice([-size, size], 300) + 1, rng.integers(-3, 4, (300, 3))]
    )
    distances = np.sqrt(np.square(points[:, None] - points[:8]).sum(axis=2))
    block = Block.of(
        pa.table(
            {
                "vec_id": range(300),
                "vector": points.tolist(),
                "distances": distances.tolist(),
            }
        )
    )
    for row in range(20):
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(points @ points[row])
            if vec_id != row
        )[:5]
        ids, scores, _ = block.search(row, points[row], block.table[:, row], 5)
        assert list(zip(-scores, ids)) == expected


def test_pivot_bounds_prune_most_rows_of_clustered_data(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 32))[np.arange(4000) % 40] + rng.normal(
        0, 0.05, (4000, 32)
    )
    vectors_df = materialize(
        quantize(create_embeddings_df(spark, enumerate(points.tolist())))
    )
    block = Block.of(build_pivot_index(vectors_df, choose_pivots(vectors_df)).toArrow())
    scored_counts = [
        block.search(block.ids[row], block.vectors[row], block.table[:, row], 5)[2]
        for row in range(50)
    ]
    assert np.mean(scored_counts) < 4000 / 5


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (INVALID_EMBEDDINGS, []),
        ([(0, [1.0]), (1, [-0.5])], [(0, 1, 1, -256 * 128)]),
    ],
)
def test_returns_available_neighbours_when_fewer_than_k(spark, rows, expected):
    assert_rows_equal(
        search_embeddings(create_embeddings_df(spark, rows), F.col("vec_id") % 50 == 0),
        expected,
    )


def test_query_matches_reference_sql(spark, sample_archive):
    assert_matches_sql(
        queries.exact_top_k(spark, sample_archive),
        sample_archive,
        sql.BEST_INNER_PRODUCTS,
    )
