"""Test the Jaccard join and connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.memory import measure_peak_memory
from tests.support import assert_matches_sql, assert_rows_equal
from tillhouse.llm import queries, sql
from tillhouse.llm.arrays import to_binary_array, from_binary_array
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard_join import JaccardJoin, OrderedSet
from tillhouse.llm.shingle_sets import (
    _compute_log_doc_frequencies,
    _build_block_shingle_sets,
)
from tillhouse.session import create_small_df


def make_near_duplicates() -> list[tuple]:
    """Generate clusters of incrementally edited texts, so that many pairs are close to the similarity threshold."""
    rng, texts = random.Random(5), []
    for cluster_id in range(12):
        members = [generate_text(cluster_id, rng.choice([30, 60, 120])).split()]
        for i in range(14):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = [
                f"new{cluster_id}x{i}"
            ] * rng.randrange(2)
            members.append(words)
        texts += map(" ".join, members)
    numbered_words = [f"w{i}" for i in range(14)]
    threshold_boundary_texts = [
        " ".join(numbered_words[:length]) for length in (14, 12, 10)
    ]
    unique_suffix_texts = [f"{generate_text(50, 18)} only{i} mine{i}" for i in range(3)]
    texts += threshold_boundary_texts + unique_suffix_texts
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts))


ROWS = make_edge_case_rows() + make_near_duplicates()


@pytest.fixture(scope="module")
def join(spark) -> JaccardJoin:
    return JaccardJoin(create_documents_df(spark, ROWS))


def build_shingle_sets(rows: list[tuple]) -> dict[int, set]:
    sorted_rows = sorted(rows, key=lambda row: row[1] or "")
    words_by_id = {
        doc_id: split_words(text) for doc_id, text in sorted_rows if doc_id is not None
    }
    return {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
        for doc_id, words in words_by_id.items()
    }


def find_similar_pairs(sets: dict[int, set]) -> dict[tuple, float]:
    pairs = (
        (low, high, len(sets[low] & sets[high]))
        for low, high in combinations(sorted(sets), 2)
    )
    pair_sizes = (
        (low, high, overlap, len(sets[low]) + len(sets[high]) - overlap)
        for low, high, overlap in pairs
    )
    return {
        (low, high): overlap / union
        for low, high, overlap, union in pair_sizes
        if overlap and 100 * overlap >= 80 * union
    }


def find_components_brute_force(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[low] != component_ids[high] for low, high in edges):
        for low, high in edges:
            component_ids[low] = component_ids[high] = min(
                component_ids[low], component_ids[high]
            )
    return component_ids


def test_groups_match_brute_force_connected_components(join):
    sets = build_shingle_sets(ROWS)
    component_ids = find_components_brute_force(sets, find_similar_pairs(sets))
    assert_rows_equal(
        join.groups(),
        [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets],
    )
    deduped_df = join.representatives()
    assert deduped_df.dtypes == join.docs.dtypes
    assert_rows_equal(deduped_df.select("doc_id"), zip(set(component_ids.values())))


def test_pairs_and_members_cover_all_similar_pairs(join):
    members = sorted(join.members().collect())
    class_similarities = {
        (low, high): similarity for low, high, similarity in join.pairs().collect()
    }
    expected = find_similar_pairs(build_shingle_sets(ROWS))
    actual = set()
    for left, right in combinations(members, 2):
        class_pair = tuple(sorted([left.class_id, right.class_id]))
        if class_pair in class_similarities or (
            left.class_id == right.class_id and left.class_is_linked
        ):
            actual.add((left.doc_id, right.doc_id))
    assert actual == set(expected) and 0.8 in class_similarities.values()
    assert class_similarities.items() <= expected.items()


def test_extra_prefix_orderings_prune_most_false_positives_without_false_negatives():
    rng, pass_counts = np.random.default_rng(1), {}
    for num_shared in (20, 90):
        samples = (
            rng.integers(0, 2**63, 200 - num_shared, np.uint64) for _ in range(200)
        )
        pairs = (
            (OrderedSet(100, hashes[:100], 3), OrderedSet(100, hashes[-100:], 3))
            for hashes in samples
        )
        pass_counts[num_shared] = sum(
            left.prefixes_meet(right, overlap=90 if num_shared == 90 else 97)
            for left, right in pairs
        )
    assert pass_counts[90] == 200 and pass_counts[20] < 100


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = []
    comparison_counts = []
    original_verify = JaccardJoin._verify
    for doc_id in range(600):
        words = generate_text(7, 300).split()
        for pos in rng.sample(range(300), 2):
            words[pos] = f"own{doc_id}"
        rows.append((doc_id, " ".join(words)))

    def count_and_verify(self, pairs):
        comparison_counts.append(pairs.select("one.id", "other.id").distinct().count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    assert_rows_equal(
        JaccardJoin(create_documents_df(spark, rows))
        .groups()
        .groupBy("component_id")
        .count(),
        [(0, 600)],
    )
    assert sum(comparison_counts) < 10 * 600


def test_empty_input_has_no_groups(spark):
    assert JaccardJoin(create_documents_df(spark, [])).groups().isEmpty()


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(60), 60)
    edges = [tuple(sorted(pair)) for pair in zip(path, path[1:])] + [
        (leaf, 999) for leaf in range(100, 400)
    ]
    expected = find_components_brute_force(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, "low bigint, high bigint")),
        expected.items(),
    )


def test_query_matches_reference_sql(spark, sample_archive):
    assert_matches_sql(
        queries.jaccard_join(spark, sample_archive),
        sample_archive,
        sql.SHINGLE_COMPONENTS,
    )


def test_shard_counts_shingles_exactly_within_memory_budget():
    rng = np.random.default_rng(6)
    keys = rng.choice(rng.integers(0, 2**32, 4_000_000, np.uint32), 1_200_000)
    counts = rng.choice(np.array([1, 1, 2, 255], np.uint8), len(keys))
    offsets = np.arange(0, len(keys) + 1, 3000)
    blobs = {
        "keys": to_binary_array(keys, offsets),
        "copies": to_binary_array(counts, offsets),
    }
    requests = pa.table({"sender": range(400), "shard": [0] * 400, **blobs})
    assert measure_peak_memory(
        lambda: _compute_log_doc_frequencies(requests)
    ) < 20 * len(keys)

    inverse = np.unique(keys, return_inverse=True)[1]
    log_doc_freqs, response_offsets = from_binary_array(
        _compute_log_doc_frequencies(requests)["commonness"], np.uint8
    )
    assert np.array_equal(
        log_doc_freqs, np.ceil(2 * np.log2(np.bincount(inverse, counts)))[inverse]
    )
    assert np.array_equal(response_offsets, offsets)


def test_large_block_shingle_sets_match_per_document_sets():
    texts = [generate_text(seed, 2000) for seed in range(80)] + [
        text for _, text in make_edge_case_rows()
    ]
    block = pa.table({"doc_id": range(len(texts)), "text": texts})
    ids, shingles, offsets = _build_block_shingle_sets(block, 5)
    assert ids.tolist() == list(range(len(texts)))
    for i, shingle_set in enumerate(np.split(shingles, offsets[1:-1])):
        assert np.array_equal(
            shingle_set, _build_block_shingle_sets(block.slice(i, 1), 5)[1]
        )
