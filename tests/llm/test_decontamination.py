"""Finding benchmark items in documents. The items are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, assert_dataframes_equal
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    BenchmarkIndex,
    LeakDetectionConfig,
    decontaminate,
    find_leaks,
)
from tillhouse.llm.simhash import MAX_WEIGHT, HammingIndex, compute_window_fingerprints
from tillhouse.session import create_small_df

BENCHMARK_ITEMS = {
    item_id: generate_text(1000 + item_id, length)
    for item_id, length in enumerate([5, 14, 33, *range(70, 110, 2), 400])
}
EDGE_CASE_ITEMS = [
    (90, None),
    (91, ""),
    (92, "one two"),
    (None, generate_text(5, 20)),
    (1, BENCHMARK_ITEMS[1]),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_df(
        spark,
        [*BENCHMARK_ITEMS.items(), *EDGE_CASE_ITEMS],
        "item_id bigint, text string",
    )


def embed_in_document(passage: str) -> str:
    return f"{generate_text(1, 40)} {passage} {generate_text(2, 40)}"


def replace_words(item: str, *positions: int) -> str:
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(item.split())
    )


def find_leak_brute_force(text: str, item_id: int) -> list[tuple]:
    """Check every span of `text` and return the best match for `BENCHMARK_ITEMS[item_id]`, if any."""

    def build_shingles(content: str) -> list[tuple]:
        words = content.replace(".", "").split()
        return list(zip(*(words[offset:] for offset in range(5))))

    def compute_weight(shingle: tuple) -> int:
        return sum(
            min(
                math.ceil(
                    math.log2((len(BENCHMARK_ITEMS) + 1) / max(doc_freqs[word], 1))
                ),
                MAX_WEIGHT,
            )
            for word in shingle
        )

    doc_freqs = Counter(
        word
        for item in BENCHMARK_ITEMS.values()
        for word in set(item.replace(".", "").split())
    )
    item_shingles = set(build_shingles(BENCHMARK_ITEMS[item_id]))
    doc_shingles = build_shingles(text)
    leaks = []
    weights = list(map(compute_weight, doc_shingles))
    item_weight = sum(map(compute_weight, item_shingles))
    for start in range(len(doc_shingles)):
        seen, intersection, union = set(), 0, item_weight
        for end in range(start, len(doc_shingles)):
            if doc_shingles[end] not in seen:
                seen.add(doc_shingles[end])
                intersection += weights[end] * (doc_shingles[end] in item_shingles)
                union += weights[end] * (doc_shingles[end] not in item_shingles)
            if intersection / union >= 0.8:
                leaks.append((item_id, start, end - start + 5, intersection / union))
    return sorted(leaks, key=lambda leak: -leak[-1])[:1]


def assert_matches_brute_force(variants: list[tuple[int, str]]) -> None:
    index = BenchmarkIndex(
        pa.table(
            {"item_id": list(BENCHMARK_ITEMS), "text": list(BENCHMARK_ITEMS.values())}
        ),
        LeakDetectionConfig(),
    )
    actual = index.leaks(pa.array([text for _, text in variants])).to_pylist()
    expected = [find_leak_brute_force(text, item_id) for item_id, text in variants]
    assert any(expected) and not all(expected)
    assert [[tuple(leak.values()) for leak in leaks] for leaks in actual] == expected


@pytest.mark.parametrize("size", [1, 13, 5000])
def test_sliding_fingerprints_match_per_window_simhash(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, 12_000, np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, 12_000)
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    _, fingerprints = compute_window_fingerprints(hashes, weights, [3, size])
    for start in [*range(0, 12_000 - size, 97), 12_000 - size]:
        assert (
            fingerprints[start]
            == np.packbits(votes[start : start + size].sum(axis=0) > 0).view(np.uint64)[
                0
            ]
        )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 100, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(14), replace=False))
        for _ in range(3000)
    ]
    probes = fingerprints[rng.integers(100, size=3000)] ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(probes), expected)


def test_detects_verbatim_and_lightly_edited_items_but_not_heavy_edits(
    spark, benchmark
):
    long_item_ids = [item_id for item_id in BENCHMARK_ITEMS if item_id > 2]
    rows = [
        (item_id, embed_in_document(item.upper().replace(" ", ", ")))
        for item_id, item in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (100 + item_id, embed_in_document(replace_words(BENCHMARK_ITEMS[item_id], 30)))
        for item_id in long_item_ids
    ]
    rows += [
        (
            200 + item_id,
            embed_in_document(
                replace_words(BENCHMARK_ITEMS[item_id], *range(0, 400, 12))
            ),
        )
        for item_id in long_item_ids
    ]
    rows += [
        (300, f"{BENCHMARK_ITEMS[2]}\n{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[2]}"),
        (301, BENCHMARK_ITEMS[1]),
    ]
    leaks = dict(
        find_leaks(create_documents_df(spark, rows), benchmark)
        .select("doc_id", "leaks")
        .collect()
    )

    assert all(
        leaks[item_id] == [(item_id, 40, len(item.split()), 1.0)]
        for item_id, item in BENCHMARK_ITEMS.items()
    )
    assert all(
        0.8 <= leaks[100 + item_id][0].similarity < 1 and not leaks[200 + item_id]
        for item_id in long_item_ids
    )
    assert (leaks[300], leaks[301]) == (
        [(0, 33, 5, 1.0), (2, 0, 33, 1.0)],
        [(1, 0, 14, 1.0)],
    )


@pytest.mark.parametrize(
    "inserted", [["other"], generate_text(7, 6).split(), generate_text(8, 12).split()]
)
def test_items_with_inserted_words_are_verified_over_full_span(inserted):
    variants = []
    for item_id, item in BENCHMARK_ITEMS.items():
        words = item.split()
        for pos in (len(words) // 4, len(words) // 2):
            variant = " ".join([*words[:pos], *inserted, *words[pos:]])
            variants += [(item_id, variant), (item_id, embed_in_document(variant))]
    assert_matches_brute_force(variants)


def test_detects_truncated_and_edited_items_regardless_of_hamming_distance():
    variants = []
    for item_id, item in BENCHMARK_ITEMS.items():
        words = item.split()
        for num_words in (len(words) * percent // 100 for percent in (80, 83, 85, 90)):
            for variant in (
                " ".join(words[:num_words]),
                " ".join(words[-num_words:]),
                replace_words(item, num_words // 2, num_words),
            ):
                variants += [(item_id, variant), (item_id, embed_in_document(variant))]
    assert_matches_brute_force(variants)


def test_splitting_benchmark_across_broadcasts_preserves_results(spark, benchmark):
    docs = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (50, embed_in_document(BENCHMARK_ITEMS[2] + " " + BENCHMARK_ITEMS[3])),
            (51, generate_text(5, 20)),
        ],
    )
    assert_dataframes_equal(
        find_leaks(docs, benchmark, LeakDetectionConfig(slice_bytes=6000)),
        find_leaks(docs, benchmark),
    )
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_inputs_have_no_leaks(spark, benchmark):
    assert find_leaks(create_documents_df(spark, []), benchmark).isEmpty()
    assert_rows_equal(
        find_leaks(create_documents_df(spark, [(1, None)]), benchmark),
        [(1, False, 0, [])],
    )
    assert_rows_equal(
        find_leaks(
            create_documents_df(spark, [(1, BENCHMARK_ITEMS[1])]), benchmark.limit(0)
        ),
        [(1, False, 0, [])],
    )


def test_query_flags_contaminated_documents(spark, sample_archive):
    items = [
        row.text.split()
        for row in queries.read_table(spark, sample_archive, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_archive, "documents").collect()
    contaminated_ids = [
        row.doc_id
        for row in docs
        if any(" ".join(item) in " ".join(row.text.split()) for item in items)
    ]
    assert contaminated_ids
    flagged_df = queries.benchmark_decontamination(spark, sample_archive).filter(
        "contaminated"
    )
    assert_rows_equal(flagged_df.select("doc_id"), zip(contaminated_ids))
