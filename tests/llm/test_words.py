"""Tests for the batched word helpers, compared with plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import compress_array, decompress_array
from tillhouse.llm.words import WordCache, WordSpans, iter_chunk_slices, shingle_hashes

TEXTS = st.lists(st.none() | st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_and_shingle_hashes_match_iff_values_match(texts):
    expected = [(text or "").encode().split() for text in texts]
    words = WordSpans.split(pa.array(["skipped", *texts], pa.string())[1:])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == sum(expected, [])

    shingles = [
        tuple(tokens[start : start + 3])
        for tokens in expected
        if tokens
        for start in range(max(len(tokens) - 2, 1))
    ]
    hashed_shingles, _ = shingle_hashes(words.hashes(), words.bounds, 3)
    for values, hashes in [
        (sum(expected, []), words.hashes()),
        (shingles, hashed_shingles),
    ]:
        assert (
            len(set(zip(values, hashes.tolist(), strict=True)))
            == len(set(values))
            == len(set(hashes.tolist()))
        )


def test_chunks_cover_all_rows_and_exceed_target_size_by_at_most_one_text():
    texts = pa.array([None, "x" * 5000, *["y" * 100] * 50, ""])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in iter_chunk_slices(texts, 1000)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 1000 for chunk in chunks)


def test_full_cache_recomputes_uncached_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), capacity=1
    )
    assert cache([b"a", b"bb"]) == cache([b"a", b"bb"]) == [1, 2]
    assert cache_misses == [b"a", b"bb", b"bb"]


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_array_compression_round_trips(numbers):
    assert (
        decompress_array(compress_array(np.array(numbers, np.int64)), np.int64).tolist()
        == numbers
    )
