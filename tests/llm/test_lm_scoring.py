"""Test the context mixer as a probability model, and unigram scores against Python and SQL references."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.memory import measure_peak_memory
from tests.support import assert_matches_sql, assert_rows_equal
from tillhouse.llm import context_mixing, lm_scoring, queries, sql
from tillhouse.llm.arrays import HashIndex, unique_with_inverse
from tillhouse.llm.context_mixing import ContextWindows
from tillhouse.llm.lm_scoring import score_texts, train_mixer

TRAINING_TEXTS = [generate_text(seed, 200) for seed in range(150)]


@pytest.fixture(scope="module")
def mixer(spark):
    return train_mixer(create_documents_df(spark, enumerate(TRAINING_TEXTS))).mixer


@pytest.mark.parametrize(
    "start", ["", "kal", generate_text(500, 60), "abcdefg abcdefg abcde"]
)
def test_next_byte_probabilities_sum_to_one(mixer, monkeypatch, start):
    (windows,) = ContextWindows.of(pa.array([start]))
    prefix = windows.values[:-1]
    context = int(windows.values[-1]) % 2**40
    continuations = np.concatenate(
        [np.append(prefix, np.uint64(byte << 40 | context)) for byte in range(256)]
        + [prefix]
    )
    offsets = np.unique(
        [*range(0, len(continuations), len(windows.values)), len(continuations)]
    )
    monkeypatch.setattr(
        ContextWindows,
        "of",
        lambda _: [ContextWindows(continuations, offsets, np.arange(len(offsets) - 1))],
    )
    *continuation_bits, prefix_bits = mixer.bits(pa.nulls(257))
    assert sum(
        2 ** (prefix_bits - bits) for bits in continuation_bits
    ) == pytest.approx(1, abs=1e-3)


def test_sharded_counts_match_single_pass_without_context_collisions(mixer):
    code, counts = mixer.predictors.code, Counter()
    for text in TRAINING_TEXTS:
        data = 5 * context_mixing.START + text.encode() + context_mixing.END
        for pos in range(5, len(data)):
            pair = data[pos] << 8 | data[pos - 1]
            for bit_index in range(
                code.starts[pair], code.starts[pair] + code.lengths[pair]
            ):
                for order in context_mixing.CONTEXT_ORDERS:
                    key = (
                        order << 48
                        | int.from_bytes(data[pos - order : pos], "little") << 8
                        | int(code.nodes[bit_index])
                    )
                    counts[key, int(code.bits[bit_index])] += 1
    keys = sorted({key for key, _ in counts})
    quantized_log_odds = [
        round(14 * math.log((counts[key, 1] + 0.4) / (counts[key, 0] + 0.4)))
        for key in keys
    ]
    assert mixer.odds.keys.tolist() == keys and np.array_equal(
        mixer.odds.log_odds, np.clip(quantized_log_odds, -127, 127)
    )


def test_counts_are_independent_of_batch_size(spark, mixer, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_PENDING_WINDOWS", 100)
    monkeypatch.setattr(lm_scoring, "_WINDOWS_AT_ONCE", 100)
    assert np.array_equal(
        train_mixer(create_documents_df(spark, enumerate(TRAINING_TEXTS))).mixer.odds,
        mixer.odds,
    )


def test_huffman_code_is_built_from_full_text_of_all_documents(spark):
    texts = [*TRAINING_TEXTS, generate_text(700, 1000) + " 7" * 20_000]
    pair_counts = np.zeros(1 << 16)
    for text in texts:
        data = np.frombuffer(
            context_mixing.START + text.encode() + context_mixing.END, np.uint8
        ).astype(int)
        np.add.at(pair_counts, data[1:] << 8 | data[:-1], 1)
    code = train_mixer(
        create_documents_df(spark, enumerate(texts))
    ).mixer.predictors.code
    assert np.array_equal(code.lengths, context_mixing.HuffmanCode(pair_counts).lengths)


def test_initial_parameters_are_independent_of_ids_and_sharding(
    spark, mixer, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_GROUP_BYTES", 20_000)
    retrained_mixer = train_mixer(
        create_documents_df(spark, enumerate(TRAINING_TEXTS, 5000))
    ).mixer
    assert retrained_mixer.weights == pytest.approx(mixer.weights, abs=1e-6)
    assert retrained_mixer.corrections == pytest.approx(mixer.corrections, abs=1e-5)
    assert np.array_equal(retrained_mixer.odds, mixer.odds)


def test_initial_parameters_match_per_bit_reference_fit(mixer):
    predictors, (windows,) = mixer.predictors, ContextWindows.of(
        pa.array(TRAINING_TEXTS)
    )
    counts = pa.Table.from_batches(
        predictors.count(*np.unique(windows.values, return_counts=True))
    )
    counts = context_mixing.ContextCounts.of(counts)
    packed_features, _ = predictors.training_evidence(
        np.sort(windows.cases(predictors.code)), counts, counts
    )
    reference_mixer = context_mixing.Mixer(predictors, mixer.odds)
    held_out_texts = pa.array([generate_text(seed, 20) for seed in range(800, 900)])
    untrained_bits = reference_mixer.bits(held_out_texts).sum()
    reference_mixer.fit(
        lambda current_mixer: current_mixer.slopes(
            [(np.sort(packed_features), np.ones(len(packed_features)))]
        )
    )
    assert reference_mixer.weights == pytest.approx(mixer.weights, abs=1e-6)
    assert reference_mixer.corrections == pytest.approx(mixer.corrections, abs=1e-5)
    assert mixer.bits(held_out_texts).sum() < 0.994 * untrained_bits


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_unique_with_inverse_matches_numpy(size):
    values = np.random.default_rng(2).integers(0, 20_000, size, np.uint64) ** 4
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )


@pytest.mark.parametrize("size", [0, 1, 3, 4000])
def test_hash_index_finds_only_indexed_values(size):
    values = np.random.default_rng(4).permutation(np.arange(8000, dtype=np.uint64)) ** 4
    assert HashIndex(values[:size]).find(values).tolist() == [
        *range(size),
        *[-1] * (len(values) - size),
    ]


@pytest.mark.parametrize("pending", [10, 300, 10_000])
def test_partial_aggregation_preserves_counts(monkeypatch, pending):
    monkeypatch.setattr(lm_scoring, "_PENDING_WINDOWS", pending)
    values = np.random.default_rng(5).integers(0, 1000, (23, 100), np.uint64)
    chunks = list(
        lm_scoring._merge_counts_in_chunks(
            np.unique(batch, return_counts=True) for batch in values
        )
    )
    assert all(len(set(keys)) == len(keys) < 2 * pending + 100 for keys, _ in chunks)
    assert np.array_equal(
        np.sort(np.concatenate([np.repeat(*chunk) for chunk in chunks])),
        np.sort(values, axis=None),
    )


def test_frequent_windows_skip_log_odds_lookup(mixer, monkeypatch):
    lookup_sizes = []
    original_take = context_mixing.ContextLogOdds.take
    monkeypatch.setattr(
        context_mixing.ContextLogOdds,
        "take",
        lambda odds, keys: lookup_sizes.append(len(keys)) or original_take(odds, keys),
    )
    mixer.bits(pa.array(TRAINING_TEXTS))
    assert sum(lookup_sizes) == 0
    mixer.bits(pa.array([*TRAINING_TEXTS, "0123456789"]))
    assert 0 < sum(lookup_sizes) < 1000


@pytest.mark.parametrize("bits", [0, 30_000])
def test_scores_are_independent_of_window_cache_size(spark, monkeypatch, bits):
    monkeypatch.setattr(lm_scoring, "BROADCAST_BITS", bits)
    monkeypatch.setattr(lm_scoring, "_GROUP_BYTES", 20_000)
    mixer = train_mixer(create_documents_df(spark, enumerate(TRAINING_TEXTS))).mixer
    windows, counts = np.unique(
        next(ContextWindows.of(pa.array(TRAINING_TEXTS))).values, return_counts=True
    )
    is_cached = mixer.common.holds(windows)
    assert (
        bits / 4
        <= mixer.predictors.code.lengths[ContextWindows.pairs(windows[is_cached])].sum()
        <= bits
    )
    assert (counts[is_cached] > counts[~is_cached].max()).all()

    texts = pa.array(
        [
            *TRAINING_TEXTS[:5],
            generate_text(605, 20_000),
            *(text for _, text in make_edge_case_rows()),
        ]
    )
    partially_cached_bits = mixer.bits(texts)
    mixer.hold(mixer.odds, windows)
    assert np.array_equal(mixer.bits(texts), partially_cached_bits)


def test_unseen_contexts_have_zero_log_odds(mixer):
    (windows,) = ContextWindows.of(pa.array(["".join(map(str, range(20_000)))]))
    packed_features, _ = mixer.predictors.evidence(
        np.unique(windows.values[5:]), [mixer.odds]
    )
    assert (
        not packed_features.view(np.int8)
        .reshape(-1, 8)[:, : len(context_mixing.CONTEXT_ORDERS)]
        .any()
    )


@pytest.mark.parametrize("broadcast", [0, 500])
def test_scores_are_independent_of_context_broadcast_limit(
    spark, mixer, monkeypatch, broadcast
):
    monkeypatch.setattr(lm_scoring, "BROADCAST_CONTEXTS", broadcast)
    monkeypatch.setattr(lm_scoring, "_GROUP_BYTES", 20_000)
    model = train_mixer(create_documents_df(spark, enumerate(TRAINING_TEXTS)))
    assert (
        len(mixer.odds.keys) - model.rare.count()
        == len(model.mixer.odds.keys)
        <= broadcast
    )
    ids, texts = zip(*make_edge_case_rows())
    scored_df = score_texts(
        create_documents_df(spark, make_edge_case_rows()), F.lit(False), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "score"),
        zip(ids, (-math.log10(2) * mixer.bits(pa.array(texts))).tolist()),
    )


def test_only_texts_with_rare_contexts_are_deferred_for_lookup(spark, monkeypatch):
    texts = pa.array(TRAINING_TEXTS + TRAINING_TEXTS[::3])
    docs = create_documents_df(spark, enumerate(texts.to_pylist()))
    full_mixer = train_mixer(docs).mixer
    monkeypatch.setattr(lm_scoring, "BROADCAST_CONTEXTS", len(full_mixer.odds.keys) - 1)
    monkeypatch.setattr(lm_scoring, "_GROUP_BYTES", 2000)
    model = train_mixer(docs)
    missing_keys, is_deferred = model.mixer.lacking(texts)
    assert missing_keys.tolist() == sorted(row.key for row in model.rare.collect())
    assert np.flatnonzero(is_deferred).tolist() == [
        doc_id for doc_id in range(len(TRAINING_TEXTS)) if doc_id % 3
    ]
    scored_df = score_texts(docs, F.lit(False), model)
    assert_rows_equal(
        scored_df.select("doc_id", "score"),
        enumerate((-math.log10(2) * full_mixer.bits(texts)).tolist()),
    )


def test_scoring_random_text_stays_within_memory_budget(mixer):
    # Synthetic text of random letters, so almost every window is unique.
    noise = (
        np.random.default_rng(3)
        .integers(ord("a"), ord("z") + 1, 500_000, np.uint8)
        .tobytes()
        .decode()
    )
    tracemalloc.start()
    try:
        mixer.bits(pa.array([noise]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 300 * len(noise)


def test_scoring_memory_grows_slowly_with_batch_size(mixer):
    small_batch = pa.array(TRAINING_TEXTS * 5)
    large_batch = pa.array(TRAINING_TEXTS * 20)
    memory_growth = measure_peak_memory(
        lambda: mixer.bits(large_batch)
    ) - measure_peak_memory(lambda: mixer.bits(small_batch))
    assert memory_growth < 10 * (large_batch.nbytes - small_batch.nbytes)


def test_partial_aggregation_peak_memory_is_under_twice_output_size():
    partial_counts = [
        (np.arange(start, 1_600_000, 16, np.uint64), np.ones(100_000, np.int64))
        for start in range(16)
    ]
    chunks = []
    peak = measure_peak_memory(
        lambda: chunks.extend(lm_scoring._merge_counts_in_chunks(partial_counts))
    )
    ((values, counts),) = chunks
    assert np.array_equal(values, np.arange(1_600_000)) and (counts == 1).all()
    assert peak < 2 * (values.nbytes + counts.nbytes)


def test_scores_are_independent_of_count_batching(spark, monkeypatch):
    docs = create_documents_df(spark, enumerate(TRAINING_TEXTS))
    is_training = F.col("doc_id") % 3 != 2
    monkeypatch.setattr(lm_scoring, "_GROUP_BYTES", 20_000)
    expected = score_texts(docs, is_training).collect()
    monkeypatch.setattr(
        lm_scoring,
        "_batches",
        lambda num_values: (
            slice(start, start + 99) for start in range(0, num_values, 99)
        ),
    )
    assert_rows_equal(score_texts(docs, is_training), expected)


def test_unseen_prose_and_repeated_noise_compress_better_than_random_noise(mixer):
    noise = "".join(np.random.default_rng(1).choice(list("bcfghjwxyz0123456789"), 400))
    texts = [generate_text(600, 200), noise, noise * 10]
    prose_bpb, noise_bpb, repeated_noise_bpb = mixer.bits(pa.array(texts)) / list(
        map(len, texts)
    )
    assert prose_bpb < 2.2 and noise_bpb > 4.3 and repeated_noise_bpb < noise_bpb / 3


def test_online_adaptation_improves_compression(mixer, monkeypatch):
    out_of_domain_texts = pa.array([generate_text(601, 500)[::-1]])
    adaptive_bits = mixer.bits(out_of_domain_texts)
    for rate_name in ("_MIXER_RATE", "_MAP_RATE"):
        monkeypatch.setattr(context_mixing, rate_name, 0)
    assert adaptive_bits < 0.9 * mixer.bits(out_of_domain_texts)


def test_batched_scores_match_individual_scores_across_text_lengths(mixer):
    texts = [
        generate_text(602, 30),
        "",
        generate_text(603, 5000),
        generate_text(604, 1000) * 300,
    ]
    batched_bits = mixer.bits(pa.array(texts))
    assert batched_bits == pytest.approx(
        [mixer.bits(pa.array([text]))[0] for text in texts], rel=1e-6
    )


@pytest.mark.parametrize(
    ("rows", "is_training"),
    [
        (make_edge_case_rows(), "doc_id % 3 != 2"),
        (make_edge_case_rows()[:9], "false"),
        ([], "true"),
    ],
)
def test_unigram_scores_match_reference_including_non_broadcast_words(
    spark, monkeypatch, rows, is_training
):
    monkeypatch.setattr(lm_scoring, "BROADCAST_WORDS", 20)
    in_training_set = {
        doc_id: is_training != "false" and doc_id is not None and doc_id % 3 != 2
        for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if in_training_set[doc_id]
        for token in [*split_words(text), None]
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                not in_training_set[doc_id],
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                float(unigram_score),
            )
        )
    scored_df = score_texts(create_documents_df(spark, rows), F.expr(is_training))
    assert_rows_equal(
        scored_df.filter("score < 0 AND bits_per_byte < 25").drop(
            "score", "bits_per_byte"
        ),
        expected,
    )


def test_query_matches_reference_sql_and_compresses_held_out_documents(
    spark, sample_archive
):
    scored_df = queries.lm_scoring(spark, sample_archive)
    assert_matches_sql(
        scored_df.drop("score", "bits_per_byte"), sample_archive, sql.UNIGRAM_SCORES
    )
    assert scored_df.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 2.8
