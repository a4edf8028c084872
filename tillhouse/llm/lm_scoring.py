"""Language model scoring of texts against a corpus, using a context-mixing model and a unigram baseline."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    find_run_offsets,
    from_binary_array,
    mix64,
    offsets_to_segment_ids,
    compress_array,
    compress_batch,
    sum_segments,
    decompress_array,
    decompress_batch,
)
from tillhouse.llm.context_mixing import (
    COUNT_BATCH_SIZE,
    LONG_CONTEXT_ORDERS,
    HuffmanCode,
    ContextCounts,
    Mixer,
    ContextLogOdds,
    ContextPredictors,
    ContextWindows,
)
from tillhouse.llm.frames import ROW_KEY, row_key_columns, settle, small_arrow_batches
from tillhouse.llm.tasks import (
    split_batches,
    map_chunks,
    apply_text_udf,
    ship_library,
    sum_partition_vectors,
    sanitize_utf8_text,
)
from tillhouse.llm.words import WordSpans
from tillhouse.scratch import scratch_scope

BROADCAST_WORDS = 1_000_000
BROADCAST_CONTEXTS = 4_000_000
BROADCAST_BITS = 4_000_000

_TUNING_CHARACTERS = 2000
_PENDING_WINDOWS = 2_000_000
_WINDOWS_AT_ONCE = _VALUES_PER_BATCH = 200_000
_BITS_PER_ROW = 8192
# Bytes of text per training shard. Scoring splits chunks twice this size by whether a text needs rare contexts.
_GROUP_BYTES = 2 << 20
_GROUPS_PER_TASK = 8
_CONTEXTS_PER_SHARD = 1_000_000
_PRIME = 1_000_000_007

# Distinct values in ascending order, and the count of each.
_ValueCounts = tuple[np.ndarray, np.ndarray]


class CorpusModel(NamedTuple):
    """A `mixer` holding the log-odds of frequent contexts, and a `rare` table (`key`, `log_odds`) of any others."""

    mixer: Mixer
    rare: DataFrame | None


def train_mixer(train_df: DataFrame) -> CorpusModel:
    """Fit the Huffman code, context counts and initial weights on the full `text` of every row in `train_df`.

    Each context is counted separately, regardless of cardinality. Up to `BROADCAST_CONTEXTS` of the most frequent
    are held in memory, and the rest stay in a DataFrame. With no training text, predictions rely only on what the
    model learns from the document being scored.
    """
    ship_library(train_df.sparkSession.sparkContext)
    texts = train_df.select(sanitize_utf8_text())
    zeros = F.col("zeros")
    ones = F.col("ones")
    with small_arrow_batches(train_df.sparkSession):
        pair_counts = _count_byte_pairs(texts)
        predictors = ContextPredictors(HuffmanCode(pair_counts))
        cases_df = settle(
            _count_cases(
                texts,
                predictors.code,
                shards=1 + int(pair_counts.sum()) // _GROUP_BYTES,
            )
        )
        short_df, long_df = _count_contexts(cases_df, predictors)
        mixer = _fit_mixer(cases_df, short_df, predictors)
        counts_df = short_df.union(long_df)
        frequent_windows = _find_frequent_windows(cases_df, predictors.code)

    log_odds_df = counts_df.select(
        "key",
        predictors.log_odds(zeros, ones),
        F.floor(F.log2(zeros + ones)).alias("magnitude"),
    )
    num_contexts, rare_df = 0, None
    for magnitude, count in sorted(
        log_odds_df.groupBy("magnitude").count().collect(), reverse=True
    ):
        if (num_contexts := num_contexts + count) > BROADCAST_CONTEXTS:
            rare_df = log_odds_df.where(F.col("magnitude") <= magnitude).drop(
                "magnitude"
            )
            log_odds_df = log_odds_df.where(F.col("magnitude") > magnitude)
            break
    mixer.hold(
        ContextLogOdds.of(log_odds_df.drop("magnitude").toArrow()), frequent_windows
    )
    return CorpusModel(mixer, rare_df)


def score_texts(
    docs: DataFrame, is_training: Column, model: CorpusModel | None = None
) -> DataFrame:
    """Score each row of `docs` with models trained on the rows that satisfy `is_training`.

    `score` is the mixer's log10 probability of the ASCII-lowercased text, and `bits_per_byte` is the corresponding
    cross-entropy, counting end-of-text as one byte. `base_score` is the log10 probability of the text's `n_tokens`
    tokens (its words plus an end token) under a unigram model with add-one smoothing, trained on `train_tokens`
    tokens. `n_known` is the number of the text's tokens that occur in training.

    Null text is treated as empty. Rows where `is_training` is null are `held_out`. Duplicate rows each count in
    training and are each scored. Words are compared by 64-bit hash.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce(~is_training, F.lit(True)).alias("held_out")
    )
    model = model or train_mixer(docs.where("NOT held_out"))
    with small_arrow_batches(docs.sparkSession):
        unigram_scores_df = _compute_unigram_scores(docs)
        mixer_scores_df = settle(_compute_mixer_scores(docs, model))
    return mixer_scores_df.join(unigram_scores_df, ROW_KEY).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-math.log10(2) * F.col("bits")).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )


def _count_byte_pairs(texts: DataFrame) -> np.ndarray:
    """Count the occurrences of each pair of consecutive bytes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        histograms = (
            np.bincount(ContextWindows.pairs(windows.values), minlength=1 << 16)
            for windows in _windows(batches)
        )
        return sum(histograms, np.zeros(1 << 16))

    return sum_partition_vectors(texts, count_partition)


def _count_cases(texts: DataFrame, code: HuffmanCode, shards: int) -> DataFrame:
    """Return one row per shard with its distinct training cases (`values`) and counts (`copies`), sharded by suffix."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(
                split_into_shards,
                _merge_counts_in_chunks(map(count_window_cases, _windows(batches))),
            )
        )

    def count_window_cases(windows: ContextWindows) -> _ValueCounts:
        cases = windows.cases(code)
        cases.sort()
        run_offsets = find_run_offsets(cases)
        return cases[run_offsets[:-1]], np.diff(run_offsets)

    def split_into_shards(value_counts: _ValueCounts) -> Iterator[pa.RecordBatch]:
        cases, counts = value_counts
        shard_ids = np.empty(len(cases), np.min_scalar_type(shards))
        for batch_slice in _batches(len(cases)):
            shard_ids[batch_slice] = (
                mix64(
                    ContextWindows.endings(ContextWindows.in_cases(cases[batch_slice]))
                )
                % shards
            )
        order = np.argsort(shard_ids, kind="stable")
        for indices in (order[batch_slice] for batch_slice in _batches(len(cases))):
            yield _group_by_shard(
                shard_ids[indices], values=cases[indices], copies=counts[indices]
            )

    def merge_shard(
        _: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            batch_counts = (
                from_binary_array(batch["values"], np.uint64)[0],
                from_binary_array(batch["copies"], np.int64)[0],
            )
            merged = [_merge_counts([*merged, batch_counts])]
        yield from (
            _serialize_counts(value_counts, len(value_counts[0]))
            for value_counts in merged
        )

    partial_counts_df = texts.mapInArrow(
        count_partition, "shard bigint, values binary, copies binary"
    )
    partial_counts_df = partial_counts_df.repartition(
        _get_num_tasks(texts, shards), "shard"
    )
    return partial_counts_df.groupBy("shard").applyInArrow(
        merge_shard, "values binary, copies binary"
    )


def _count_contexts(
    cases_df: DataFrame, predictors: ContextPredictors
) -> tuple[DataFrame, DataFrame]:
    """Return `key`, `zeros` and `ones` for short and for long contexts. A long context never spans shards."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cases, counts in _deserialize_counts(batches):
            yield from predictors.count(ContextWindows.in_cases(cases), counts)

    counts_df = settle(
        cases_df.mapInArrow(count_partition, "key bigint, zeros bigint, ones bigint")
    )
    is_long = predictors.is_long(F.col("key"))
    short_df = (
        counts_df.where(~is_long)
        .groupBy("key")
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    )
    return settle(short_df), counts_df.where(is_long)


def _fit_mixer(
    cases_df: DataFrame, short_df: DataFrame, predictors: ContextPredictors
) -> Mixer:
    """Return a mixer with no log-odds loaded and initial weights fitted on every bit of all training cases.

    Short contexts are safe to broadcast: their cardinality is bounded by the three-byte sequences UTF-8 allows.
    """
    spark = cases_df.sparkSession
    short_df = spark.sparkContext.broadcast(
        ContextCounts.of(short_df.toArrow().sort_by("key"))
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cases, counts in _deserialize_counts(batches):
            long_counts = ContextCounts.of(
                pa.Table.from_batches(
                    predictors.count(
                        ContextWindows.in_cases(cases), counts, LONG_CONTEXT_ORDERS
                    )
                )
            )
            for batch_slice in (
                slice(start, start + _WINDOWS_AT_ONCE)
                for start in range(0, len(cases), _WINDOWS_AT_ONCE)
            ):
                features, offsets = predictors.training_evidence(
                    cases[batch_slice], short_df.value, long_counts
                )
                yield _serialize_counts(
                    _merge_counts(
                        [(features, np.repeat(counts[batch_slice], np.diff(offsets)))]
                    ),
                    _BITS_PER_ROW,
                )

    mixer = Mixer(
        predictors, ContextLogOdds(np.zeros(0, np.int64), np.zeros(0, np.int8))
    )
    with scratch_scope(spark):
        features_df = settle(cases_df.mapInArrow(extract_features, cases_df.schema))
        mixer.fit(
            lambda current_model: sum_partition_vectors(
                features_df,
                lambda batches: current_model.slopes(_deserialize_counts(batches)),
            )
        )
    short_df.destroy()
    return mixer


def _find_frequent_windows(cases_df: DataFrame, code: HuffmanCode) -> np.ndarray:
    """Return the top windows, most frequent first, up to a total code length of `BROADCAST_BITS`."""

    def iter_magnitudes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for cases, counts in _deserialize_counts(batches):
            windows, window_counts = _merge_counts(
                [(ContextWindows.in_cases(cases), counts)]
            )
            yield windows, np.log2(window_counts).astype(np.int8)

    def sum_bits_by_magnitude(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        histograms = (
            np.bincount(magnitudes, code.lengths[ContextWindows.pairs(windows)], 64)
            for windows, magnitudes in iter_magnitudes(batches)
        )
        return sum(histograms, np.zeros(64))

    min_magnitude = np.count_nonzero(
        np.cumsum(sum_partition_vectors(cases_df, sum_bits_by_magnitude)[::-1])
        > BROADCAST_BITS
    )

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, magnitudes in iter_magnitudes(batches):
            yield pa.record_batch(
                {"window": windows.view(np.int64), "magnitude": magnitudes}
            ).filter(magnitudes >= min_magnitude)

    frequent_windows = cases_df.mapInArrow(
        filter_frequent, "window bigint, magnitude tinyint"
    ).toArrow()
    return (
        frequent_windows.sort_by([("magnitude", "descending")])["window"]
        .to_numpy()
        .view(np.uint64)
    )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[ContextWindows]:
    return (
        windows
        for chunk in split_batches(batches)
        for windows in ContextWindows.of(chunk["text"], COUNT_BATCH_SIZE)
    )


def _merge_counts(partial_counts: list[_ValueCounts]) -> _ValueCounts:
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(values, kind="stable")
    run_starts = find_run_offsets(values[order])[:-1]
    return values[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _merge_counts_in_chunks(
    partial_counts: Iterable[_ValueCounts],
) -> Iterator[_ValueCounts]:
    """Merge consecutive partial counts, flushing whenever the result exceeds `_PENDING_WINDOWS` values.

    Each input is merged into the running total, since sorting both together would take several times their memory.
    """
    values = counts = None
    for batch_values, batch_counts in partial_counts:
        if values is None or not len(values):
            values, counts = batch_values, batch_counts.copy()
        else:
            positions = np.searchsorted(values, batch_values)
            is_known = values.take(positions, mode="clip") == batch_values
            known_indices = np.flatnonzero(is_known)
            new_indices = np.flatnonzero(~is_known)
            counts[positions[known_indices]] += batch_counts[known_indices]
            values = np.insert(
                values, positions[new_indices], batch_values[new_indices]
            )
            counts = np.insert(
                counts, positions[new_indices], batch_counts[new_indices], axis=0
            )
        if len(values) > _PENDING_WINDOWS:
            yield values, counts
            values = counts = None
    if values is not None:
        yield values, counts


def _batches(values: int) -> Iterator[slice]:
    return (
        slice(start, start + _VALUES_PER_BATCH)
        for start in range(0, values, _VALUES_PER_BATCH)
    )


def _serialize_counts(
    value_counts: _ValueCounts, values_per_row: int
) -> pa.RecordBatch:
    offsets = np.append(
        np.arange(0, len(value_counts[0]), values_per_row), len(value_counts[0])
    )
    return pa.record_batch(
        [to_binary_array(column, offsets) for column in value_counts],
        ["values", "copies"],
    )


def _deserialize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[_ValueCounts]:
    """Yield the values and counts of each row written by `_serialize_counts`."""
    for batch in batches:
        for values, counts in zip(batch["values"], batch["copies"]):
            yield np.frombuffer(values.as_py(), np.uint64), np.frombuffer(
                counts.as_py(), np.int64
            )


def _group_by_shard(shard: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per `shard`, with its values from each column packed into a binary blob."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(shard[order])
    blobs = {
        name: to_binary_array(column[order], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"shard": shard[order[offsets[:-1]]].astype(np.int64), **blobs}
    )


def _get_num_tasks(rows: DataFrame, num_groups: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_groups // _GROUPS_PER_TASK,
    )


def _compute_mixer_scores(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each row's `doc_id`, `held_out`, `ROW_KEY`, `bytes` and encoding cost in `bits`.

    Texts are scored map-side unless they need contexts missing from the broadcast. Those are compressed in groups
    of adjacent rows and shuffled to join with the missing log-odds. The result is the same as with a full broadcast.
    """
    broadcast_mixer = docs.sparkSession.sparkContext.broadcast(model.mixer)
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    output_columns = [
        "doc_id",
        "held_out",
        *row_key_columns(),
        num_bytes.alias("bytes"),
    ]
    if model.rare is None:
        bits = apply_text_udf(
            docs, lambda texts: pa.array(broadcast_mixer.value.bits(texts)), "double"
        )
        return docs.select(*output_columns, bits.alias("bits"))

    def score_batch(
        texts: pa.RecordBatch, *rare_log_odds: ContextLogOdds
    ) -> pa.RecordBatch:
        return texts.drop_columns("text").append_column(
            "bits", pa.array(broadcast_mixer.value.bits(texts["text"], *rare_log_odds))
        )

    def score_or_defer(chunk: pa.RecordBatch) -> pa.RecordBatch:
        missing_keys, needs_lookup = broadcast_mixer.value.lacking(chunk["text"])
        scored = score_batch(chunk.filter(~needs_lookup)).to_struct_array()
        deferred = {
            "waits": [bool(needs_lookup.any())],
            "texts": [compress_batch(chunk.filter(needs_lookup))],
            "keys": [compress_array(missing_keys)],
        }
        return pa.record_batch(
            {
                "done": to_list_array(scored, lengths_to_offsets([len(scored)])),
                **deferred,
            }
        )

    input_df = docs.select(*output_columns, sanitize_utf8_text())
    output_schema = (
        input_df.drop("text").withColumn("bits", F.lit(0.0)).schema.toNullable()
    )
    group_schema = f"done array<{output_schema.simpleString()}>, waits boolean, texts binary, keys binary"
    groups_df = map_chunks(input_df, score_or_defer, group_schema, 2 * _GROUP_BYTES)
    groups_df = settle(groups_df.withColumn("group", F.monotonically_increasing_id()))
    deferred_scores_df = _apply_with_rare_odds(
        groups_df.where("waits").select("group", "texts", "keys"),
        model.rare,
        score_batch,
        output_schema,
    )
    return groups_df.select(F.inline("done")).union(deferred_scores_df)


def _apply_with_rare_odds(
    groups_df: DataFrame,
    rare: DataFrame,
    func: Callable[[pa.RecordBatch, ContextLogOdds], pa.RecordBatch],
    output_schema: StructType,
) -> DataFrame:
    """Apply `func` to each `group`'s `texts` and the log-odds of its `keys`, fetched with one request row per shard."""
    num_tasks = _get_num_tasks(groups_df, groups_df.count())
    num_shards = max(num_tasks, rare.count() // _CONTEXTS_PER_SHARD)

    def get_shard_ids(keys: Column | np.ndarray) -> Column | np.ndarray:
        return keys % _PRIME % num_shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (group for batch in batches for group in batch.to_pylist()):
            keys = decompress_array(group["keys"], np.int64)
            requests = _group_by_shard(get_shard_ids(keys), keys=keys)
            yield requests.append_column(
                "asker", pa.repeat(group["group"], len(requests))
            )

    def look_up_log_odds(requests: pa.Table, rare_contexts: pa.Table) -> pa.Table:
        keys, offsets = from_binary_array(requests["keys"], np.int64)
        return requests.drop_columns("keys").append_column(
            "log_odds",
            to_binary_array(ContextLogOdds.of(rare_contexts).take(keys), offsets),
        )

    def apply_to_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        keys = decompress_array(group["keys"][0].as_py(), np.int64)
        request_order = np.argsort(get_shard_ids(keys), kind="stable")
        log_odds = np.empty(len(keys), np.int8)
        log_odds[request_order] = from_binary_array(
            responses.sort_by("shard")["log_odds"], np.int8
        )[0]
        return pa.table(
            func(
                decompress_batch(group["texts"][0].as_py()),
                ContextLogOdds(keys, log_odds),
            )
        )

    requests = groups_df.select("group", "keys").mapInArrow(
        build_requests, "shard bigint, keys binary, asker bigint"
    )
    cogroup_inputs = requests, rare.withColumn("shard", get_shard_ids(F.col("key")))
    requests, rare_contexts = (
        df.repartition(num_shards, "shard").groupBy("shard") for df in cogroup_inputs
    )
    responses = requests.cogroup(rare_contexts).applyInArrow(
        look_up_log_odds, "shard bigint, asker bigint, log_odds binary"
    )
    responses = responses.repartition(num_tasks, "asker").groupBy("asker")
    return (
        groups_df.repartition(num_tasks, "group")
        .groupBy("group")
        .cogroup(responses)
        .applyInArrow(apply_to_group, output_schema)
    )


def _compute_unigram_scores(docs: DataFrame) -> DataFrame:
    """Return unigram scores, one row per `ROW_KEY`. Up to `BROADCAST_WORDS` frequent words are looked up map-side.

    Only the remaining words are joined with their counts, and none is frequent enough to skew the join.
    """
    counts_df = settle(_count_words(docs))
    magnitude_stats = counts_df.groupBy(F.floor(F.log2("uses")).alias("magnitude"))
    magnitude_stats = magnitude_stats.agg(
        F.count("*"), F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).collect()
    num_end_tokens = docs.where("NOT held_out").count()
    train_tokens = num_end_tokens
    vocab_size = min(num_end_tokens, 1)
    cumulative_words = 0
    min_count = math.inf
    for magnitude, num_words, num_tokens, num_known in sorted(
        magnitude_stats, reverse=True
    ):
        train_tokens = train_tokens + num_tokens
        vocab_size = vocab_size + num_known
        cumulative_words = cumulative_words + num_words
        min_count = 2**magnitude if cumulative_words <= BROADCAST_WORDS else min_count

    # A token's log-probability is `unseen_log_prob` plus the `gain` from its training count.
    unseen_log_prob = -math.log10(train_tokens + vocab_size + 1)
    gains_df = counts_df.withColumn("gain", F.log10(F.col("trained") + 1))
    frequent_words = (
        gains_df.where(F.col("uses") >= min_count).select("word", "gain").toArrow()
    )
    frequent_words = pd.Index(frequent_words["word"].to_numpy()), np.append(
        frequent_words["gain"].to_numpy(), 0
    )
    frequent_words = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        (hashes, offsets), (index, known_gains) = (
            _hash_words(texts),
            frequent_words.value,
        )
        positions = index.get_indexer(hashes)
        gain = known_gains[positions]
        rare_words = to_list_array(
            hashes[positions < 0], lengths_to_offsets(positions < 0)[offsets]
        )
        score = np.bincount(
            offsets_to_segment_ids(offsets), gain + unseen_log_prob, len(texts)
        ) + (math.log10(num_end_tokens + 1) + unseen_log_prob)
        return to_struct_array(
            words=np.diff(offsets),
            known=sum_segments(gain > 0, offsets),
            score=score,
            rare=rare_words,
        )

    lookup_result = apply_text_udf(
        docs,
        score_frequent_words,
        "struct<words: bigint, known: bigint, score: double, rare: array<bigint>>",
    )
    lookup_result = settle(
        docs.select(*row_key_columns(), lookup_result.alias("found")).select(
            *ROW_KEY, "found.*"
        )
    )
    rare_df = lookup_result.select(*ROW_KEY, F.explode("rare").alias("word")).join(
        gains_df.where("gain > 0"), "word"
    )
    partial_scores_df = lookup_result.selectExpr(
        *ROW_KEY, "1 AS copies", "words", "known", "score"
    )
    partial_scores_df = partial_scores_df.union(
        rare_df.selectExpr(*ROW_KEY, "0", "0", "1", "gain")
    )
    return partial_scores_df.groupBy(*ROW_KEY).agg(
        F.expr("sum(words) div sum(copies) + 1").alias("n_tokens"),
        (F.expr("sum(known) div sum(copies)") + min(num_end_tokens, 1)).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        F.expr("sum(score) / sum(copies)").alias("base_score"),
    )


def _count_words(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each `word` in all texts (`uses`) and in the training texts (`trained`)."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_ValueCounts]:
        for chunk in split_batches(batches):
            for held_out in (False, True):
                texts = chunk["text"].filter(pc.equal(chunk["held_out"], held_out))
                words, counts = np.unique(_hash_words(texts)[0], return_counts=True)
                yield words, np.column_stack([counts, counts * (not held_out)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(to_record_batches, _merge_counts_in_chunks(count_chunks(batches)))
        )

    def to_record_batches(value_counts: _ValueCounts) -> Iterator[pa.RecordBatch]:
        words, counts = value_counts
        for batch_slice in _batches(len(words)):
            yield pa.record_batch(
                [words[batch_slice], *counts[batch_slice].T],
                ["word", "uses", "trained"],
            )

    ship_library(docs.sparkSession.sparkContext)
    counts_df = docs.select(sanitize_utf8_text(), "held_out").mapInArrow(
        count_partition, "word bigint, uses bigint, trained bigint"
    )
    return counts_df.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans.split(pc.ascii_lower(texts))
    return words.hashes().view(np.int64), words.bounds
