"""Spark training and scoring for an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The model stores one additive weight per n-gram: the log ratio of its probability to the backoff estimate, plus
its own backoff weight as a context. A text's log-probability is the sum of the weights of all its n-grams, so
scoring reduces to joining the text's n-grams with the model.

Tokens are case-sensitive runs of alphanumeric characters or of ASCII punctuation. Each n-gram is bit-packed into
an integer, with its last token in the low bits.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    compress_array,
    concat_ranges,
    sum_segments,
    decompress_array,
)
from tillhouse.llm.frames import (
    ROW_KEY,
    row_key_columns,
    salted_join,
    settle,
    estimate_corpus_bytes,
)
from tillhouse.llm.tasks import map_chunks
from tillhouse.llm.words import WHITESPACE, WordSpans

BEGIN, END, UNKNOWN = 1, 2, 3
# Weights are stored as integer multiples of this unit, so sums do not depend on aggregation order.
LOG_PROB_UNIT = 1e-7

_TOKEN_CLASSES = bytes(
    0 if byte in WHITESPACE else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Size in bits (a prime) of the Bloom filter that drops most n-grams missing from the model before the shard lookup.
_FILTER_BITS = 16_776_689
_SHARD_GRAMS, _LEAST_SHARDS = 500_000, 7
# Minimum bytes of text served by each model replica, in total and per n-gram in the model.
_LANE_BYTES, _LANE_BYTES_PER_GRAM = 128 << 20, 64
_MAX_LOOP_PERIOD = 4
_PARTIAL_SUM_COLUMNS = (*ROW_KEY, "copies", "n_tokens", "n_looping", "weight")


@dataclass(frozen=True)
class Vocabulary:
    """Token hashes in descending frequency order. Out-of-vocabulary tokens map to `UNKNOWN`."""

    hashes: pd.Index
    order: int

    @property
    def size(self) -> int:
        """Number of tokens the model can predict: the known tokens plus `END` and `UNKNOWN`."""
        return len(self.hashes) + 2

    @property
    def bits(self) -> int:
        return min(16, 63 // self.order)

    def mask(self, num_tokens: int) -> int:
        """Return the bitmask that selects the last `num_tokens` tokens of an n-gram."""
        return (1 << self.bits * num_tokens) - 1

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each text's last `BEGIN`, at each token and at `END`, with per-text offsets."""
        words = WordSpans.runs(texts, _TOKEN_CLASSES)
        lengths = np.diff(words.bounds)
        padded_offsets = lengths_to_offsets(lengths + self.order + 1)
        token_ids = np.full(padded_offsets[-1], BEGIN)
        vocab_indices = self.hashes.get_indexer(words.hashes().view(np.int64))
        token_ids[concat_ranges(padded_offsets[:-1] + self.order, lengths)] = (
            vocab_indices + UNKNOWN + 1
        )
        token_ids[padded_offsets[1:] - 1] = END
        grams = token_ids.copy()
        for lag in range(1, self.order):
            grams[lag:] |= token_ids[:-lag] << self.bits * lag
        return grams[
            concat_ranges(padded_offsets[:-1] + self.order - 1, lengths + 2)
        ], lengths_to_offsets(lengths + 2)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. The materialized `weights` table maps `gram` to `weight`; gram 0 applies to every token.

    The probability of `UNKNOWN` is split evenly among the `unknown_types` out-of-vocabulary tokens seen in training.
    """

    vocabulary: Vocabulary
    weights: DataFrame
    unknown_types: int


def train_kneser_ney(training_docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on the `text` column of `training_docs`. An empty corpus yields a uniform distribution.

    The vocabulary holds the most frequent tokens that occur at least twice, capped by the bits available per token.
    This bounds the number of continuations per context, so no group is too large for a single task.
    """
    if not 2 <= order <= 5:
        raise UsageError("the order must be from 2 to 5")
    training_docs = training_docs.select("text")

    def count_chunk_tokens(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return _count_ngrams(
            WordSpans.runs(chunk["text"], _TOKEN_CLASSES).hashes().view(np.int64)
        )

    token_counts = settle(
        _sum_ngram_counts(
            map_chunks(training_docs, count_chunk_tokens, "gram bigint, count bigint")
        )
    )
    max_vocab_size = Vocabulary(pd.Index([]), order).mask(1) - UNKNOWN
    vocab_hashes = (
        token_counts.where("count > 1")
        .orderBy(F.desc("count"), "gram")
        .limit(max_vocab_size)
        .toArrow()["gram"]
        .to_numpy()
    )
    vocabulary = Vocabulary(pd.Index(vocab_hashes), order)

    def count_chunk_ngrams(chunk: pa.RecordBatch) -> pa.RecordBatch:
        grams, offsets = vocabulary.grams(chunk["text"])
        return _count_ngrams(np.delete(grams, offsets[:-1]))

    # Lower-order n-grams use continuation counts (distinct preceding tokens) instead of occurrence counts.
    counts = [
        _sum_ngram_counts(
            map_chunks(training_docs, count_chunk_ngrams, "gram bigint, count bigint")
        ).withColumn("n", F.lit(order))
    ]
    counts[0] = settle(counts[0])
    for n in range(order - 1, 0, -1):
        counts.append(
            counts[-1]
            .groupBy(_ngram_suffix(vocabulary, n).alias("gram"))
            .count()
            .withColumn("n", F.lit(n))
        )
    weights = _estimate_weights(
        settle(reduce(DataFrame.union, counts[1:])).union(counts[0]), vocabulary
    )
    return KneserNeyModel(
        vocabulary, settle(weights), max(token_counts.count() - len(vocab_hashes), 1)
    )


def discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Return the discounts for counts of 1, 2 and 3+, given the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def compute_log_probabilities(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return `n_tokens` (including `END`) and the text's `log10_probability` for each `ROW_KEY` in `docs`.

    `n_looping` counts the tokens whose n-gram repeats one of the previous four.

    Unigrams are looked up map-side. Higher-order n-grams are compressed per chunk of texts and shuffled to a shard
    keyed on their last two tokens. The corpus is partitioned into lanes, each with a replica of every shard, so
    even a hot n-gram that dominates every text cannot overload a task.
    """
    vocabulary = model.vocabulary
    higher_order_grams = model.weights.where(F.col("gram") > vocabulary.mask(1))
    num_grams = higher_order_grams.count()
    # Use an odd shard count so the shard ID depends on both tokens.
    num_shards = max(num_grams // _SHARD_GRAMS, _LEAST_SHARDS) | 1
    num_lanes = 1 + estimate_corpus_bytes(docs) // max(
        _LANE_BYTES, num_grams * _LANE_BYTES_PER_GRAM
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _BroadcastModel(model, higher_order_grams)
    )

    def build_requests(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return broadcast_model.value.requests(
            chunk, num_shards, lane=TaskContext.get().partitionId() % num_lanes
        )

    def compress_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("gram")
        grams = compress_array(np.diff(shard["gram"].to_numpy(), prepend=0))
        weights = compress_array(shard["weight"].to_numpy())
        return pa.table(
            {"shard": shard["shard"][:1], "grams": [grams], "weights": [weights]}
        )

    masks = [vocabulary.mask(n) for n in range(2, vocabulary.order + 1)]
    texts = docs.select("text", *row_key_columns())
    requests = map_chunks(
        texts,
        build_requests,
        "shard bigint, lane bigint, sums binary, grams binary, owners binary",
    )
    shard_replicas = (
        higher_order_grams.withColumn(
            "shard", _ngram_suffix(vocabulary, 2) % num_shards
        )
        .groupBy("shard")
        .applyInArrow(compress_shard, "shard bigint, grams binary, weights binary")
        .withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_lanes - 1)))
        )
    )
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        shard_replicas.groupBy("shard", "lane")
    )
    partial_sums = cogrouped.applyInArrow(
        lambda shard_requests, shard: _add_ngram_weights(shard_requests, shard, masks),
        " bigint, ".join(_PARTIAL_SUM_COLUMNS) + " bigint",
    )
    return partial_sums.groupBy(*ROW_KEY).agg(
        F.expr("sum(n_tokens) div sum(copies)").alias("n_tokens"),
        F.expr("sum(n_looping) div sum(copies)").alias("n_looping"),
        (F.expr("sum(weight) div sum(copies)") * LOG_PROB_UNIT).alias(
            "log10_probability"
        ),
    )


class _BroadcastModel:
    """Bounded-size model data broadcast to every task: unigram weights and a Bloom filter of higher-order n-grams."""

    def __init__(self, model: KneserNeyModel, higher_order_grams: DataFrame):
        self.vocabulary = model.vocabulary
        unigrams = model.weights.where(
            F.col("gram") <= self.vocabulary.mask(1)
        ).toArrow()
        self.singles = np.zeros(self.vocabulary.mask(1) + 1, np.int64)
        self.singles[unigrams["gram"].to_numpy()] = unigrams["weight"].to_numpy()
        self.singles[END:] += self.singles[0] - round(
            math.log10(self.vocabulary.size) / LOG_PROB_UNIT
        )
        self.singles[UNKNOWN] -= round(math.log10(model.unknown_types) / LOG_PROB_UNIT)

        bit_indices = higher_order_grams.select(
            (F.col("gram") % _FILTER_BITS).cast("int").alias("bit")
        )
        masks = (
            bit_indices.groupBy(F.expr("bit div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
            .toArrow()
        )
        self.filter = np.zeros(_FILTER_BITS // 64 + 1, np.int64)
        self.filter[masks[0].to_numpy()] = masks[1].to_numpy()

    def requests(self, chunk: pa.RecordBatch, shards: int, lane: int) -> pa.RecordBatch:
        """Build one lookup request per shard. The request for shard 0 also carries the map-side partial sums."""
        grams, offsets = self.vocabulary.grams(chunk["text"])
        keys = [chunk[name].to_numpy() for name in ROW_KEY]
        unigram_sums = sum_segments(
            self.singles[grams & self.vocabulary.mask(1)], offsets
        )
        text_ids = offsets_to_segment_ids(offsets).astype(np.uint32)
        is_repeat = np.zeros(len(grams), bool)
        for lag in range(1, _MAX_LOOP_PERIOD + 1):
            is_repeat[lag:] |= (grams[lag:] == grams[:-lag]) & (
                text_ids[lag:] == text_ids[:-lag]
            )
        partial_sums = np.concatenate(
            [
                np.ones_like(unigram_sums),
                np.diff(offsets) - 1,
                sum_segments(is_repeat, offsets),
                unigram_sums,
            ]
        )
        sums_payload = compress_array(np.concatenate([*keys, partial_sums]))
        zeros_payload = compress_array(
            np.concatenate([*keys, np.zeros_like(partial_sums)])
        )

        longest_suffixes = np.zeros_like(grams)
        positions = np.arange(len(grams))
        for n in range(2, self.vocabulary.order + 1):
            suffixes = grams[positions] & self.vocabulary.mask(n)
            bit_indices = suffixes % _FILTER_BITS
            filter_hits = np.flatnonzero(
                self.filter[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            positions = positions[filter_hits]
            longest_suffixes[positions] = suffixes[filter_hits]
        positions = np.flatnonzero(longest_suffixes)
        positions = positions[np.argsort(longest_suffixes[positions])]
        shard_ids = (
            (longest_suffixes[positions] & self.vocabulary.mask(2)) % shards
        ).astype(np.min_scalar_type(shards))
        positions_by_shard = np.split(
            positions[np.argsort(shard_ids, kind="stable")],
            np.cumsum(np.bincount(shard_ids, minlength=shards))[:-1],
        )
        return pa.record_batch(
            {
                "shard": np.arange(shards),
                "lane": np.full(shards, lane),
                "sums": [sums_payload] + [zeros_payload] * (shards - 1),
                "grams": [
                    compress_array(np.diff(longest_suffixes[indices], prepend=0))
                    for indices in positions_by_shard
                ],
                "owners": [
                    compress_array(text_ids[indices]) for indices in positions_by_shard
                ],
            }
        )


def _add_ngram_weights(
    requests: pa.Table, shard: pa.Table, masks: list[int]
) -> pa.Table:
    """Look up the requested n-grams and their suffixes, and add the weights to each text's partial sums."""
    shard_rows = shard.to_pylist()
    gram_index = pd.Index(
        (
            np.cumsum(decompress_array(shard_rows[0]["grams"], np.int64))
            if shard_rows
            else []
        ),
        np.int64,
    )
    # Missing n-grams get index -1, which selects the zero weight appended here.
    weights = np.append(
        decompress_array(shard_rows[0]["weights"], np.int64) if shard_rows else 0, 0
    )
    results = [np.zeros((len(_PARTIAL_SUM_COLUMNS), 0), np.int64)]
    for partial_sums, grams, text_ids in zip(
        requests["sums"], requests["grams"], requests["owners"]
    ):
        results.append(
            decompress_array(partial_sums.as_py(), np.int64).reshape(
                len(_PARTIAL_SUM_COLUMNS), -1
            )
        )
        deltas = decompress_array(grams.as_py(), np.int64)
        grams = np.cumsum(deltas[deltas > 0])
        lower_masks = [0, *masks]
        gram_weights = sum(
            weights[gram_index.get_indexer(grams & mask)] * (grams > lower_mask)
            for lower_mask, mask in zip(lower_masks, masks)
        )
        np.add.at(
            results[-1][-1],
            decompress_array(text_ids.as_py(), np.uint32),
            gram_weights[np.cumsum(deltas > 0) - 1],
        )
    return pa.table(list(np.hstack(results)), names=_PARTIAL_SUM_COLUMNS)


def _estimate_weights(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Estimate the `weight` of each `gram`. Contexts are pre-aggregated map-side, and hot ones are salted to join."""
    counts_of_counts = {
        (n, count): num_grams
        for n, count, num_grams in counts.where("count <= 4")
        .groupBy("n", "count")
        .count()
        .collect()
    }
    orders = range(1, vocabulary.order + 1)
    discount_table = [
        discount
        for n in orders
        for discount in discounts(
            [counts_of_counts.get((n, count), 0) for count in (1, 2, 3, 4)]
        )
    ]
    discount = F.element_at(
        F.lit(discount_table),
        (3 * (F.col("n") - 1) + F.least("count", F.lit(3))).cast("int"),
    )

    # Token IDs are never 0, so packed contexts of different lengths cannot collide.
    counts = counts.withColumns(
        {"context": F.shiftright("gram", vocabulary.bits), "discount": discount}
    )
    agg_exprs = (
        "count(*) AS continuations",
        "sum(count) AS total",
        "sum(discount) / sum(count) AS backoff",
    )
    contexts = settle(counts.groupBy("context").agg(*map(F.expr, agg_exprs)))
    discounted_probs = salted_join(
        counts, contexts, "context", count="continuations", spread_by="gram"
    )
    discounted_probs = settle(
        discounted_probs.selectExpr(
            "n", "gram", "(count - discount) / total AS own", "backoff"
        )
    )

    weight_terms = [contexts.selectExpr("context AS gram", "log10(backoff) AS weight")]
    lower_order_probs = None
    for n in orders:
        order_probs = discounted_probs.where(F.col("n") == n)
        if lower_order_probs is None:
            order_probs = order_probs.withColumn("lower", F.lit(1 / vocabulary.size))
        else:
            order_probs = order_probs.withColumn(
                "suffix", _ngram_suffix(vocabulary, n - 1)
            ).join(lower_order_probs, "suffix")
        order_probs = order_probs.selectExpr(
            "gram", "own", "backoff * lower AS inherited"
        )
        if n < vocabulary.order:
            lower_order_probs = settle(
                order_probs.selectExpr("gram AS suffix", "own + inherited AS lower")
            )
        weight_terms.append(
            order_probs.selectExpr("gram", "log10(1 + own / inherited) AS weight")
        )
    weight = F.round(F.sum("weight") / LOG_PROB_UNIT).cast("bigint")
    return (
        reduce(DataFrame.union, weight_terms)
        .groupBy("gram")
        .agg(weight.alias("weight"))
    )


def _ngram_suffix(vocabulary: Vocabulary, num_tokens: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit(vocabulary.mask(num_tokens)).cast("bigint"))


def _count_ngrams(grams: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(grams, return_counts=True)), names=["gram", "count"]
    )


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(F.sum("count").alias("count"))
