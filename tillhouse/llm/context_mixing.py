"""Bit-level text prediction with online logistic mixing (Mahoney, 2005), vectorized across texts.

Each byte is Huffman-encoded in about three bits, using a codebook selected by the previous byte. For each bit:

1. Each predictor looks up the bit's log-odds, keyed by the previous 1 to 5 bytes and the current code prefix.
   A match model also predicts the byte that followed the same five bytes earlier in the same text.
2. A gate selects a weight set based on the context, and the mixer computes the weighted sum of the log-odds.
3. An adaptive map corrects that sum based on its magnitude.
4. The bit's log loss is accumulated, and its gradient updates the selected weights and map entry.

Updates are applied every `STRIDE` bits (about three words), so each stride is a single matrix product. Texts
are split into lanes of a few thousand bytes, each initialized with the trained weights. As a result, no prediction
depends on a later bit or on another text, and one long text is scored as fast as many short ones.

The features of a byte's bits are fully determined by its *case*: its context window and the number of bits the
match model predicts correctly. Training therefore needs only the distinct cases of a corpus and their counts.
For scoring, features are precomputed for the most frequent windows and computed on demand for the rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    unique_with_inverse,
    find_run_offsets,
    concat_ranges,
)
from tillhouse.llm.words import iter_chunk_slices, sliding_uint64_view, to_padded_bytes

CONTEXT_ORDERS = range(1, 6)
# Contexts of these orders share a three-byte suffix (`ContextWindows.endings`) with the windows they occur in.
LONG_CONTEXT_ORDERS = CONTEXT_ORDERS[2:]
STRIDE = 64
# In bytes. Counting and listing contexts use less memory than scoring, and larger batches deduplicate better.
COUNT_BATCH_SIZE = 3 << 20
# Neither byte occurs in UTF-8.
START, END = b"\xfe", b"\xff"

_CONTEXT_BYTES = CONTEXT_ORDERS[-1]
_CONTEXT_BITS = 8 * _CONTEXT_BYTES
# Each bit's features are packed into an int64: one byte per order, then the bias, match prediction and gate.
_BIAS, _MATCH, _GATE, _FIELDS = 5, 6, 7, 8
_CODES, _LONGEST_CODE, _LEAD_BITS = 64, 24, 5
# Log-odds are quantized to one byte with this step size.
_STEP = 1 / 14
_MAX_CONFIDENCE = 42
_PRIOR_COUNT = 0.4
_GATES, _MAP_SIZE = 8, 16
_MIXER_RATE, _MAP_RATE = 0.003, 0.005
# Strength of the L2 regularization towards the untrained parameters, so a small corpus changes them only slightly.
_PRIOR_PRECISION = 10
_LONGEST_MOVE, _MOST_PASSES = 0.5, 20
# Convergence tolerance: fitting stops once a pass improves the loss by at most this many nats per bit.
_MIN_GAIN = 1e-4
_LANE_STRIDES = 256
# Number of lanes processed together, chosen so that their arrays fit in the CPU cache.
_LANES_PER_BATCH = 128
# A lookup uses ten times the memory of the packed features it returns, so cases are looked up in batches.
_CASES_PER_BATCH = 1 << 15
# The packed features and gather indices for this many cases fit in the CPU cache.
_CASES_PER_CACHE_BLOCK = 1 << 12
# Texts are split into chunks of this many bytes to bound memory use. Contexts reset at each chunk boundary.
_PIECE_BYTES = 1 << 20
# Scoring uses forty times the memory of its input text, so batches are limited to about this many bytes.
_SCORE_BATCH_SIZE = 700 << 10

# Packed match model features by number of matching bits remaining, in descending order. The prediction is correct
# while matching bits remain, wrong at the first mismatch, and absent afterwards.
_LEADS = np.arange((1 << _LEAD_BITS) - 2, -_LONGEST_CODE - 1, -1)
_MATCH_PREDICTIONS = (
    np.select([_LEADS > 0, _LEADS == 0], [_MAX_CONFIDENCE, 256 - _MAX_CONFIDENCE])
    << 8 * _MATCH
    | (_LEADS >= 0) << 8 * _GATE
)


class HuffmanCode:
    """Huffman codebooks for all 256 bytes: one per frequent previous byte, plus a fallback for all others.

    `counts` and the arrays `lengths`, `starts` and `aligned` are indexed by `ContextWindows.pairs`. Each bit is
    predicted at a tree *node*, which identifies the code prefix before that bit.
    """

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(256, 256)
        marginal_probs = counts.sum(axis=1) / max(counts.sum(), 1)
        frequent_bytes = np.argsort(-counts.sum(axis=0), kind="stable")[: _CODES - 1]
        distributions = [
            marginal_probs,
            *(
                counts[:, byte] / (counts[:, byte].sum() + 1) + marginal_probs / 32
                for byte in frequent_bytes
            ),
        ]
        # The probability floor keeps codes within `_LONGEST_CODE` bits, even for unseen bytes.
        codebooks = [_build_huffman_code(probs + 2**-14) for probs in distributions]
        codes = [code for codebook in codebooks for code in codebook]
        nodes = []
        for codebook in codebooks:
            prefixes = [code[:depth] for code in codebook for depth in range(len(code))]
            node_ids = {
                prefix: node
                for node, prefix in enumerate(
                    sorted(set(prefixes), key=lambda x: (len(x), x))
                )
            }
            nodes += map(node_ids.get, prefixes)
        self.nodes = np.array(nodes, np.uint8)
        self.bits = np.frombuffer("".join(codes).encode(), np.int8) & 1

        codebook_ids = np.zeros(256, np.int64)
        codebook_ids[frequent_bytes] = range(1, _CODES)
        pair_to_code = (np.arange(256)[:, None] + 256 * codebook_ids).ravel()
        lengths = np.array([len(code) for code in codes], np.int8)
        self.lengths = lengths[pair_to_code]
        self.starts = lengths_to_offsets(lengths)[pair_to_code]
        self.aligned = np.array(
            [int(code.ljust(_LONGEST_CODE, "0"), 2) for code in codes], np.int32
        )[pair_to_code]


class ContextWindows(NamedTuple):
    """A batch of text chunks: each byte packed above its five-byte context, chunk offsets, and each chunk's text index."""

    values: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, batch_bytes: int = _SCORE_BATCH_SIZE
    ) -> Iterator[ContextWindows]:
        """Yield batches of about `batch_bytes`, after ASCII-lowercasing each text and appending `END`."""
        terminated = [
            text + END
            for text in pc.ascii_lower(texts.fill_null(""))
            .cast(pa.binary())
            .to_pylist()
        ]
        splits = [
            (text_idx, offset)
            for text_idx, text in enumerate(terminated)
            for offset in range(0, len(text), _PIECE_BYTES)
        ]
        chunks = pa.array(
            [
                terminated[text_idx][offset : offset + _PIECE_BYTES]
                for text_idx, offset in splits
            ],
            pa.binary(),
        )
        for rows in iter_chunk_slices(chunks, batch_bytes):
            data, offsets = to_padded_bytes(chunks[rows], before=START * _CONTEXT_BYTES)
            uint64_view = sliding_uint64_view(data)
            values = np.concatenate(
                [
                    uint64_view[start : end - _CONTEXT_BYTES]
                    for start, end in pairwise(offsets.tolist())
                ]
            )
            values &= (1 << _CONTEXT_BITS + 8) - 1
            yield cls(
                values,
                lengths_to_offsets(np.diff(offsets) - _CONTEXT_BYTES),
                np.array([text_idx for text_idx, _ in splits[rows]]),
            )

    @staticmethod
    def pairs(values: np.ndarray) -> np.ndarray:
        """Return each window's byte pair, with the current byte high and the previous byte low."""
        return (values >> _CONTEXT_BITS - 8).view(np.int64)

    def cases(self, code: HuffmanCode) -> np.ndarray:
        """Pack each window into a case, with its matching bit count plus one in the low bits."""
        return np.concatenate(list(self.cases_in_parts(code)))

    def cases_in_parts(self, code: HuffmanCode) -> Iterator[np.ndarray]:
        """Yield the same values as `cases`, in order, in batches of bounded size."""
        for start, end in pairwise(
            find_run_offsets(self.bounds[:-1] // _CASES_PER_BATCH).tolist()
        ):
            offsets = self.bounds[start : end + 1]
            values = self.values[offsets[0] : offsets[-1]]
            match_lengths = _count_matching_bits(values, offsets - offsets[0], code)
            for batch in _make_batch_slices(len(values), 2 * _CASES_PER_BATCH):
                yield values[batch] << _LEAD_BITS | (match_lengths[batch] + 1).view(
                    np.uint8
                )

    @staticmethod
    def in_cases(cases: np.ndarray) -> np.ndarray:
        """Extract the window from each case."""
        return cases >> _LEAD_BITS

    @staticmethod
    def endings(values: np.ndarray) -> np.ndarray:
        """Return each window's context suffix: the three bytes before the current byte."""
        return (
            values & (1 << _CONTEXT_BITS) - 1
        ) >> _CONTEXT_BITS - 8 * LONG_CONTEXT_ORDERS[0]


class ContextLogOdds(NamedTuple):
    """Lookup table from sorted context `keys` to the `log_odds` that the next bit is 1."""

    keys: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> ContextLogOdds:
        """Build the table from `key` and `log_odds` columns. The rows need not be sorted."""
        keys = rows["key"].to_numpy()
        sort_idx = np.argsort(keys)
        return cls(keys[sort_idx], rows["log_odds"].to_numpy()[sort_idx])

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Look up the log-odds for each key, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int8)
        positions = np.searchsorted(self.keys, keys)
        return self.log_odds.take(positions, mode="clip") * (
            self.keys.take(positions, mode="clip") == keys
        )

    def lists(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that are present in the table."""
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys.take(np.searchsorted(self.keys, keys), mode="clip") == keys


class ContextCounts(NamedTuple):
    """Counts of the `zeros` and `ones` observed for each of the sorted context `keys`."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> ContextCounts:
        """Build the counts from `key`, `zeros` and `ones` columns. The rows must be sorted by key."""
        return cls(*(rows[name].to_numpy() for name in ("key", "zeros", "ones")))

    def odds_without(self, keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return leave-one-out `ContextPredictors.log_odds`, excluding each key's given bit. All keys must be present."""
        positions = np.searchsorted(self.keys, keys)
        odds = (self.ones[positions] - bits + _PRIOR_COUNT) / (
            self.zeros[positions] - (1 - bits) + _PRIOR_COUNT
        )
        return np.rint(np.log(odds) / _STEP).clip(-127, 127).astype(np.int8)


class ContextPredictors:
    """Builds, counts and looks up context keys. A key packs the order, context bytes and node, so keys never collide."""

    def __init__(self, code: HuffmanCode):
        self.code = code

    def count(
        self, windows: np.ndarray, copies: np.ndarray, orders: range = CONTEXT_ORDERS
    ) -> Iterator[pa.RecordBatch]:
        """Yield `zeros` and `ones` counts per `key`, in key order, for sorted windows weighted by `copies`."""
        for order in orders:
            run_offsets, lengths, bits, keys = self._spell(windows, order)
            sort_idx = np.argsort(keys)
            counts = np.repeat(np.add.reduceat(copies, run_offsets[:-1]), lengths)[
                sort_idx
            ]
            key_starts = find_run_offsets(keys[sort_idx])[:-1]
            ones = np.add.reduceat(counts * bits[sort_idx], key_starts)
            zeros = np.add.reduceat(counts, key_starts) - ones
            yield pa.record_batch(
                {"key": keys[sort_idx[key_starts]], "zeros": zeros, "ones": ones}
            )

    def lacks(
        self, windows: np.ndarray, frequent_contexts: ContextLogOdds
    ) -> np.ndarray:
        """Return a mask of the windows that have a key missing from `frequent_contexts`.

        A window's rarest key is that of its last bit in the longest context, so only that key needs checking.
        """
        pairs = ContextWindows.pairs(windows)
        last_nodes = self.code.nodes.take(
            self.code.starts.take(pairs) + self.code.lengths.take(pairs) - 1
        )
        return ~frequent_contexts.lists(
            _build_context_keys(windows.view(np.int64), CONTEXT_ORDERS[-1]) | last_nodes
        )

    def lacking(
        self, windows: np.ndarray, frequent_contexts: ContextLogOdds
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys missing from `frequent_contexts` and a mask of the windows that need them."""
        unique_windows, inverse = unique_with_inverse(windows)
        has_missing_keys = self.lacks(unique_windows, frequent_contexts)
        keys = _sorted_unique(
            np.concatenate(
                [
                    self._spell(unique_windows[has_missing_keys], order)[-1]
                    for order in CONTEXT_ORDERS
                ]
            )
        )
        return keys[~frequent_contexts.lists(keys)], has_missing_keys.take(inverse)

    @staticmethod
    def is_long(key: Column) -> Column:
        """Return whether the key's order is in `LONG_CONTEXT_ORDERS`."""
        return key >= LONG_CONTEXT_ORDERS[0] << _CONTEXT_BITS + 8

    @staticmethod
    def log_odds(zeros: Column, ones: Column) -> Column:
        """Return a context's quantized log-odds of a 1 bit. Smoothing shrinks rare contexts towards 0."""
        quantized = F.rint(
            F.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)) / _STEP
        )
        return (
            F.greatest(F.least(quantized, F.lit(127)), F.lit(-127))
            .cast("tinyint")
            .alias("log_odds")
        )

    def evidence(
        self, windows: np.ndarray, tables: Sequence[ContextLogOdds]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return packed features for each bit of the sorted windows, and each window's bit offset.

        Log-odds are signed in favour of the observed bit. A key may appear in at most one of `tables`.
        """

        def lookup_log_odds(
            order: int, keys: np.ndarray, bits: np.ndarray
        ) -> np.ndarray:
            log_odds = tables[0].take(keys)
            for table in tables[1:]:
                zero_idx = np.flatnonzero(log_odds == 0)
                log_odds[zero_idx] = table.take(keys[zero_idx])
            return log_odds

        return self._evidence(windows, lookup_log_odds)

    def training_evidence(
        self, cases: np.ndarray, short_counts: ContextCounts, long_counts: ContextCounts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return packed features, with match predictions, and bit offsets for sorted cases included in the counts.

        Uses leave-one-out counts; otherwise the mixer would overweight long contexts that memorize the training data.
        """

        def lookup_log_odds(
            order: int, keys: np.ndarray, bits: np.ndarray
        ) -> np.ndarray:
            return (
                long_counts if order in LONG_CONTEXT_ORDERS else short_counts
            ).odds_without(keys, bits)

        packed, offsets = self._evidence(
            ContextWindows.in_cases(cases), lookup_log_odds
        )
        return (
            packed | _get_positions_and_predictions(cases, offsets, offsets[:-1])[1],
            offsets,
        )

    def _evidence(
        self, windows: np.ndarray, lookup_log_odds: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build packed features incrementally: each order expands those of the coarser order below and adds its field."""
        packed = starts = None
        for field, order in enumerate(CONTEXT_ORDERS):
            run_offsets, lengths, bits, keys = self._spell(windows, order)
            packed = (
                packed.take(concat_ranges(starts[run_offsets[:-1]], lengths))
                if field
                else np.zeros(len(bits), np.int64)
            )
            fields = packed.view(np.int8).reshape(-1, _FIELDS)
            signs = 2 * bits - 1
            fields[:, field] = highest_order_log_odds = (
                lookup_log_odds(order, keys, bits) * signs
            )
            starts = np.repeat(lengths_to_offsets(lengths)[:-1], np.diff(run_offsets))
        fields[:, _BIAS] = 8 * signs
        is_word_start = np.repeat(
            ContextWindows.pairs(windows[run_offsets[:-1]]) & 255 <= ord(" "), lengths
        )
        fields[:, _GATE] = 4 * (np.abs(highest_order_log_odds) > _MAX_CONFIDENCE).view(
            np.int8
        ) + 2 * is_word_start.view(np.int8)
        lengths = np.repeat(lengths, np.diff(run_offsets))
        return packed.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)

    def _spell(self, windows: np.ndarray, order: int) -> tuple[np.ndarray, ...]:
        """Encode each run of windows that are identical at `order`. Return run offsets, code lengths, bits and keys."""
        truncated_windows = (windows >> _CONTEXT_BITS - 8 * order).view(np.int64)
        run_offsets = find_run_offsets(truncated_windows)
        lengths, positions = self._places(windows[run_offsets[:-1]])
        context_keys = _build_context_keys(truncated_windows[run_offsets[:-1]], order)
        return (
            run_offsets,
            lengths,
            self.code.bits.take(positions),
            np.repeat(context_keys, lengths) | self.code.nodes.take(positions),
        )

    def _places(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's code length and the positions of its bits in the flattened codebooks."""
        pairs = ContextWindows.pairs(windows)
        lengths = self.code.lengths[pairs].astype(np.int64)
        return lengths, concat_ranges(self.code.starts[pairs], lengths)


class FrequentWindowCache:
    """Precomputed features for windows fully covered by `odds`. Expects distinct `windows`, most frequent first."""

    def __init__(
        self, windows: np.ndarray, predictors: ContextPredictors, odds: ContextLogOdds
    ):
        windows = windows[~predictors.lacks(windows, odds)]
        self._predictors = predictors
        self._index = HashIndex(windows)
        self._firsts = lengths_to_offsets(
            predictors.code.lengths.take(ContextWindows.pairs(windows))
        ).astype(np.int32)
        self._words = np.zeros(self._firsts[-1] + _LONGEST_CODE, np.int64)
        sort_idx = np.argsort(windows)
        for batch in _make_batch_slices(len(windows)):
            packed, packed_offsets = predictors.evidence(
                windows[sort_idx[batch]], [odds]
            )
            self._words[
                concat_ranges(self._firsts[sort_idx[batch]], np.diff(packed_offsets))
            ] = packed

    def holds(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that are cached."""
        return np.concatenate(
            [
                self._index.find(windows[batch]) >= 0
                for batch in _make_batch_slices(len(windows))
            ]
        )

    def evidence(
        self,
        windows: ContextWindows,
        code_lengths: np.ndarray,
        tables: Sequence[ContextLogOdds],
        out: np.ndarray,
    ) -> None:
        """Write packed features, with match predictions, to `out` for each bit of `windows`.

        Cache misses first read the zero padding at the end of the cache and are then filled in from `tables`.
        """
        end, misses = 0, []
        for cases in windows.cases_in_parts(self._predictors.code):
            cache_idx = self._index.find(ContextWindows.in_cases(cases))
            offsets = end + lengths_to_offsets(code_lengths[: len(cases)])
            starts = self._firsts.take(cache_idx)
            miss_idx = np.flatnonzero(cache_idx < 0)
            for batch in _make_batch_slices(len(cases), _CASES_PER_CACHE_BLOCK):
                positions, predictions = _get_positions_and_predictions(
                    cases[batch],
                    offsets[batch.start : batch.stop + 1] - end,
                    starts[batch],
                )
                np.bitwise_or(
                    self._words.take(positions, mode="wrap"),
                    predictions,
                    out=out[end : end + len(positions)],
                )
                end += len(positions)
            misses.append(
                (
                    ContextWindows.in_cases(cases[miss_idx]),
                    offsets[miss_idx].astype(np.int32),
                )
            )
            code_lengths = code_lengths[len(cases) :]
        misses, out_starts = map(np.concatenate, zip(*misses))
        sort_idx = np.argsort(misses)
        for batch in _make_batch_slices(len(misses)):
            packed, starts = self._predictors.evidence(misses[sort_idx[batch]], tables)
            out[concat_ranges(out_starts[sort_idx[batch]], np.diff(starts))] |= packed


class Strides:
    """Per-bit features grouped into strides, with each chunk zero-padded to a whole number of strides."""

    def __init__(
        self,
        windows: ContextWindows,
        code: HuffmanCode,
        cache: FrequentWindowCache,
        tables: Sequence[ContextLogOdds],
    ):
        pairs = (
            ContextWindows.pairs(windows.values[batch])
            for batch in _make_batch_slices(len(windows.values))
        )
        code_lengths = np.concatenate(list(map(code.lengths.take, pairs)))
        bit_counts = np.add.reduceat(code_lengths, windows.bounds[:-1], dtype=np.int32)
        self.padding = -bit_counts % STRIDE
        stride_counts = (bit_counts + self.padding) // STRIDE
        total_bits = bit_counts.sum()
        self.bounds = lengths_to_offsets(stride_counts)

        packed = np.empty(total_bits + STRIDE * len(bit_counts), np.int64)
        cache.evidence(windows, code_lengths, tables, out=packed)
        self._runs = np.lib.stride_tricks.sliding_window_view(packed, STRIDE)
        self._starts = np.repeat(
            lengths_to_offsets(bit_counts)[:-1], stride_counts
        ) + STRIDE * concat_ranges(0, stride_counts)

        # Each chunk's last stride is read from a padded copy at the end of the buffer.
        last_strides = self.bounds[1:] - 1
        packed[total_bits:] = (
            self._runs[self._starts[last_strides]]
            * (np.arange(STRIDE) < STRIDE - self.padding[:, None])
        ).ravel()
        self._starts[last_strides] = np.arange(total_bits, len(packed), STRIDE)

    def fields(self, strides: np.ndarray) -> np.ndarray:
        """Return the unpacked feature fields for every bit of the given strides."""
        return (
            self._runs[self._starts[strides]].view(np.int8).reshape(-1, STRIDE, _FIELDS)
        )


class Mixer:
    """Logistic mixing model: the predictors, in-memory log-odds, and each lane's initial weights and adaptive map."""

    # The bit count, plus the loss's negative gradient ("pull") and Hessian ("curve") for gate weights and map entries.
    SLOPES = np.dtype(
        [
            ("bits", float),
            ("pull", float, (_GATES, _GATE)),
            ("curve", float, (_GATES, _GATE, _GATE)),
        ]
        + [("map_pull", float, _MAP_SIZE), ("map_curve", float, _MAP_SIZE)]
    )

    def __init__(self, predictors: ContextPredictors, odds: ContextLogOdds):
        self.predictors = predictors
        self.hold(odds, np.zeros(0, np.uint64))
        self.weights = np.full(
            (_FIELDS, _GATES), _STEP / len(CONTEXT_ORDERS), np.float32
        )
        self.weights[_GATE] = 0
        self.corrections = np.zeros(_MAP_SIZE, np.float32)

    def hold(self, odds: ContextLogOdds, frequent_windows: np.ndarray) -> None:
        """Keep `odds` in memory and cache the features of `frequent_windows`. The cache affects only performance."""
        self.odds, self.common = odds, FrequentWindowCache(
            frequent_windows, self.predictors, odds
        )

    def bits(self, texts: pa.Array, *fetched_odds: ContextLogOdds) -> np.ndarray:
        """Return each text's log loss in bits, including `END`. `fetched_odds` supplies contexts missing from `odds`."""
        totals = np.zeros(len(texts))
        for windows in ContextWindows.of(texts):
            strides = Strides(
                windows, self.predictors.code, self.common, [self.odds, *fetched_odds]
            )
            np.subtract.at(totals, windows.texts, strides.padding)
            for chunk_ids, losses in self._lanes(strides):
                np.add.at(totals, windows.texts[chunk_ids], losses)
            del strides
        return totals

    def lacking(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' sorted keys that are missing from `odds` and a mask of the texts that need them."""
        keys = [np.zeros(0, np.int64)]
        has_missing_keys = np.zeros(len(texts), bool)
        for rows in iter_chunk_slices(texts):
            for windows in ContextWindows.of(texts[rows], COUNT_BATCH_SIZE):
                miss_idx = np.flatnonzero(~self.common.holds(windows.values))
                missing_keys, window_mask = self.predictors.lacking(
                    windows.values[miss_idx], self.odds
                )
                keys.append(missing_keys)
                chunk_mask = (
                    np.diff(np.searchsorted(miss_idx[window_mask], windows.bounds)) > 0
                )
                has_missing_keys[rows.start + windows.texts[chunk_mask]] = True
        return _sorted_unique(np.concatenate(keys)), has_missing_keys

    def fit(self, compute_derivatives: Callable[[Mixer], np.ndarray]) -> None:
        """Fit the initial weights and adaptive map by minimizing the training loss with Newton's method.

        `compute_derivatives` makes one pass over the training data and returns the sum of the mixer's `slopes`.
        """
        prior_weights = self.weights[:_GATE].T.copy()
        for _ in range(_MOST_PASSES):
            (sums,) = compute_derivatives(self).view(self.SLOPES)
            neg_grad = (
                sums["pull"]
                - _PRIOR_PRECISION * (self.weights[:_GATE].T - prior_weights) / _STEP
            )
            update = np.linalg.solve(
                sums["curve"] + _PRIOR_PRECISION * np.eye(_GATE), neg_grad[:, :, None]
            )[:, :, 0]
            map_neg_grad = sums["map_pull"] - _PRIOR_PRECISION * self.corrections
            map_update = map_neg_grad / (sums["map_curve"] + _PRIOR_PRECISION)
            self.weights[:_GATE] += (
                _STEP
                * update.T
                / np.maximum(np.abs(update).max(axis=1) / _LONGEST_MOVE, 1)
            )
            self.corrections += map_update.clip(-_LONGEST_MOVE, _LONGEST_MOVE)
            if (
                np.vdot(neg_grad, update) + map_neg_grad @ map_update
            ) / 2 <= _MIN_GAIN * sums["bits"]:
                return

    def slopes(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Sum the loss derivatives over batches of (packed features, counts) into a flattened `SLOPES` record."""
        flat_sums = np.zeros(self.SLOPES.itemsize // 8)
        (sums,) = flat_sums.view(self.SLOPES)
        for packed, copies in batches:
            fields = packed.view(np.int8).reshape(-1, _FIELDS)
            run_offsets = find_run_offsets(fields[:, _GATE]).tolist()
            for run in map(slice, run_offsets, run_offsets[1:]):
                gate = fields[run.start, _GATE]
                features = fields[run, :_GATE].T.astype(float, order="C")
                logits = self.weights[:_GATE, gate] @ features
                neg_grad, hessian = _compute_loss_derivatives(logits, copies[run])
                sums["pull"][gate] += features @ neg_grad * _STEP
                sums["curve"][gate] += (features * hessian) @ features.T * _STEP**2

                sign = np.sign(logits)
                map_idx = np.minimum(2 * np.abs(logits), _MAP_SIZE - 1).astype(np.int64)
                neg_grad, hessian = _compute_loss_derivatives(
                    logits + self.corrections.take(map_idx) * sign, copies[run]
                )
                sums["map_pull"] += np.bincount(map_idx, neg_grad * sign, _MAP_SIZE)
                sums["map_curve"] += np.bincount(map_idx, hessian, _MAP_SIZE)
            sums["bits"] += copies.sum()
        return flat_sums

    def _lanes(self, strides: Strides) -> Iterator[tuple[np.ndarray, ...]]:
        """Score lanes in batches of similar length, yielding their chunk indices and losses in bits."""
        lane_counts = -(-np.diff(strides.bounds) // _LANE_STRIDES)
        chunk_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
        starts = (
            strides.bounds[chunk_ids] + concat_ranges(0, lane_counts) * _LANE_STRIDES
        )
        lengths = np.minimum(strides.bounds[chunk_ids + 1] - starts, _LANE_STRIDES)
        for batch in np.array_split(
            np.argsort(-lengths, kind="stable"), -(-len(chunk_ids) // _LANES_PER_BATCH)
        ):
            yield chunk_ids[batch], self._advance(
                strides, starts[batch], lengths[batch]
            )

    def _advance(
        self, strides: Strides, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run online mixing and return each lane's loss. Lanes are sorted longest first, so active ones form a prefix.

        Every step reuses the same two large buffers, which keeps them in the CPU cache.
        """
        num_lanes = len(starts)
        weights = np.tile(self.weights.T.copy(), (num_lanes, 1, 1))
        corrections = np.tile(self.corrections, num_lanes)
        lane, bit = np.indices((num_lanes, STRIDE))
        weight_offsets = lane * _GATES
        map_offsets = lane * _MAP_SIZE
        error_offsets = lane * _GATES * STRIDE + bit
        buffers = np.empty((2, num_lanes, STRIDE, _FIELDS), np.float32)
        losses = np.zeros(num_lanes)
        # NumPy compares against an array three times as fast as against a scalar.
        limits = np.full(
            (3, num_lanes, STRIDE),
            np.reshape([_MAP_SIZE - 1, 1e-30, -60], (3, 1, 1)),
            np.float32,
        )
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            features = buffers[0, :num_active]
            scratch = buffers[1, :num_active]
            active_weights = weights[:num_active]
            max_map_idx = limits[0, :num_active]
            min_magnitude = limits[1, :num_active]
            min_logit = limits[2, :num_active]
            features[:] = fields = strides.fields(starts[:num_active] + step)
            gate = fields[:, :, _GATE].astype(np.int64)
            weights.reshape(-1, _FIELDS).take(
                weight_offsets[:num_active] + gate, axis=0, out=scratch, mode="wrap"
            )
            logits = np.einsum("lbf,lbf->lb", features, scratch)
            magnitude = np.abs(logits)
            sign = np.divide(logits, np.maximum(magnitude, min_magnitude), out=logits)
            map_idx = np.minimum(magnitude + magnitude, max_map_idx).astype(np.int64)
            map_idx += map_offsets[:num_active]
            magnitude += corrections.take(map_idx, mode="wrap")
            odds_against = np.exp(
                -np.maximum(magnitude * sign, min_logit), out=magnitude
            )
            inverse_prob = 1 + odds_against
            error = np.divide(odds_against, inverse_prob, out=odds_against)
            losses[:num_active] += np.log2(inverse_prob, out=inverse_prob).sum(axis=1)

            sign *= error
            corrections += (
                np.bincount(map_idx.ravel(), sign.ravel(), len(corrections)) * _MAP_RATE
            )
            # `_GATES` equals `_FIELDS`, so `scratch` can be reused to store each bit's error indexed by gate.
            gate *= STRIDE
            gate += error_offsets[:num_active]
            error *= _MIXER_RATE * _STEP * _STEP
            scratch.view(np.uint8).fill(0)
            scratch.ravel()[gate] = error
            active_weights += scratch.reshape(num_active, _GATES, STRIDE) @ features
            active_weights[:, :, _GATE] = 0
        return losses


def _build_context_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Build context keys from the lowest `order` bytes of `windows`, leaving the node byte unset."""
    return (order << _CONTEXT_BITS | windows & (1 << 8 * order) - 1) << 8


def _make_batch_slices(num_cases: int, size: int = _CASES_PER_BATCH) -> list[slice]:
    return [slice(start, start + size) for start in range(0, num_cases, size)]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def _compute_loss_derivatives(
    log_odds: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and Hessian of the log loss in each observed bit's log-odds, weighted by `copies`."""
    error = 1 / (1 + np.exp(np.minimum(log_odds, 60)))
    neg_grad = copies * error
    return neg_grad, neg_grad * (1 - error)


def _get_positions_and_predictions(
    cases: np.ndarray, offsets: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's position, counted from its case's entry in `starts`, and its `_MATCH_PREDICTIONS` value.

    `offsets` delimits the bits of each case. Both indices increase by one per bit, so they are packed into the
    two halves of an int64 and computed with a single cumulative sum.
    """
    step = 1 << 32 | 1
    start_deltas = starts.astype(np.int64) << 32 | (
        ~cases & (1 << _LEAD_BITS) - 1
    ).view(np.int64)
    start_deltas[1:] -= start_deltas[:-1] + (np.diff(offsets[:-1]) - 1) * step
    index_buffer = np.full(offsets[-1], step)
    index_buffer[offsets[:-1]] = start_deltas
    positions = np.cumsum(index_buffer)
    np.bitwise_and(positions, (1 << 32) - 1, out=index_buffer)
    positions >>= 32
    return positions, _MATCH_PREDICTIONS.take(index_buffer, mode="wrap")


def _count_matching_bits(
    windows: np.ndarray, offsets: np.ndarray, code: HuffmanCode
) -> np.ndarray:
    """Count the leading code bits each byte shares with the last byte seen after the same context.

    The result is -1 where the context has not occurred earlier in the chunk.
    """
    position_bits = 64 - _CONTEXT_BITS
    keys = windows << position_bits
    keys |= np.arange(len(keys), dtype=np.uint32)
    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    has_match = np.append(False, keys[1:] ^ keys[:-1] < 1 << position_bits)
    has_match[offsets[:-1]] = False
    keys &= (1 << position_bits) - 1
    codes = code.aligned.take(ContextWindows.pairs(windows)).take(keys.view(np.int64))
    xor_bit_lengths = np.frexp((codes ^ np.roll(codes, 1)).astype(np.float32))[
        1
    ].astype(np.int8)
    match_lengths = np.empty(len(keys), np.int8)
    match_lengths[keys.view(np.int64)] = (
        _LONGEST_CODE + 1 - xor_bit_lengths
    ) * has_match - 1
    return match_lengths


def _build_huffman_code(weights: np.ndarray) -> list[str]:
    trees = [(weight, [byte]) for byte, weight in enumerate(weights.tolist())]
    codes = [""] * len(weights)
    heapq.heapify(trees)
    while len(trees) > 1:
        (left_weight, left_symbols), (right_weight, right_symbols) = heapq.heappop(
            trees
        ), heapq.heappop(trees)
        for bit, symbols in (("0", left_symbols), ("1", right_symbols)):
            for byte in symbols:
                codes[byte] = bit + codes[byte]
        heapq.heappush(
            trees, (left_weight + right_weight, left_symbols + right_symbols)
        )
    return codes
