"""Sliding-window SimHash (Charikar, 2002) and multi-index fingerprint search (Norouzi et al., 2012)."""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

MAX_WEIGHT = 7

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Windows per tile, sized so that the counters fit in the CPU cache.
_TILE_SIZE = 2048
_PROBE_BATCH_SIZE = 32_768


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the fingerprint of every sliding window of features, for each of `window_sizes`.

    A bit is set if a weighted majority of the feature hashes have it set. Weights must not exceed `MAX_WEIGHT`.
    All windows are derived from one prefix sum, so the cost is independent of window size.
    """
    max_size = max(window_sizes)
    counter_dtype = np.uint16 if 2 * MAX_WEIGHT * max_size < 1 << 16 else np.uint32
    # Lookup table of bit votes by weight and hash byte, offset by `MAX_WEIGHT` to keep them non-negative.
    signs = (
        2 * np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(int)
        - 1
    )
    vote_lookup = (
        (MAX_WEIGHT + np.multiply.outer(np.arange(MAX_WEIGHT + 1), signs))
        .astype(counter_dtype)
        .reshape(-1, 8)
    )
    fingerprints = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in window_sizes
    ]
    step = max(_TILE_SIZE, max_size)
    for start in range(0, len(hashes), step):
        tile = slice(start, start + step + max_size - 1)
        votes = vote_lookup.take(
            hashes[tile].view(np.uint8) + np.repeat(weights[tile] << 8, 8), axis=0
        )
        # Several counters share a 64-bit word. Carries between them cancel when two prefix sums are subtracted.
        votes = votes.reshape(-1, 64).view(np.uint64)
        prefix_sums = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=prefix_sums[1:])
        for size, output in zip(window_sizes, fingerprints):
            count = len(output[start : start + step])
            totals = (prefix_sums[size : size + count] - prefix_sums[:count]).view(
                counter_dtype
            )
            output[start : start + count] = np.packbits(
                totals > MAX_WEIGHT * size
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a probe.

    The radius is split across four 16-bit blocks so that any match is within the per-block radius in at least
    one block. Each block has an inverted index that lists a fingerprint under every value within that radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block, block_values in enumerate(_split_into_blocks(fingerprints)):
            flip_masks = values[
                np.bitwise_count(values).astype(int) <= (radius - block) // _BLOCKS
            ]
            neighbors = (block_values[:, None] ^ flip_masks).ravel()
            lengths = np.bincount(neighbors, minlength=_BLOCK_VALUES)
            postings = (
                np.argsort(neighbors, kind="stable") // max(len(flip_masks), 1)
            ).astype(np.int32)
            self._tables.append(
                (lengths > 0, lengths_to_offsets(lengths).astype(np.int32), postings)
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and stored fingerprint indices of all distinct pairs within the radius."""
        pairs = [np.zeros(0, np.int64)]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[start : start + _PROBE_BATCH_SIZE]
            for (has_postings, offsets, postings), values in zip(
                self._tables, _split_into_blocks(batch)
            ):
                hits = np.flatnonzero(has_postings.take(values))
                values = values[hits].astype(np.int64)
                posting_starts = offsets.take(values)
                lengths = offsets.take(values + 1) - posting_starts
                probe_indices = np.repeat(hits, lengths)
                candidates = postings.take(concat_ranges(posting_starts, lengths))
                is_match = (
                    np.bitwise_count(
                        batch.take(probe_indices) ^ self.fingerprints.take(candidates)
                    )
                    <= self.radius
                )
                pairs.append(
                    (probe_indices[is_match] + start) * len(self.fingerprints)
                    + candidates[is_match]
                )
        return np.divmod(
            np.unique(np.concatenate(pairs)), max(len(self.fingerprints), 1)
        )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
