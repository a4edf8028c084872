"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmark words."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    find_run_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

_BATCH_CHARACTERS = 8192
_FEATURE_BITS, _GAP_BITS = 40, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of `length` characters, including word boundary markers.

    Each occurrence is weighted by a factor of `decay` per skipped character, with at most `max_gaps` skips. The
    kernel is the cosine similarity of the weighted counts, raised to `power` to suppress chance matches.
    """

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.8
    power: int = 3

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse vectors in COO format: word indices, subsequence hashes and values."""
        chars = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32)
        chars = mix64(chars.astype(np.uint64))
        word_ids = offsets_to_segment_ids(
            lengths_to_offsets([len(word) + 2 for word in words])
        )
        key_prefixes = word_ids.astype(np.uint64) << _FEATURE_BITS + _GAP_BITS
        key_arrays = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            n_windows = max(len(chars) - offsets[-1], 0)
            hashes = chars[:n_windows]
            for offset in offsets:
                hashes = hashes * GOLDEN_RATIO_64 + chars[offset : offset + n_windows]
            keys = (
                key_prefixes[:n_windows]
                | hashes >> 64 - _FEATURE_BITS << _GAP_BITS
                | offsets[-1] - len(offsets)
            )
            key_arrays.append(keys[word_ids[:n_windows] == word_ids[offsets[-1] :]])
        keys = np.sort(np.concatenate(key_arrays)).view(np.int64)
        run_starts = find_run_offsets(keys >> _GAP_BITS)[:-1]
        decays = (self.decay ** np.arange(1 << _GAP_BITS)).astype(np.float32)
        values = np.add.reduceat(decays[keys & (1 << _GAP_BITS) - 1], run_starts)
        keys = keys[run_starts] >> _GAP_BITS
        word_ids = keys >> _FEATURE_BITS
        return (
            word_ids,
            keys & (1 << _FEATURE_BITS) - 1,
            values / np.sqrt(np.bincount(word_ids, values * values))[word_ids],
        )


class NystromLandmarks:
    """Landmark words for a Nystrom approximation of the kernel (Williams and Seeger, 2001)."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self.kernel = list(words), kernel
        landmark_ids, features, values = kernel.features(self.words or [""])
        order = np.argsort(features, kind="stable")
        self._bounds = find_run_offsets(features[order])
        self._features = pd.Index(features[order][self._bounds[:-1]])
        self._landmarks = landmark_ids[order]
        self._values = values[order]

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in bounded batches of rows."""
        batch_offsets = find_run_offsets(
            lengths_to_offsets([len(word) + 2 for word in words])[:-1]
            // _BATCH_CHARACTERS
        ).tolist()
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            word_ids, features, values = self.kernel.features(words[start:end])
            feature_indices = self._features.get_indexer(features)
            matched = np.flatnonzero(feature_indices >= 0)
            lengths = np.diff(self._bounds)[feature_indices[matched]]
            postings = concat_ranges(self._bounds[feature_indices[matched]], lengths)
            flat_indices = (
                np.repeat(word_ids[matched] * len(self.words), lengths)
                + self._landmarks[postings]
            )
            products = np.repeat(values[matched], lengths) * self._values[postings]
            cosines = np.bincount(
                flat_indices, products, (end - start) * len(self.words)
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(self.kernel.power - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(end - start, len(self.words))

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps similarities to features whose inner products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            np.vstack(list(self.similarities(self.words))).astype(float)
        )
        return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
            np.float32
        )
