"""Vectorized word splitting and hashing for Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about `chunk_bytes` each to bound a task's memory usage."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 64)[
        :-1
    ]
    chunk_offsets = find_run_offsets(starts // chunk_bytes).tolist()
    return map(slice, chunk_offsets, chunk_offsets[1:])


def to_padded_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after` and return the UTF-8 bytes and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    return from_binary_array(
        pc.binary_join_element_wise(before, texts, after, b""), np.uint8
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def build_byte_lookup(members: bytes, member_class: int, default_class: int) -> bytes:
    """Build a two-class lookup table for `classify_bytes`."""
    return bytes(
        member_class if byte in members else default_class for byte in range(256)
    )


def classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in `data`. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
        """Split texts into non-empty words on `separators`, which must be ASCII and include the line feed."""
        data, text_offsets = to_padded_bytes(texts, after=b"\n")
        is_word_byte = classify_bytes(data, build_byte_lookup(separators, 0, 1)).view(
            bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def runs(cls, texts: pa.Array, lookup_table: bytes) -> WordSpans:
        """Split texts into maximal runs of one byte class. Class 0 is dropped and must include the line feed."""
        data, text_offsets = to_padded_bytes(texts, after=b"\n")
        byte_classes = classify_bytes(data, lookup_table)
        run_offsets = find_run_offsets(byte_classes)
        word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]])
        return cls(
            data,
            run_offsets[word_runs],
            run_offsets[word_runs + 1],
            np.searchsorted(run_offsets[word_runs], text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its 8-byte block hashes, each salted with the remaining length."""
        blocks = sliding_uint64_view(self.data)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[starts] & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes

    def spellings(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `width`-word shingle hashes and their per-text offsets. A shorter, non-empty text yields one shingle."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


class WordCache:
    """Memoizes an expensive per-word function. Stops growing when full, since frequent words are cached by then."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        capacity: int = 600_000,
        max_word_bytes: int = 32,
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest = max_word_bytes
        self._known: dict[bytes, object] = {}

    def __call__(self, words: list[bytes]) -> list:
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([words[i] for i in miss_indices]), strict=True
        ):
            results[i] = result
            if len(self._known) < self._capacity and len(words[i]) <= self._longest:
                self._known[words[i]] = result
        return results
