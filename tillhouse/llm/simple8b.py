"""Simple-8b word-aligned encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with escapes and blocks.

The low 4 bits of each 64-bit word select how many equal-width slots its other 60 bits hold. A slot stores an id
plus 1. A slot of 0 is an escape: its id is the next entry in a separate list, so one large id does not widen
adjacent slots. Each block of `IDS_PER_BLOCK` ids starts a new word, so any range of blocks decodes independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

IDS_PER_BLOCK = 1024
# Number of slots per word for each selector.
SLOTS_BY_SELECTOR = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])

_ESCAPE_WIDTHS = (4, 8, 10, 12, 15, 20, 30)
_SAMPLE_SIZE = 8 * IDS_PER_BLOCK
# Number of ids packed or unpacked per batch, which bounds the size of temporary arrays.
_SLAB_IDS = 256 * IDS_PER_BLOCK


class PackedIds(NamedTuple):
    """`count` encoded ids. The offsets into `words` and `escapes` have one entry per block, plus an end offset."""

    count: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def choose_slot_width(ids: np.ndarray) -> int:
    """Return the slot width that best compresses the first `_SAMPLE_SIZE` ids, preferring the widest on ties."""
    trials = {width: encode(ids[:_SAMPLE_SIZE], width) for width in _ESCAPE_WIDTHS}
    return min(
        trials,
        key=lambda width: (
            trials[width].words.nbytes + trials[width].escapes.nbytes,
            -width,
        ),
    )


def encode(ids: np.ndarray, slot_width: int = 20) -> PackedIds:
    """Pack ids greedily, escaping those that need more than `slot_width` bits."""
    slabs = [
        _encode_slab(ids[offset : offset + _SLAB_IDS], slot_width)
        for offset in range(0, max(len(ids), 1), _SLAB_IDS)
    ]
    _, *offsets, words, escapes = zip(*slabs)
    offsets = (
        lengths_to_offsets(
            np.concatenate([np.diff(slab_offsets) for slab_offsets in offset_arrays])
        ).astype(np.uint32)
        for offset_arrays in offsets
    )
    return PackedIds(len(ids), *offsets, np.concatenate(words), np.concatenate(escapes))


def decode(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in `[start, stop)`, reading only the blocks that contain them."""
    stop = packed.count if stop is None else stop
    ids = np.empty(stop - start, np.uint32)
    for offset in range(start, stop, _SLAB_IDS):
        ids[offset - start :][:_SLAB_IDS] = _decode_slab(
            packed, offset, min(offset + _SLAB_IDS, stop)
        )
    return ids


def _encode_slab(ids: np.ndarray, slot_width: int) -> PackedIds:
    escape_indices = np.flatnonzero(ids >= (1 << slot_width) - 1)
    num_blocks = -(-len(ids) // IDS_PER_BLOCK)
    values = np.zeros(num_blocks * IDS_PER_BLOCK, np.uint32)
    values[: len(ids)] = ids + 1
    values[escape_indices] = 0

    selectors = _find_densest_selectors(values)
    is_word_start = np.zeros(len(values), bool)
    cursors = np.arange(num_blocks) * IDS_PER_BLOCK
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SLOTS_BY_SELECTOR[selectors[cursors]]
        cursors = cursors[cursors % IDS_PER_BLOCK > 0]
    starts = np.flatnonzero(is_word_start)
    words = selectors[starts].astype(np.uint64)
    for word_indices, num_slots, width in _group_by_selector(words):
        group_starts = starts[word_indices]
        packed_words = words[word_indices]
        for slot in range(num_slots):
            packed_words |= (
                values[group_starts + slot].astype(np.uint64) << 4 + slot * width
            )
        words[word_indices] = packed_words

    block_starts = np.arange(num_blocks + 1) * IDS_PER_BLOCK
    offsets = (
        np.searchsorted(indices, block_starts).astype(np.uint32)
        for indices in (starts, escape_indices)
    )
    return PackedIds(len(ids), *offsets, words, ids[escape_indices].astype(np.uint32))


def _decode_slab(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Decode one batch of ids, unpacking all words with the same selector together."""
    start_block = start // IDS_PER_BLOCK
    stop_block = -(-stop // IDS_PER_BLOCK)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    starts = lengths_to_offsets(SLOTS_BY_SELECTOR[words & 15])
    values = np.zeros(starts[-1], np.uint32)
    for word_indices, num_slots, width in _group_by_selector(words):
        group_starts = starts[word_indices]
        payload = words[word_indices] >> 4
        for slot in range(num_slots):
            values[group_starts + slot] = payload & (1 << width) - 1
            payload >>= width
    values = values[: stop - start_block * IDS_PER_BLOCK]
    escape_indices = np.flatnonzero(values == 0)
    values -= 1
    values[escape_indices] = packed.escapes[packed.escape_offsets[start_block] :][
        : len(escape_indices)
    ]
    return values[start - start_block * IDS_PER_BLOCK :]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, find the selector that packs the most values from there without crossing a block boundary."""
    smeared = values.copy()
    for shift in (1, 2, 4, 8, 16):
        smeared |= smeared >> shift
    max_widths = np.bitwise_count(smeared).reshape(-1, IDS_PER_BLOCK)
    selectors = np.full(max_widths.shape, len(SLOTS_BY_SELECTOR) - 1, np.uint8)
    slot_counts = SLOTS_BY_SELECTOR[::-1].tolist()
    for prev_slots, num_slots in zip(slot_counts, slot_counts[1:]):
        max_widths = np.maximum(
            max_widths[:, : prev_slots - num_slots],
            max_widths[:, num_slots - prev_slots :],
        )
        selectors[:, : max_widths.shape[1]] -= max_widths <= 60 // num_slots
    return selectors.ravel()


def _group_by_selector(words: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and slot width for each selector in use, skipping zero-width selectors."""
    selectors = (words & 15).astype(np.uint8)
    groups = (
        (np.flatnonzero(selectors == selector), num_slots)
        for selector, num_slots in enumerate(SLOTS_BY_SELECTOR.tolist())
    )
    return [
        (indices, num_slots, 60 // num_slots)
        for indices, num_slots in groups
        if len(indices) and num_slots <= 60
    ]
