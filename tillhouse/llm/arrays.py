"""NumPy utilities for ragged arrays and hashing. A ragged array is flat values plus `offsets` delimiting segments."""

import numpy as np
import pyarrow as pa

# The multipliers and the increment of the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique uint64 values and the inverse indices that reconstruct `values` from them.

    A hash table removes most duplicates, so only its entries and the values evicted by collisions are sorted.
    """
    slot_bits = max(len(values) // 3, 1).bit_length()
    slots = (values * GOLDEN_RATIO_64 >> 64 - slot_bits).view(np.int64)
    table = np.empty(1 << slot_bits, np.uint64)
    occupied = np.zeros(1 << slot_bits, bool)
    table[slots], occupied[slots] = values, True
    occupied = np.flatnonzero(occupied)
    collisions = np.flatnonzero(table.take(slots) != values)
    unique, candidate_inverse = np.unique(
        np.concatenate([table[occupied], values[collisions]]), return_inverse=True
    )
    inverse_by_slot = np.empty(len(table), np.int32)
    inverse_by_slot[occupied] = candidate_inverse[: len(occupied)]
    inverse = inverse_by_slot.take(slots)
    inverse[collisions] = candidate_inverse[len(occupied) :]
    return unique, inverse


class HashIndex:
    """Linear-probing hash index over distinct uint64 values. Earlier values win collisions and are found faster."""

    def __init__(self, values: np.ndarray):
        self._slot_bits = (2 * len(values) + 1).bit_length()
        # Empty slots hold -1, which indexes the sentinel appended to the values.
        self._values, self._places = np.append(values, np.uint64(0)), np.full(
            1 << self._slot_bits, -1, np.int32
        )
        indices = np.arange(len(values))[::-1]
        slots = self._slots(values)[::-1]
        while len(indices):
            is_free = self._places[slots] < 0
            self._places[slots[is_free]] = indices[is_free]
            collided = self._places[slots] != indices
            indices = indices[collided]
            slots = (slots[collided] + 1) % len(self._places)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return each value's index in the original array, or -1 if it is not found."""
        slots = self._slots(values)
        indices = self._places.take(slots)
        pending = np.flatnonzero(
            (self._values.take(indices) != values) & (indices >= 0)
        )
        step = 1
        while len(pending):
            indices[pending] = candidates = self._places.take(
                slots[pending] + step, mode="wrap"
            )
            pending = pending[
                (self._values.take(candidates) != values[pending]) & (candidates >= 0)
            ]
            step = step + 1
        return indices

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values * GOLDEN_RATIO_64 >> 64 - self._slot_bits).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists become empty segments."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment as raw bytes, which Spark transfers much faster than a numeric array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary or string array into flat values and offsets. The array must not contain nulls."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a numeric array, so small values compress well regardless of dtype."""
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch with zstd, which compresses text much better than shuffle compression alone."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress_batch(compressed: bytes) -> pa.RecordBatch:
    """Restore a record batch from the output of `compress_batch`."""
    return pa.ipc.open_stream(
        compressed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    """Restore a numeric array from the output of `compress_array`."""
    planes = np.frombuffer(
        pa.decompress(compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"),
        np.uint8,
    )
    return (
        np.column_stack(planes.reshape(np.dtype(dtype).itemsize, -1))
        .view(dtype)
        .ravel()
    )
