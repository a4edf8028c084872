"""Per-document word shingle sets, ordered by corpus-wide document frequency.

Documents are hash-partitioned into blocks. Each block sends its distinct shingles to the shards that count them,
and each shard returns one byte per shingle. A shingle is thus shuffled once per block, however often it occurs.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    from_binary_array,
    sum_segments,
)
from tillhouse.llm.frames import settle, estimate_corpus_bytes
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.words import (
    CHUNK_BYTES,
    WordSpans,
    iter_chunk_slices,
    shingle_hashes,
)

_BLOCKS_PER_SHARD = 4
# Batch sizes for hashing and counting, which use many times the memory of their input.
_TEXT_AT_ONCE, _KEYS_AT_ONCE = 1 << 18, 1 << 18
_SHINGLE_SETS_SCHEMA = "doc_id bigint, size bigint, shared bigint, signature binary, shingles binary, prefix array<bigint>"


def build_ordered_shingle_sets(
    docs: DataFrame, percent: int, width: int, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return a materialized table of each `doc_id`, its shingle set `size`, and its number of `shared` shingles.

    Shingles unique to one document always sort first and cannot match, so only their count is kept. If less
    than `percent` of the set is shared, the document cannot match any other and the remaining columns are null.
    Otherwise `shingles` holds the shared hashes and `prefix` the rarest of them, at least one of which any match
    must contain. Documents with the same `signature` have the same similarity to every other document.
    """
    sc = docs.sparkSession.sparkContext
    ship_library(sc)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    num_blocks = max(
        math.ceil(estimate_corpus_bytes(docs) / block_bytes), sc.defaultParallelism
    )
    num_shards = max(num_blocks // _BLOCKS_PER_SHARD, sc.defaultParallelism)

    def build_count_requests(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _build_count_keys(_build_block_shingle_sets(block, width)[1], num_shards),
            return_counts=True,
        )
        offsets = find_run_offsets(keys >> 32)
        return pa.table(
            {
                "shard": (keys[offsets[:-1]] >> 32).astype(np.int64),
                "sender": np.full(len(offsets) - 1, block["block"][0].as_py()),
                "keys": to_binary_array(keys.astype(np.uint32), offsets),
                "copies": to_binary_array(
                    np.minimum(counts, 255).astype(np.uint8), offsets
                ),
            }
        )

    def sort_by_frequency(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids, shingles, offsets = _build_block_shingle_sets(block, width)
        key_indices = np.unique(
            _build_count_keys(shingles, num_shards), return_inverse=True
        )[1]
        log_freqs = from_binary_array(
            responses.sort_by("shard")["commonness"], np.uint8
        )[0][key_indices]
        return _build_shingle_set_table(ids, shingles, log_freqs, offsets, percent)

    by_block = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    ).groupBy("block")
    requests = by_block.applyInArrow(
        build_count_requests, "shard bigint, sender bigint, keys binary, copies binary"
    )
    responses = requests.groupBy("shard").applyInArrow(
        _compute_log_doc_frequencies, "sender bigint, shard bigint, commonness binary"
    )
    return settle(
        by_block.cogroup(responses.groupBy("sender")).applyInArrow(
            sort_by_frequency, _SHINGLE_SETS_SCHEMA
        )
    )


def _build_block_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's ids, per-document distinct shingles and offsets. Duplicate ids use the text that sorts last."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    block = block.take(find_run_offsets(block["doc_id"].to_numpy())[:-1])
    texts = block["text"].combine_chunks()
    chunks = (
        _extract_distinct_shingles(texts[rows], width)
        for rows in iter_chunk_slices(texts, _TEXT_AT_ONCE)
    )
    shingles, sizes = map(np.concatenate, zip(*chunks))
    return block["doc_id"].to_numpy(), shingles, lengths_to_offsets(sizes)


def _extract_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the count per text."""
    words = WordSpans.split(pc.ascii_lower(texts))
    shingles, offsets = shingle_hashes(words.hashes(), words.bounds, width)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[find_run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], sum_segments(is_first[:-1], offsets)


def _build_count_keys(shingles: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack the shard id above the hash's low 32 bits. Collisions only inflate frequencies and never drop a match."""
    return ((shingles >> 32) * num_shards >> 32 << 32) | (shingles & 0xFFFFFFFF)


def _compute_log_doc_frequencies(requests: pa.Table) -> pa.Table:
    """Compute each key's log-scaled document frequency (`commonness`), which is 0 only for a single document."""
    keys, offsets = from_binary_array(requests["keys"], np.uint32)
    counts = from_binary_array(requests["copies"], np.uint8)[0]
    log_freqs = np.empty(len(keys), np.uint8)
    num_buckets = 1 + len(keys) // _KEYS_AT_ONCE
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    for bucket in range(num_buckets):
        indices = np.flatnonzero(bucket_ids == bucket)
        by_key = np.sort(keys[indices].astype(np.int64) << 32 | indices)
        indices = by_key & 0xFFFFFFFF
        run_offsets = find_run_offsets(by_key >> 32)
        log_freqs[indices] = np.repeat(
            np.ceil(2 * np.log2(sum_segments(counts[indices], run_offsets))),
            np.diff(run_offsets),
        )
    return requests.select(["sender", "shard"]).append_column(
        "commonness", to_binary_array(log_freqs, offsets)
    )


def _build_shingle_set_table(
    ids: np.ndarray,
    shingles: np.ndarray,
    log_freqs: np.ndarray,
    offsets: np.ndarray,
    percent: int,
):
    sizes = np.diff(offsets)
    shared_counts = sum_segments(log_freqs > 0, offsets)
    prefix_lengths = shared_counts - (sizes * percent + 99) // 100 + 1
    signatures, shared_shingles, prefixes = ([None] * len(ids) for _ in range(3))
    for doc in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        rarest_first = shingles[doc_slice][
            np.argsort(log_freqs[doc_slice], kind="stable")
        ][-shared_counts[doc] :]
        shared_shingles[doc], prefixes[doc] = rarest_first.tobytes(), rarest_first[
            : prefix_lengths[doc]
        ].view(np.int64)
        signatures[doc] = hashlib.blake2b(
            sizes[doc].tobytes() + shared_shingles[doc], digest_size=16
        ).digest()
    return pa.table(
        {
            "doc_id": ids,
            "size": sizes,
            "shared": shared_counts,
            "signature": pa.array(signatures, pa.binary()),
            "shingles": pa.array(shared_shingles, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
