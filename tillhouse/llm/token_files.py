"""Read and write a tokenized corpus as Simple-8b files.

Each file is self-contained and little-endian, with aligned arrays, so a trainer can memory-map it:

    header            the fields of `_HEADER`
    doc_ids           int64 per document, ascending
    bounds            int64 per document, plus one: token offsets within this file
    word_offsets      uint32 per block, plus one
    escape_offsets    uint32 per block, plus one
    words             uint64 each
    escapes           uint32 each
    a trailing line feed

Files are written with Spark's text writer, one row per file. As a result, they work on any file system, become
visible only when their task commits, and have a `.txt` extension. `_starts.json` is written last and stores
the global token offset of each partition.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import simple8b
from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
)
from tillhouse.llm.tasks import split_batches, ship_library, sanitize_utf8_text
from tillhouse.llm.words import WordCache, WordSpans, build_byte_lookup, classify_bytes
from tillhouse.location import Location, escape_glob

_CHUNK_BYTES = 1 << 20
_MAGIC = b"SIMPLE8B"
_COUNTS = ("part", "start_in_part", "docs", "ids", "words", "escapes", "body_crc32")
_HEADER = np.dtype([("magic", "S8"), *((name, "<i8") for name in _COUNTS)])
_STARTS = "_starts.json"
# Spark appends a per-task file counter to each output file name.
_FILE_COUNTER_PATTERN = r"-c(\d{3,9})\.txt$"
_TOKENIZER_PROBE_TEXT = " One  two,\tThree's four.\n\n4 5\x0b.\x0c\r"
_LETTERS = build_byte_lookup(string.ascii_letters.encode(), 1, 0)
_MARKS = build_byte_lookup(b".,", 1, 0)


class TokenFile(NamedTuple):
    """The contents of one token file. `start_in_part` is the file's token offset within partition `part`."""

    part: int
    start_in_part: int
    doc_ids: np.ndarray
    bounds: np.ndarray
    packed: simple8b.PackedIds

    def to_bytes(self) -> bytes:
        n_tokens, *arrays = self.packed
        body = b"".join(
            values.tobytes() for values in (self.doc_ids, self.bounds, *arrays)
        )
        sizes = (
            len(self.doc_ids),
            n_tokens,
            len(self.packed.words),
            len(self.packed.escapes),
        )
        return (
            np.array(
                (_MAGIC, self.part, self.start_in_part, *sizes, zlib.crc32(body)),
                _HEADER,
            ).tobytes()
            + body
        )

    @classmethod
    def parse(cls, content: bytes | memoryview) -> TokenFile:
        """Parse a file's bytes into zero-copy views. Raises ValueError if the file is corrupt."""
        magic, part, start, n_docs, n_tokens, n_words, n_escapes, checksum = (
            np.frombuffer(content, _HEADER, 1)[0].item()
        )
        n_offsets = -(-n_tokens // simple8b.IDS_PER_BLOCK) + 1
        layout = (
            ("<i8", n_docs),
            ("<i8", n_docs + 1),
            ("<u4", n_offsets),
            ("<u4", n_offsets),
            ("<u8", n_words),
            ("<u4", n_escapes),
        )
        arrays, end = [], _HEADER.itemsize
        for dtype, length in layout:
            arrays.append(np.frombuffer(content, dtype, length, end))
            end += arrays[-1].nbytes
        if (
            magic != _MAGIC
            or zlib.crc32(memoryview(content)[_HEADER.itemsize : end]) != checksum
        ):
            raise ValueError("not a token file, or a damaged one")
        return cls(part, start, *arrays[:2], simple8b.PackedIds(n_tokens, *arrays[2:]))

    def document(self, place: int) -> np.ndarray:
        """Return the token ids of the document at index `place`, decoding only the blocks it spans."""
        return simple8b.decode(self.packed, *self.bounds[place : place + 2].tolist())


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 4_000_000,
) -> None:
    """Tokenize each text, append `end_id`, and write files of about `tokens_per_file` ids in ascending `doc_id` order.

    `folder` must not exist. `tokenizer_path` is the path to a Hugging Face `tokenizers` file on the driver.
    Null text is treated as empty and produces only `end_id`. Rows with a null `doc_id` cannot be ordered and
    are dropped; rows with a duplicate `doc_id` are all written, sorted by text.
    """
    spark = docs.sparkSession
    ship_library(spark.sparkContext)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(tokenizer_broadcast.value)
        token_offset = 0
        slot_width = None
        chunks = split_batches(batches, _CHUNK_BYTES)
        encoded_chunks = (
            (chunk["doc_id"].to_numpy(), *encoder.encode(chunk["text"], end_id))
            for chunk in chunks
        )
        for doc_ids, ids, lengths in _gather(encoded_chunks, tokens_per_file):
            slot_width = slot_width or simple8b.choose_slot_width(ids)
            packed = simple8b.encode(ids, slot_width)
            file = TokenFile(
                TaskContext.get().partitionId(),
                token_offset,
                doc_ids,
                lengths_to_offsets(lengths),
                packed,
            )
            yield pa.record_batch({"content": [file.to_bytes()]})
            token_offset += len(ids)

    sorted_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8_text()
    ).filter("doc_id IS NOT NULL")
    sorted_df = sorted_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files_df = sorted_df.mapInArrow(encode_partition, "content binary").select(
        F.col("content").cast("string")
    )
    files_df.write.option("maxRecordsPerFile", 1).text(folder, compression="none")
    Location(spark, folder).publish(
        _STARTS, json.dumps(_compute_part_offsets(spark, folder))
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is an array by default. With `as_bytes`, it is little-endian uint32 binary, which is much cheaper.
    """
    ship_library(spark.sparkContext)
    part_offsets = dict(json.loads((Location(spark, folder) / _STARTS).first_line()))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            TokenFile.parse(content.as_py())
            for batch in batches
            for content in batch["content"]
        ):
            ids = simple8b.decode(file.packed)
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids,
                    "start": part_offsets[file.part]
                    + file.start_in_part
                    + file.bounds[:-1],
                    "n_tokens": np.diff(file.bounds),
                    "ids": (
                        to_binary_array(ids, file.bounds)
                        if as_bytes
                        else to_list_array(ids.view(np.int32), file.bounds)
                    ),
                }
            )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        _read_binary_files(spark, folder)
        .select("content")
        .mapInArrow(decode_partition, schema)
    )


class TextEncoder:
    """Tokenizer wrapper. Caches ids per word if the tokenizer ignores case and spacing, else encodes whole texts."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_TOKENIZER_PROBE_TEXT, *added_tokens])
        encoded_text, *encoded_words = self._encode(
            [
                probe.encode(),
                *_normalize_words(pa.array([probe])).spellings().to_pylist(),
            ]
        )
        self._cache = (
            WordCache(self._encode) if encoded_text == b"".join(encoded_words) else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the token count per text."""
        if self._cache:
            words = _normalize_words(texts)
            vocabulary, indices = words.distinct()
            ids, offsets = from_binary_array(
                pa.array(self._cache(vocabulary.to_pylist()), pa.binary()).take(
                    indices
                ),
                np.uint32,
            )
            offsets = offsets[words.bounds]
        else:
            encoded_texts = self._encode(
                texts.fill_null("").cast(pa.binary()).to_pylist()
            )
            ids, offsets = from_binary_array(
                pa.array(encoded_texts, pa.binary()), np.uint32
            )
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _encode(self, texts: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(texts), 256):
            batch = [text.decode() for text in texts[start : start + 256]]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


def _normalize_words(texts: pa.Array) -> WordSpans:
    """Split texts into normalized words to shrink the vocabulary.

    Lowercases the first letter of words that start with two ASCII letters, and splits off a trailing period or
    comma that follows an ASCII letter.
    """
    words = WordSpans.split(texts)
    data = words.data.copy()
    starts = words.starts
    ends = words.ends
    data[starts] |= (
        classify_bytes(data[starts], _LETTERS)
        & classify_bytes(data[starts + 1], _LETTERS)
    ) * (ord("a") - ord("A"))
    punctuated = np.flatnonzero(
        classify_bytes(data[ends - 2], _LETTERS)
        & classify_bytes(data[ends - 1], _MARKS)
    )
    punct_positions = ends[punctuated] - 1
    offsets = words.bounds + np.searchsorted(punctuated, words.bounds)
    return WordSpans(
        data,
        np.insert(starts, punctuated + 1, punct_positions),
        np.insert(ends, punctuated, punct_positions),
        offsets,
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return an encoder that is reused, along with its word cache, across tasks on the same Python worker."""
    return TextEncoder(definition)


def _gather(
    encoded_chunks: Iterator[tuple[np.ndarray, ...]], tokens_per_file: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Buffer chunks of document ids, token ids and lengths, and concatenate them into file-sized batches."""
    buffer = []
    for chunk in encoded_chunks:
        buffer.append(chunk)
        if sum(len(ids) for _, ids, _ in buffer) >= tokens_per_file:
            batch, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield batch
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _read_binary_files(spark: SparkSession, *paths: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load([escape_glob(path) for path in paths])
        .filter("length > 0")
    )


def _find_last_file_per_part(spark: SparkSession, folder: str) -> list[str]:
    """Find each partition's last file using only file names. Files without a counter suffix are always included."""
    name = F.col("_metadata.file_name")
    counter = F.coalesce(
        F.regexp_extract(name, _FILE_COUNTER_PATTERN, 1).try_cast("bigint"), F.lit(0)
    )
    last_files_df = (
        _read_binary_files(spark, folder)
        .groupBy(F.regexp_replace(name, _FILE_COUNTER_PATTERN, ""))
        .agg(F.max_by(name, counter))
    )
    return [f"{folder}/{file}" for _, file in last_files_df.collect()]


def _compute_part_offsets(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """Compute (partition id, global token offset) pairs from the header of each partition's last committed file."""

    def read_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for headers, _ in (
            from_binary_array(batch["header"], _HEADER) for batch in batches
        ):
            yield pa.record_batch(
                {
                    "part": headers["part"].copy(),
                    "ids": headers["start_in_part"] + headers["ids"],
                }
            )

    if not (last_files := _find_last_file_per_part(spark, folder)):
        return []
    headers_df = _read_binary_files(spark, *last_files).select(
        F.substring("content", 1, _HEADER.itemsize).alias("header")
    )
    part_sizes = sorted(
        headers_df.mapInArrow(read_token_counts, "part bigint, ids bigint")
        .groupBy("part")
        .max("ids")
        .collect()
    )
    return list(
        zip(
            (part for part, _ in part_sizes),
            lengths_to_offsets(
                np.array([n_tokens for _, n_tokens in part_sizes], np.int64)
            ).tolist(),
        )
    )
