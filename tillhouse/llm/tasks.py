"""Helpers for running this package's NumPy code in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.words import CHUNK_BYTES, iter_chunk_slices
from tillhouse.scratch import create_app_scratch_dir


def sanitize_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced by U+FFFD. Spark would otherwise pass it through."""
    return F.make_valid_utf8("text").alias("text")


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column of `docs` in chunks and return a column with one result per row."""
    ship_library(docs.sparkSession.sparkContext)

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return apply_in_chunks.asNondeterministic()(sanitize_utf8_text())


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows in `docs` and return the output as a DataFrame."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, split_batches(batches, chunk_bytes))

    ship_library(docs.sparkSession.sparkContext)
    return docs.mapInArrow(apply_in_chunks, schema)


def sum_partition_vectors(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Sum the float64 vectors that `func` computes for each partition. `func` must return zeros for empty input."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = func(batches)
        yield pa.record_batch(
            {"place": np.flatnonzero(vector), "value": vector[vector != 0]}
        )

    ship_library(df.sparkSession.sparkContext)
    sums = (
        df.mapInArrow(emit_nonzero_entries, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = func(iter(()))
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def split_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks holding up to roughly `chunk_bytes` of `text`."""
    release_memory()
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks, and Arrow and NumPy each retain their own."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@cache
def ship_library(context: SparkContext) -> None:
    """Ship the library source to the executors once per context, so it does not need to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _sources(files("tillhouse"), "tillhouse"):
            archive.writestr(name, source)
    zip_location = (
        create_app_scratch_dir(SparkSession.active())
        / f"tillhouse-{uuid.uuid4().hex}.zip"
    )
    zip_location.create(buffer.getvalue())
    context.addPyFile(zip_location.absolute)


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
