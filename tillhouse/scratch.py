"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import UsageError
from tillhouse.location import Location, escape_glob

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession) -> Location:
    """A new, empty folder under `spark.checkpoint.dir`, removed when its scope or the application ends."""
    return (_scope.get() or _get_scratch_root(spark)).temporary_folder("tillhouse")


def create_app_scratch_dir(spark: SparkSession) -> Location:
    """Like `create_scratch_dir`, but keep the directory until the application ends, regardless of the active scope."""
    return _get_scratch_root(spark).temporary_folder("tillhouse")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    This keeps them from accumulating in a long-running stream.
    """
    with _get_scratch_root(spark).folder_for_block("tillhouse") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage and giving Spark size statistics."""
    location = create_scratch_dir(df.sparkSession) / "rows"
    df.write.options(**(write_options or {})).parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(location.path))


def _get_scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise UsageError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, _get_local_temp_dir())


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
