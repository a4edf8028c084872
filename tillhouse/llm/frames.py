"""Column expressions and joins shared by the text operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import BROADCAST_KEYS
from tillhouse.scratch import materialize

ROW_KEY = ["row_id", "row_print"]

_SLICES_PER_PARTITION = 4
_MIN_SLICE_ROWS = 50
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4_000_000
# By default Parquet writes 100 rows to a page before checking its size, and its codecs retain page-sized off-heap buffers.
_SMALL_PAGE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def row_key_columns() -> list[Column]:
    """Return the two `ROW_KEY` columns. They are never null and distinguish different texts with the same `doc_id`."""
    row_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))
    return [row_id.alias("row_id"), F.xxhash64("doc_id", "text").alias("row_print")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def fold(num_folds: int) -> Column:
    """Assign each `doc_id` a deterministic fold in [0, `num_folds`), for holding documents out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the corpus size in bytes, adding a per-row overhead so that empty texts count too."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table using `small_arrow_batches`, cleaning up shuffle files immediately."""
    with small_arrow_batches(rows.sparkSession), _override_conf(
        rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        return materialize(rows, _SMALL_PAGE_OPTIONS)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few MB for actions in a `with` block. The JVM and Python both copy batches off-heap."""
    return _override_conf(spark, _MAX_BATCH_BYTES_CONF, str(_SMALL_BATCH_BYTES))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MB for the rest of the session, since Spark reads the limit only at execution time."""
    spark.conf.set(_MAX_BATCH_BYTES_CONF, str(_SMALL_BATCH_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def bounded_sample(rows: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, so the result is independent of partitioning.

    A pre-filter limits the tasks' total output to about twice `max_rows`, regardless of the number of tasks.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        rows.filter(normalized_hash <= (2 * max_rows + 100) / max(rows.count(), 1))
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per join key, salting hot keys to handle skew.

    `lookup_df` should be materialized, and the column named by `count` must hold each key's row count in `rows`.
    A key with more than one slice of rows is spread across tasks by hashing `spread_by`, and its lookup row is
    replicated for each salt. There are fewer hot keys than slices, which bounds the size of their broadcast.
    """
    total_rows, max_key_rows = lookup_df.agg(F.sum(count), F.max(count)).first()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        (total_rows or 0) / min(_SLICES_PER_PARTITION * num_partitions, BROADCAST_KEYS),
        _MIN_SLICE_ROWS,
    )
    if (max_key_rows or 0) <= rows_per_slice:
        return rows.join(lookup_df, join_key, how)
    num_slices = F.ceil(F.col(count) / rows_per_slice).alias("_slices")
    hot_keys_df = F.broadcast(
        lookup_df.filter(F.col(count) > rows_per_slice).select(join_key, num_slices)
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    salted_df = rows.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [join_key, "_salt"], how)
        .drop("_salt")
    )
