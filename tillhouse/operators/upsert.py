"""Last-write-wins upserts that replace rows by key without comparing dates or load timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import MergeKeyError
from tillhouse.operators.joins import IdStats, semi_join_keys, anti_join_keys
from tillhouse.schemas import FACT_KEY
from tillhouse.scratch import materialize


def check_merge_keys(keys: DataFrame) -> IdStats:
    """Raise on duplicate or null keys, which make a merge ambiguous. Return the first column's `IdStats`."""
    has_null_sql = " OR ".join(f"{name} IS NULL" for name in keys.columns)
    agg_exprs = [
        f"count_if(count > 1 OR {has_null_sql})",
        *IdStats.aggregates(keys.columns[0]),
    ]
    invalid_count, *id_stats = (
        keys.groupBy(*keys.columns).count().selectExpr(*agg_exprs).first()
    )
    if invalid_count:
        raise MergeKeyError(
            f"{invalid_count} values of ({', '.join(keys.columns)}) are repeated or null in the source"
        )
    return IdStats(*id_stats)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all `source` rows plus the `target` rows with no matching key. No keys are deleted.

    Matching keys are found first, using only the key columns. Most source rows are inserts, so there are
    usually few enough matches to broadcast, which avoids shuffling the target.
    """
    source = materialize(source)
    source_keys = source.select(*keys)
    matched_keys = materialize(
        semi_join_keys(target.select(*keys), source_keys, check_merge_keys(source_keys))
    )
    return anti_join_keys(target, matched_keys, matched_keys.count()).unionByName(
        source, allowMissingColumns=True
    )


def get_latest_versions(staged: DataFrame) -> DataFrame:
    """Return the latest staged row per order and customer, with its file date as `source_date`.

    Merging the result is equivalent to merging each date in chronological order. A key has at most one row per file.
    """
    with_source_date = staged.withColumn(
        "source_date", F.max("file_date").over(Window.partitionBy(*FACT_KEY))
    )
    return with_source_date.filter("file_date = source_date").drop("file_date")


def apply_staged(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert any number of staged dates into `facts` and return the result without persisting it."""
    return upsert(facts, get_latest_versions(staged), FACT_KEY)
