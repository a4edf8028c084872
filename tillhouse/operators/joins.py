"""Join helpers that handle key skew and minimize shuffling."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.aggregates import (
    IDS_PER_BLOCK,
    build_id_bitmaps,
    bitmap_contains_id,
)
from tillhouse.schemas import build_cast_exprs

# At two integers per row, this many rows take a few tens of megabytes as a hash table.
BROADCAST_KEYS = 500_000
BITMAP_BLOCKS = 1_000_000

# Maximum fraction of bits that sequential ids may set, which determines the false positive rate.
_BITMAP_FILL_RATIO = 1 / 8

_MAX_HOT_KEYS = 100
_SKETCH_COUNTERS = 2000
# An id is hot if its rows alone would exceed this fraction of an average shuffle partition.
_HOT_KEY_LOAD_THRESHOLD = 0.5
_SLICES_PER_PARTITION = 4


def choose_join_strategy(count: int) -> str:
    """Return the join hint for `count` keys: broadcast up to `BROADCAST_KEYS`, otherwise sort-merge.

    Spark would decide based on the Parquet size, where ids compress to a small fraction of their hash table size.
    """
    return "broadcast" if count <= BROADCAST_KEYS else "merge"


def with_join_hint(keys: DataFrame, count: int) -> DataFrame:
    """Apply the hint from `choose_join_strategy` to `keys`, given its row count."""
    return keys.hint(choose_join_strategy(count))


class IdStats(NamedTuple):
    """The non-null count (including duplicates), minimum and maximum of an id column."""

    ids: int
    lowest: Any
    highest: Any

    @staticmethod
    def aggregates(key: str) -> list[str]:
        """Return SQL expressions for the three fields, so they can be computed in one pass with other aggregates."""
        return [f"count({key})", f"min({key})", f"max({key})"]

    def covers(self, key: str) -> Column:
        """Return a range predicate that enables file skipping on min/max statistics, since ids increase over time."""
        return F.col(key).between(self.lowest, self.highest)


def prefilter_by_ids(
    df: DataFrame, lookup: DataFrame, key: str, id_stats: IdStats | None = None
) -> DataFrame:
    """Prefilter a large table, without shuffling it, before it is joined to `lookup` on `key`.

    Keeps every matching row plus some false positives. Ids are mapped by modulo into a broadcast bitmap of at
    most `BITMAP_BLOCKS` rows. If the bitmap would be too dense, each bit covers a range of consecutive ids.
    String ids are hashed into the bitmap, provided there are few enough to keep it sparse.
    `lookup` is read twice unless `id_stats` is given, so it should be materialized or cached.
    """
    id_stats = id_stats or IdStats(*lookup.selectExpr(*IdStats.aggregates(key)).first())
    rows_in_range = df.filter(id_stats.covers(key))
    # An odd modulus also distributes ids that are all multiples of a power of two.
    num_bits = IDS_PER_BLOCK * BITMAP_BLOCKS - 1
    ids_per_bit = math.ceil(id_stats.ids / (num_bits * _BITMAP_FILL_RATIO))
    is_integer_key = isinstance(id_stats.lowest, int)
    if not is_integer_key and ids_per_bit != 1:
        return rows_in_range
    position_sql = f"pmod({f'{key} div {ids_per_bit}' if is_integer_key else f'xxhash64({key})'}, {num_bits})"
    return rows_in_range.join(
        F.broadcast(build_id_bitmaps(lookup, [], position_sql)),
        bitmap_contains_id(position_sql),
        "semi",
    )


def semi_join_keys(df: DataFrame, keys: DataFrame, id_stats: IdStats) -> DataFrame:
    """Semi-join a large table with `keys`. `id_stats` describes the first column of `keys`."""
    leading_key = keys.columns[0]
    if id_stats.ids <= BROADCAST_KEYS:
        return df.filter(id_stats.covers(leading_key)).join(
            F.broadcast(keys), keys.columns, "semi"
        )
    return prefilter_by_ids(df, keys, leading_key, id_stats).join(
        keys.hint("merge"), keys.columns, "semi"
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Anti-join a large table with `count` materialized `keys`, shuffling as few rows as possible.

    A key set too large to broadcast may still fit in a broadcast bitmap of key hashes. Rows with no match in
    the bitmap skip the shuffle, which justifies a second scan for the candidate matches.
    """
    num_bits = IDS_PER_BLOCK * BITMAP_BLOCKS
    if not BROADCAST_KEYS < count <= 2 * num_bits * _BITMAP_FILL_RATIO:
        return df.join(with_join_hint(keys, count), keys.columns, "anti").select(
            df.columns
        )
    position_sql = f"pmod(xxhash64({', '.join(keys.columns)}), {num_bits})"
    bitmap = F.broadcast(
        build_id_bitmaps(
            keys.selectExpr(*build_cast_exprs(dict(df.select(keys.columns).dtypes))),
            [],
            position_sql,
        )
    )
    unmatched, candidates = (
        df.join(bitmap, bitmap_contains_id(position_sql), how)
        for how in ("anti", "semi")
    )
    return unmatched.unionByName(
        candidates.join(with_join_hint(keys, count), keys.columns, "anti")
    )


@dataclass(frozen=True)
class HotIds:
    """The values of each id column that would skew a shuffle partition, with the number of salt buckets for each.

    Null counts as a value, because an outer join sends all rows with a null id to one task.
    """

    slices: Mapping[str, Mapping[int | str | None, int]]

    @classmethod
    def find(cls, orders: DataFrame, *keys: str) -> "HotIds":
        """Detect hot ids with a top-k sketch in a single pass over the id columns.

        A missed id causes skew, which AQE mitigates, but does not affect correctness.
        """
        num_partitions = int(
            orders.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sketch_exprs = (
            f"struct(count_if({key} IS NULL), approx_top_k({key}, {_MAX_HOT_KEYS}, {_SKETCH_COUNTERS}))"
            for key in keys
        )
        total_rows, *summaries = orders.selectExpr("count(*)", *sketch_exprs).first()

        def allocate_salt_buckets(
            null_count: int, top_values: list
        ) -> dict[int | str | None, int]:
            loads = {
                value: count * num_partitions / total_rows
                for value, count in [*top_values, (None, null_count)]
                if count
            }
            return {
                value: math.ceil(load * _SLICES_PER_PARTITION)
                for value, load in loads.items()
                if load > _HOT_KEY_LOAD_THRESHOLD
            }

        return cls(
            {
                key: allocate_salt_buckets(*summary)
                for key, summary in zip(keys, summaries)
            }
        )

    def join(
        self, orders: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner or left join, replicating each hot id's dimension row across its salt buckets.

        Spark can still broadcast the dimension if it is small.
        """
        if not self.slices[key]:
            return orders.join(dimension, key, how)
        salted = orders.withColumn("_salt", *self.salt(key))
        replicated = dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._slice_count(key) - 1))
        )
        return salted.join(replicated, [key, "_salt"], how).drop("_salt")

    def salt(self, key: str) -> list[Column]:
        """Return a list containing the salt expression for orders, or an empty list if `key` has no hot ids."""
        return (
            [F.pmod(F.hash("order_id", "customer_id"), self._slice_count(key))]
            if self.slices[key]
            else []
        )

    def _slice_count(self, key: str) -> Column:
        cases = (
            F.when(F.col(key).eqNullSafe(F.lit(value)), count)
            for value, count in self.slices[key].items()
        )
        return F.coalesce(*cases, F.lit(1))
