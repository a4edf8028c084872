"""Exact distinct id counts using bitmaps, and joins between aggregates with the same grouping keys.

When a group's ids are clustered (e.g. orders per day), the sums and the distinct count are computed in a single
scan. When they are sparse (e.g. orders per product), that would shuffle the sums once per id, so the sums are
aggregated separately and reduce to one row per group before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import null_safe_join_condition

IDS_PER_BLOCK = 64
# With a few sums each, this many groups take about 60 MB as a hash table.
ROWS_PER_TASK = 250_000

_BITMAP_CARDINALITY_SQL = "coalesce(sum(bit_count(_bits)), 0)"


def build_id_bitmaps(rows: DataFrame, keys: Sequence[str], id_sql: str) -> DataFrame:
    """Encode each group's distinct ids as bitmap rows, each with a `_block` number and a 64-bit `_bits` mask.

    Sequential ids compress up to 64x before the shuffle. Sparse or string ids take one row each, as they
    would in `count_distinct`. Large groups are distributed across tasks by block.
    """
    block_sql, bit_mask_sql = bitmap_position_sql(rows, id_sql)
    return rows.groupBy(*keys, F.expr(block_sql).alias("_block")).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS _bits")
    )


def bitmap_position_sql(rows: DataFrame, id_sql: str) -> tuple[str, str]:
    """Return SQL expressions for an id's block and bit mask. Each string id gets its own block."""
    if dict(rows.dtypes).get(id_sql) == "string":
        return id_sql, f"IF({id_sql} IS NULL, NULL, 1L)"
    return _block(id_sql), _bit_mask_sql(id_sql)


def repartition_by_id_block(
    rows: DataFrame, keys: Sequence[str], id_column: str, count: int, *salt: Column
) -> DataFrame:
    """Repartition roughly `count` rows by group and id block, targeting `ROWS_PER_TASK` rows per partition.

    Use this when ids are sparse within groups. Map-side aggregation would barely reduce them, and each task
    would hold a hash table entry for most input rows, taking many times their size in Parquet.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK)
    )
    return rows.repartition(
        num_partitions, *keys, F.expr(bitmap_position_sql(rows, id_column)[0]), *salt
    )


def bitmap_contains_id(id_sql: str) -> Column:
    """Return the join condition that matches an id to the `build_id_bitmaps` row containing it."""
    return F.expr(
        f"_block = {_block(id_sql)} AND (_bits & {_bit_mask_sql(id_sql)}) != 0"
    )


def count_distinct_ids(
    rows: DataFrame, keys: Sequence[str], id_column: str, name: str
) -> DataFrame:
    """Return the exact distinct id count per group in the column `name`."""
    return (
        build_id_bitmaps(rows, keys, id_column)
        .groupBy(*keys)
        .agg(F.expr(f"{_BITMAP_CARDINALITY_SQL} AS {name}"))
    )


def with_order_counts(
    sums: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `total_orders`, the distinct order count per group in `facts`, after the key columns of `sums`."""
    return combine_aggregates(
        keys, count_distinct_ids(facts, keys, "order_id", "total_orders"), sums
    )


def aggregate_order_totals(
    facts: DataFrame, keys: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Count distinct orders as `total_orders` and sum the named SQL expressions per group, in a single scan."""
    block_sql, bit_mask_sql = bitmap_position_sql(facts, "order_id")
    block_totals = facts.groupBy(*keys, F.expr(block_sql).alias("_block")).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS _bits"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
    )
    order_count = F.expr(f"{_BITMAP_CARDINALITY_SQL} AS total_orders")
    return block_totals.groupBy(*keys).agg(
        order_count, *(F.sum(name).alias(name) for name in sums)
    )


def combine_aggregates(
    keys: Sequence[str], rows: DataFrame, *aggregates: DataFrame
) -> DataFrame:
    """Add the measures from each of `aggregates` to `rows`, using a null-safe inner join on `keys`."""
    for aggregate in aggregates:
        measures = [f"rhs.{name}" for name in aggregate.columns if name not in keys]
        joined = rows.alias("lhs").join(
            aggregate.alias("rhs"), null_safe_join_condition(keys, "lhs", "rhs")
        )
        rows = joined.select("lhs.*", *measures)
    return rows


def _block(id_sql: str) -> str:
    return f"shiftright({id_sql}, 6)"


def _bit_mask_sql(id_sql: str) -> str:
    return f"shiftleft(1L, int({id_sql} & 63))"
