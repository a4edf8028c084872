"""Exact top-k search by inner product, with a table of distances to pivots (LAESA; Micó, Oncina and Vidal, 1994)."""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.llm.arrays import (
    to_list_array,
    from_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.tasks import ship_library
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.scratch import materialize

# Below this squared length, no inner product and no squared distance overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**60
# Tasks hold distances as floats. Bounds are widened by this share of the squares involved, far more than that costs.
_ROUNDING_TOLERANCE = 1e-5
_INITIAL_STEP_SIZE = 32
# Beyond this many pairs of blocks, a task takes several in turn.
_MAX_TASKS = 100_000
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """`vec_id` and the integer `vector` whose components are `floor(scale * x)`.

    Left out are rows without an id or an `embedding`, those with a null or non-finite component, and those so
    long (2**30 after scaling) that scores could overflow. Of rows that share an id, the least vector stays.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null, NaN or infinite component makes the sum fail this comparison too.
    usable = (
        F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
        < _MAX_SQUARED_NORM
    )
    vectors = embeddings.filter(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    return deduplicate_by_key(vectors, ["vec_id"])


def choose_pivots(
    vectors: DataFrame, count: int = 32, sample_rows: int = 4096
) -> np.ndarray:
    """Up to `count` vectors far from each other, out of a bounded sample. They affect speed, never results."""
    sample = bounded_sample(vectors, sample_rows, "vec_id").toArrow()["vector"]
    points = _to_matrix(sample.combine_chunks())
    if not len(points):
        return np.zeros((1, 0), np.int64)
    chosen, nearest = [], np.full(len(points), np.inf)
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(nearest.argmax())
        nearest = np.minimum(
            nearest, _compute_pivot_distances(points, points[chosen[-1:]])[:, 0]
        )
    return points[chosen]


def build_pivot_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The index: every `vec_id` and `vector` with its `distances` to the pivots. Store it to search repeatedly."""
    ship_library(vectors.sparkSession.sparkContext)

    @F.arrow_udf("array<double>")
    def distances(batch: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_pivot_distances(_to_matrix(batch), pivots).ravel(),
            np.arange(len(batch) + 1) * len(pivots),
        )

    return vectors.select("vec_id", "vector", distances("vector").alias("distances"))


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    query_block: int = 16_384,
    row_block: int = 16_384,
) -> DataFrame:
    """Each query's `k` highest inner products with other rows: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both sides are pivot tables over the same pivots. Ties go to the smaller `vec_id`, and a query never finds
    the row with its own id. A shorter vector counts as padded with zeros. An empty side gives no rows.

    A task holds up to about `query_block` queries and `row_block` rows and returns `k` rows per query. Each side
    is sent once per block of the other, so equal sizes shuffle least for a task's memory. Rows are cut finer where
    cores would stay idle. Blocks follow a hash of the id, so equal vectors crowd none.
    """
    if k < 1:
        raise UsageError("k must be at least 1")
    context = rows.sparkSession.sparkContext
    query_blocks = math.ceil(queries.count() / query_block) or 1
    row_blocks = math.ceil(
        max(rows.count() / row_block, context.defaultParallelism / query_blocks)
    )
    tasks = min(query_blocks * row_blocks, _MAX_TASKS)

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def tiled(side: DataFrame, prefix: str, across: Column, down: Column):
        columns = (
            F.col(name).alias(prefix + name)
            for name in ("vec_id", "vector", "distances")
        )
        placed = side.select(*columns, across.alias("across"), down.alias("down"))
        placed = placed.withColumn(
            "tile", F.col("across").cast("bigint") * row_blocks + F.col("down")
        )
        placed = placed.withColumn("task", (F.col("tile") % tasks).cast("int")).drop(
            "across", "down"
        )
        # A tile is small but costly, so tiles are dealt out evenly rather than merged by their bytes.
        return placed.repartitionById(tasks, "task").groupBy("task", "tile")

    def search_tile(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return _RESULT_SCHEMA.empty_table()
        asking, block = Block.of(asked), Block.of(stored)
        ids, scores, _ = zip(
            *(
                block.search(*query, k)
                for query in zip(asking.ids, asking.vectors, asking.table.T)
            )
        )
        query_ids = np.repeat(asking.ids, [len(found) for found in ids])
        return pa.table(
            [query_ids, np.concatenate(ids), np.concatenate(scores)], _RESULT_SCHEMA
        )

    ship_library(context)
    tiles = tiled(queries, "query_", own(query_blocks), every(row_blocks)).cogroup(
        tiled(rows, "row_", every(query_blocks), own(row_blocks))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    found = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search_embeddings(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Quantize and index `embeddings`, and give `top_k` for the rows whose `vec_id` meets `is_query`."""
    vectors = materialize(quantize(embeddings))
    table = materialize(build_pivot_index(vectors, choose_pivots(vectors)))
    return top_k(table.filter(is_query), table, k)


@dataclass(frozen=True)
class Block:
    """The rows of a pivot table that one task holds. `table` has one row of distances per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    table: np.ndarray
    _copies: dict[type, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        ids, vectors, distances = (
            column.combine_chunks() for column in rows.columns[:3]
        )
        vectors = _to_matrix(vectors)
        table = from_list_array(distances)[0].reshape(len(ids), -1)
        return cls(
            ids.to_numpy(),
            vectors,
            _compute_squared_norms(vectors).astype(float),
            np.ascontiguousarray(table.T, np.float32),
        )

    def search(
        self, own_id: int, vector: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple:
        """The best ids, their scores, and how many rows had to be scored to be sure of them.

        By the triangle inequality, the largest gap between the query's and a row's distances to a pivot is at
        most their distance from each other, and that caps their inner product. Rows are scored in the order
        of their caps, until the next cap is below the k-th best score.
        """
        gaps = self.table - distances[:, None]
        apart = np.abs(gaps, out=gaps).max(axis=0).astype(float)
        own_square = float(vector @ vector)
        squares = self.squares + own_square
        caps = (squares - apart * apart) / 2 + _ROUNDING_TOLERANCE * (
            squares + float(distances.max()) ** 2
        )
        order = np.argsort(-caps)
        order = order[self.ids[order] != own_id]

        vectors = self._exact_up_to(math.sqrt(own_square * self.squares.max()))
        query = np.zeros(vectors.shape[1], vectors.dtype)
        query[: len(vector)] = vector[: len(query)]
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        scored = 0
        step = max(k, _INITIAL_STEP_SIZE)
        while scored < len(order) and (
            len(ids) < k or caps[order[scored]] >= scores[-1]
        ):
            batch = order[scored : scored + step]
            products = (vectors.take(batch, axis=0) @ query).astype(np.int64)
            contenders = products >= scores[-1] if len(ids) == k else slice(None)
            ids = np.append(ids, self.ids[batch[contenders]])
            scores = np.append(scores, products[contenders])
            best = np.lexsort((ids, -scores))[:k]
            ids = ids[best]
            scores = scores[best]
            scored = scored + len(batch)
            step = min(2 * step, 2048)
        return ids, scores, scored

    def _exact_up_to(self, largest: float) -> np.ndarray:
        """The vectors in the fastest type in which all sums up to `largest`, with room to spare, are exact."""
        kind = (
            np.float32
            if largest < 2**23
            else np.float64 if largest < 2**52 else np.int64
        )
        if kind not in self._copies:
            self._copies[kind] = self.vectors.astype(kind, copy=False)
        return self._copies[kind]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values, bounds = from_list_array(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[offsets_to_segment_ids(bounds), concat_ranges(0, lengths)] = values
    return matrix


def _compute_squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("pd,pd->p", points, points)


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = min(points.shape[1], pivots.shape[1])
    return np.sqrt(
        _compute_squared_norms(points)[:, None]
        + _compute_squared_norms(pivots)
        - 2 * points[:, :width] @ pivots[:, :width].T
    )
