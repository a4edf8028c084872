"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Two sets with sufficient overlap share a prefix shingle under *any* global ordering. Candidate pairs are generated
by joining on prefixes in ascending frequency order. They must then also share a prefix shingle under each of
several pseudo-random orderings, and the exact intersection is computed only for pairs that pass every filter.

Text is tokenized on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle width produces a single
shingle; a null or blank text produces none and never matches. Shingles are compared by their 64-bit hashes.
Rows with a null `doc_id` are ignored, and duplicate `doc_id`s are resolved by taking the maximum text.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.llm.arrays import mix64
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import salted_join, settle
from tillhouse.llm.shingle_sets import build_ordered_shingle_sets

# Approximate number of sets per bucket slice and of pairs per task. A task may instead verify two whole slices.
_SLICE_SETS = 128
_TASK_PAIRS = 256


@dataclass
class JaccardJoin:
    """Self-join that matches pairs of `docs` with a Jaccard similarity of at least `percent`.

    Documents that differ only in shingles unique to them, including exact duplicates, form an equivalence *class*.
    Each class is represented in the join by its minimum `doc_id`, so it costs no more than a single document.
    """

    docs: DataFrame
    percent: int = 80
    width: int = 5
    orders: int = 3

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1 or self.orders < 1:
            raise UsageError(
                "percent must be from 1 to 100, and width and orders at least 1"
            )

    def groups(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (its connected component's minimum ID)."""
        classes = self._classes.join(
            self._components, F.col("class_id") == F.col("node"), "left"
        )
        linked_class_id = F.when(F.col("class_is_linked"), F.col("class_id"))
        component = F.coalesce("component", linked_class_id, "doc_id").alias(
            "component_id"
        )
        return self._members(classes).select("doc_id", "n_shingles", component)

    def pairs(self) -> DataFrame:
        """Return all matching class pairs: IDs `low` and `high`, and the `similarity` between their members."""
        return self._verify(self._leader_pairs().unionByName(self._open_pairs(None)))

    def members(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles`, `class_id` and whether its class members match each other."""
        return self._members(self._classes).select(
            "doc_id",
            "n_shingles",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_is_linked", F.lit(False)).alias("class_is_linked"),
        )

    def representatives(self) -> DataFrame:
        """Deduplicate `docs`, keeping the full row with the minimum `doc_id` in each group."""
        representative_ids = settle(
            self.groups().filter("doc_id = component_id").select("doc_id")
        )
        rows = self.docs.select(
            F.col("doc_id").cast("bigint"), F.struct("*").alias("doc")
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("doc.text"))
        )
        return (
            rows.withColumn("copy", row_number)
            .filter("copy = 1")
            .join(representative_ids, "doc_id", "semi")
            .select("doc.*")
        )

    @cached_property
    def _sets(self) -> DataFrame:
        return build_ordered_shingle_sets(self.docs, self.percent, self.width)

    @cached_property
    def _classes(self) -> DataFrame:
        first_values = (
            F.first(name).alias(name) for name in ("size", "shared", "prefix")
        )
        classes = self._sets.filter("signature IS NOT NULL").groupBy("signature")
        classes = classes.agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("copies"),
            *first_values
        )
        is_linked = (F.col("copies") > 1) & self._suffices(
            F.col("shared"), 2 * F.col("size")
        )
        return settle(classes.withColumn("class_is_linked", is_linked))

    @cached_property
    def _followers(self) -> DataFrame:
        """All entries except each bucket's `leader`. A bucket holds the classes that share a prefix `shingle`."""
        entry = F.struct(
            (1 - F.col("shared") / F.col("size")).cast("float").alias("oddness"),
            F.col("class_id").alias("id"),
            "size",
            (F.col("shared") - F.col("place")).alias("rest"),
        )
        entries = self._classes.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        entries = entries.select("shingle", entry.alias("entry"))
        buckets = entries.groupBy("shingle").agg(
            F.count("*").alias("crowd"), F.min("entry").alias("leader")
        )
        joined = salted_join(
            entries,
            settle(buckets.filter("crowd > 1")),
            "shingle",
            "crowd",
            spread_by="entry.id",
        )
        return settle(joined.filter("entry.id != leader.id"))

    @cached_property
    def _components(self) -> DataFrame:
        """Connected components of the similarity graph, computed in two passes.

        The first pass compares each set with its bucket's leader, which connects near-duplicates in linear time.
        The second verifies every candidate pair that still spans two components, so no connection is missed.
        """
        components = connected_components(self._verify(self._leader_pairs()))
        cross_component_edges = self._verify(self._open_pairs(components))
        if not cross_component_edges.count():
            return components
        existing_edges = components.filter("component < node").selectExpr(
            "component AS low", "node AS high"
        )
        return connected_components(
            existing_edges.union(cross_component_edges.select("low", "high"))
        )

    def _members(self, classes: DataFrame) -> DataFrame:
        docs = self._sets.select(
            "doc_id", F.col("size").alias("n_shingles"), "signature"
        )
        members = salted_join(
            docs.filter("signature IS NOT NULL"),
            classes,
            "signature",
            "copies",
            spread_by="doc_id",
        )
        return members.unionByName(
            docs.filter("signature IS NULL"), allowMissingColumns=True
        )

    def _leader_pairs(self) -> DataFrame:
        return self._followers.select(
            "shingle",
            "crowd",
            F.col("leader").alias("one"),
            F.col("entry").alias("other"),
        )

    def _open_pairs(self, components: DataFrame | None) -> DataFrame:
        """Return candidate pairs of non-leader entries in the same bucket but different components.

        Only entries outside a bucket's largest component probe for matches, so pairs within it are never generated.
        """
        entries = self._followers.filter("crowd > 2").select(
            "shingle", "entry", F.col("entry.id").alias("node")
        )
        if components is not None:
            entries = entries.join(components, "node", "left").withColumn(
                "node", F.coalesce("component", "node")
            )
        multi_component_buckets = settle(
            entries.groupBy("shingle", "node")
            .count()
            .groupBy("shingle")
            .agg(
                *map(
                    F.expr,
                    [
                        "sum(count) AS crowd",
                        "max_by(node, count) AS largest",
                        "max(count) AS most",
                    ],
                )
            )
            .filter("most < crowd")
        )
        entries = salted_join(
            entries, multi_component_buckets, "shingle", "crowd", spread_by="entry.id"
        )
        probe_entries = entries.filter("node != largest").select(
            "shingle",
            F.explode(F.sequence(F.lit(0), _slice_count() - 1)).alias("slice"),
            F.col("entry").alias("one"),
            F.col("node").alias("seeker"),
        )
        pairs = entries.withColumn("slice", _slice_id("entry.id")).join(
            probe_entries, ["shingle", "slice"]
        )
        pairs = pairs.filter("node = largest OR node > seeker")
        return pairs.select("shingle", "crowd", "one", F.col("entry").alias("other"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        Pairs from the same bucket are colocated, so a set is shuffled once for many comparisons.
        """
        # Positional filter: from their rarest common shingle onward, both sets must be long enough for the overlap.
        passes_position_filter = self._suffices(
            F.least("one.rest", "other.rest"), F.col("one.size") + F.col("other.size")
        )
        pairs = settle(
            pairs.filter(passes_position_filter)
            .groupBy(
                F.least("one.id", "other.id").alias("low"),
                F.greatest("one.id", "other.id").alias("high"),
            )
            .agg(
                F.min("shingle").alias("shingle"),
                F.min_by("crowd", "shingle").alias("crowd"),
            )
        )
        num_tasks = math.ceil(pairs.count() / _TASK_PAIRS)
        if not num_tasks:
            return pairs.select("low", "high", F.lit(1.0).alias("similarity"))
        task_id = F.pmod(
            F.xxhash64("shingle", _slice_id("low"), _slice_id("high")), F.lit(num_tasks)
        )
        task_doc_ids = pairs.select(
            task_id.alias("needed_by"),
            F.explode(F.array("low", "high")).alias("doc_id"),
        ).distinct()
        sets = self._sets.filter("signature IS NOT NULL").select(
            "doc_id", "size", "shingles"
        )
        percent, orders = self.percent, self.orders

        def verify_candidates(candidates: pa.Table, task_sets: pa.Table) -> pa.Table:
            rows = zip(
                *(
                    task_sets[name].to_pylist()
                    for name in ("doc_id", "size", "shingles")
                )
            )
            sets_by_id = {
                doc_id: OrderedSet(size, np.frombuffer(blob, np.uint64), orders)
                for doc_id, size, blob in rows
            }
            id_pairs = zip(
                candidates["low"].to_pylist(), candidates["high"].to_pylist()
            )
            similarity = pa.array(
                [
                    sets_by_id[low].similarity(sets_by_id[high], percent)
                    for low, high in id_pairs
                ],
                pa.float64(),
            )
            return (
                candidates.select(["low", "high"])
                .append_column("similarity", similarity)
                .drop_null()
            )

        grouped = pairs.select(task_id.alias("task"), "low", "high").groupBy("task")
        grouped = grouped.cogroup(
            task_doc_ids.join(sets, "doc_id").groupBy("needed_by")
        )
        return settle(
            grouped.applyInArrow(
                verify_candidates, "low bigint, high bigint, similarity double"
            )
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.percent * (total_size - overlap)


class OrderedSet:
    """A set's shared shingles, sorted under each global ordering after the initial frequency ordering."""

    def __init__(self, size: int, shingles: np.ndarray, orders: int):
        self.size, self.shingles = size, shingles
        self.rankings = [
            np.sort(mix64(shingles ^ salt))
            for salt in mix64(np.arange(1, orders, dtype=np.uint64))
        ]

    def prefixes_meet(self, other: "OrderedSet", overlap: int) -> bool:
        """Return whether the prefixes intersect under every ordering, as required to share `overlap` shingles."""
        return all(
            not set(left[: len(left) - overlap + 1].tolist()).isdisjoint(
                right[: len(right) - overlap + 1].tolist()
            )
            for left, right in zip(self.rankings, other.rankings)
        )

    def similarity(self, other: "OrderedSet", percent: int) -> float | None:
        """Return the Jaccard similarity, or None if it is below the `percent` threshold."""
        total_size = self.size + other.size
        min_overlap = -(-percent * total_size // (100 + percent))
        if not self.prefixes_meet(other, min_overlap):
            return None
        overlap = len(np.intersect1d(self.shingles, other.shingles, assume_unique=True))
        return overlap / (total_size - overlap) if overlap >= min_overlap else None


def _slice_count() -> Column:
    return F.ceil(F.col("crowd") / _SLICE_SETS)


def _slice_id(class_id_col: str) -> Column:
    return F.pmod(F.xxhash64(class_id_col), _slice_count())
