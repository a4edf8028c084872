"""Distributed k-means over all customers, with multiple initializations sharing each pass over the data.

MLlib fits one initialization at a time and does not accept initial centres. Here each pass is one aggregation:
every task computes partial sums for all unconverged runs, and Spark merges them. Centres are initialized as in
k-means|| (Bahmani et al., 2012), close enough to an optimum to converge in a few passes. Sampling is based on
a hash of the customer id, so results are independent of partitioning and task retries.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import TrainingDataError, UsageError
from tillhouse.schemas import to_ddl
from tillhouse.segmentation import batches
from tillhouse.segmentation.features import SCALED_FEATURES, Scaler
from tillhouse.session import cached

# Serialize these functions with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(batches)

DEFAULT_NUM_CLUSTERS = 3
DEFAULT_NUM_STARTS = 10
DEFAULT_SEED = 42
MAX_ITERATIONS = 300
# A run has converged when the sum of its squared centre shifts is at most this value. For clusters tighter
# than unit variance, the threshold is scaled by the mean squared distance.
TOLERANCE = 1e-4

_SAMPLING_PASSES = 2
_CANDIDATES_PER_PASS = 512
_TRIALS_PER_CENTER = 3
_ROUNDING_EPSILON = 1e-24


@dataclass(frozen=True)
class Clustering:
    """A k-means result: centres, cluster sizes and inertia (the sum of squared distances to the nearest centre)."""

    centers: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...]
    inertia: float


def cache_scaled_points(
    features: DataFrame, scaler: Scaler
) -> AbstractContextManager[DataFrame]:
    """Build the `points` DataFrame used in this module and cache it for the duration of a `with` block."""
    return cached(
        scaler.transform(features).selectExpr(
            "xxhash64(customer_id) AS row_hash", *SCALED_FEATURES
        )
    )


def fit_random_starts(
    points: DataFrame,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> list[Clustering]:
    """Fit k-means and return one result per random initialization."""
    fits = fit_cluster_counts(points, [num_clusters], starts, seed)
    if not fits:
        raise TrainingDataError(
            f"{num_clusters} clusters need at least as many distinct feature vectors"
        )
    return fits[num_clusters]


def fit_cluster_counts(
    points: DataFrame,
    cluster_counts: Sequence[int],
    starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> dict[int, list[Clustering]]:
    """Return `starts` fits for each cluster count, skipping counts above the number of distinct points."""
    if min(starts, *cluster_counts) < 1:
        raise UsageError("a fit needs at least one cluster and one start")
    rng = np.random.default_rng(seed)
    candidates, weights = _build_weighted_candidates(points, max(cluster_counts), rng)
    feasible_counts = [k for k in cluster_counts if k <= len(candidates)]
    initial_centers = [
        _initialize_centers(candidates, weights, k, rng)
        for k in feasible_counts
        for _ in range(starts)
    ]
    fits = _run_lloyd_iterations(
        points, initial_centers, MAX_ITERATIONS, TOLERANCE, rng
    )
    return {k: [fit for fit in fits if len(fit.centers) == k] for k in feasible_counts}


def best_of(fits: Sequence[Clustering]) -> Clustering:
    """Return the fit with the lowest inertia, choosing the first on a tie."""
    return min(fits, key=lambda fit: fit.inertia)


def refine_centers(
    points: DataFrame, centers: Sequence[Sequence[float]], max_iterations: int
) -> Clustering:
    """Warm-start k-means from `centers`, preserving cluster ids. An empty cluster keeps its centre."""
    return _run_lloyd_iterations(
        points, [np.array(centers)], max_iterations, tolerance=0.0
    )[0]


def agreement(
    points: DataFrame, fits: Sequence[Clustering], reference: Clustering
) -> list[float]:
    """Return each fit's fraction of assignments that match `reference` under the best label permutation."""
    cluster_ids = range(len(reference.centers))
    count_overlaps = partial(
        batches.overlaps, other_centers=np.array(reference.centers)
    )
    contingency_tables = _sum_per_cluster(
        points,
        [np.array(fit.centers) for fit in fits],
        count_overlaps,
        len(cluster_ids),
    )
    return [
        float(
            max(
                table[cluster_ids, permutation].sum()
                for permutation in permutations(cluster_ids)
            )
            / table.sum()
        )
        for table in contingency_tables
    ]


def _run_lloyd_iterations(
    points: DataFrame,
    initial_centers: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
    rng: np.random.Generator | None = None,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of centres. If `rng` is given, empty clusters are reinitialized."""
    pending_runs = dict(enumerate(initial_centers))
    fits = {}
    for iteration in range(max_iterations + 1):
        if not pending_runs:
            break
        active_runs, pending_runs = pending_runs, {}
        for (run_id, centers), sums in zip(
            active_runs.items(), _sum_per_cluster(points, list(active_runs.values()))
        ):
            sizes = sums[:, 0].astype(int)
            inertia = float(sums[:, 1].sum())
            new_centers = batches.cluster_means(sums, centers)
            threshold = max(
                tolerance * min(1.0, inertia / max(sizes.sum(), 1)), _ROUNDING_EPSILON
            )
            converged = np.square(new_centers - centers).sum() <= threshold
            if rng and not sizes.all():
                new_centers[sizes.argmin()], converged = (
                    rng.choice(_sample_candidates(points, centers, rng)),
                    False,
                )
            if iteration < max_iterations and not converged:
                pending_runs[run_id] = new_centers
            else:
                fits[run_id] = Clustering(
                    tuple(map(tuple, centers.tolist())), tuple(sizes.tolist()), inertia
                )
    return [fits[run_id] for run_id in sorted(fits)]


def _build_weighted_candidates(
    points: DataFrame, min_candidates: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Group the points into about a thousand Voronoi cells, and return each cell's mean and size.

    Returns fewer than `min_candidates` cells only if there are too few distinct points.
    """
    candidates = np.empty((0, len(SCALED_FEATURES)))
    passes = 0
    while passes < _SAMPLING_PASSES or len(candidates) < min_candidates:
        new_candidates = _sample_candidates(points, candidates, rng)
        if not len(new_candidates):
            break
        candidates = np.vstack([candidates, new_candidates])
        passes = passes + 1
    (sums,) = _sum_per_cluster(points, [candidates])
    sizes = sums[:, 0]
    return batches.cluster_means(sums, candidates)[sizes > 0], sizes[sizes > 0]


def _initialize_centers(
    candidates: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Pick centres with greedy k-means++ (Arthur and Vassilvitskii, 2007), then refine them on the candidates."""

    def weighted_sums(centers: np.ndarray) -> np.ndarray:
        return batches.cluster_sums(candidates, centers, weights)

    centers = rng.choice(candidates, 1, p=weights / weights.sum())
    while len(centers) < num_clusters:
        sampling_weights = (
            weights * batches.find_nearest_centers(candidates, centers)[1]
        )
        trials = rng.choice(
            candidates, _TRIALS_PER_CENTER, p=sampling_weights / sampling_weights.sum()
        )
        centers = min(
            (np.vstack([centers, trial]) for trial in trials),
            key=lambda c: weighted_sums(c)[:, 1].sum(),
        )
    for _ in range(MAX_ITERATIONS):
        previous, centers = centers, batches.cluster_means(
            weighted_sums(centers), centers
        )
        if np.array_equal(previous, centers):
            break
    return centers


def _sample_candidates(
    points: DataFrame, centers: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct points other than `centers` in one pass, taking the highest sampling key per hash bucket."""

    def sample_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_keys = np.zeros(_CANDIDATES_PER_PASS)
        samples = np.zeros((_CANDIDATES_PER_PASS, centers.shape[1]))
        for hashes, coordinates in map(batches.unpack, partition):
            buckets = hashes % _CANDIDATES_PER_PASS
            keys = batches.weighted_sampling_keys(hashes, coordinates, centers)
            np.maximum.at(max_keys, buckets, keys)
            is_bucket_max = keys == max_keys[buckets]
            samples[buckets[is_bucket_max]] = coordinates[is_bucket_max]
        yield pa.record_batch(
            {
                "lottery": np.arange(len(max_keys)),
                "ticket": max_keys,
                "point": list(samples),
            }
        )

    sampled_df = (
        points.selectExpr(
            f"xxhash64(row_hash, {rng.integers(2**62)}L)", *SCALED_FEATURES
        )
        .mapInArrow(
            sample_partition, "lottery bigint, ticket double, point array<double>"
        )
        .filter("ticket > 0")
        .groupBy("lottery")
        .agg(F.max_by("point", "ticket"))
    )
    return np.array(sorted({tuple(point) for _, point in sampled_df.collect()}))


def _sum_per_cluster(
    points: DataFrame,
    center_sets: Sequence[np.ndarray],
    stats_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = batches.cluster_sums,
    num_stats: int = 2 + len(SCALED_FEATURES),
) -> list[np.ndarray]:
    """Sum the `num_stats` per-cluster values returned by `stats_fn` for every set of centres, in one pass."""
    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    columns = {f"sum_{position}": "double" for position in range(num_stats)}

    def sum_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((end_offsets[-1], num_stats))
        for _, coordinates in map(batches.unpack, partition):
            sums += np.vstack(
                [stats_fn(coordinates, centers) for centers in center_sets]
            )
        yield pa.record_batch(
            {"center": np.arange(len(sums)), **dict(zip(columns, sums.T))}
        )

    partial_sums = points.mapInArrow(
        sum_partition, to_ddl({"center": "bigint", **columns})
    )
    totals = np.zeros((end_offsets[-1], num_stats))
    for center, *values in partial_sums.groupBy("center").sum(*columns).collect():
        totals[center] = values
    return np.split(totals, end_offsets[:-1])
