"""Tests for k-means training against a NumPy reference implementation."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests.support import create_features_df, run_sql
from tillhouse.errors import TrainingDataError
from tillhouse.plans.segments import run_training
from tillhouse.queries import segments
from tillhouse.queries.sql import statement
from tillhouse.segmentation import diagnostics, kmeans
from tillhouse.segmentation.features import FEATURES, SCALED_FEATURES, Scaler
from tillhouse.segmentation.model import load_model
from tillhouse.session import cached


def compute_squared_distances(points: np.ndarray, centers) -> np.ndarray:
    return np.square(points[:, None] - np.array(centers)).sum(axis=2)


def run_lloyd(points: np.ndarray, centers: np.ndarray, iterations: int) -> np.ndarray:
    for _ in range(iterations):
        labels = compute_squared_distances(points, centers).argmin(axis=1)
        centers = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else c
                for k, c in enumerate(centers)
            ]
        )
    return centers


def compute_reference_inertia(points: np.ndarray, num_clusters: int) -> float:
    rng = np.random.default_rng(5)
    fits = (
        run_lloyd(points, rng.choice(points, num_clusters, replace=False), 60)
        for _ in range(10)
    )
    return min(
        compute_squared_distances(points, centers).min(axis=1).sum() for centers in fits
    )


def assert_good_clustering(
    points: np.ndarray, labels, inertia: float | None = None, num_clusters: int = 3
) -> None:
    labels = np.array(labels)
    assert set(labels) == set(range(num_clusters))
    squared_distances = compute_squared_distances(
        points, [points[labels == k].mean(axis=0) for k in range(num_clusters)]
    )
    computed_inertia = squared_distances[np.arange(len(points)), labels].sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert computed_inertia <= 1.1 * compute_reference_inertia(points, num_clusters)
    assert inertia is None or inertia == pytest.approx(computed_inertia, rel=0.01)


def load_feature_matrix(archive: str, name: str, **query_params) -> np.ndarray:
    """Run the named SQL statement and return its feature columns, ordered by customer ID, with nulls as 0."""
    _, rows = run_sql(
        archive,
        f"SELECT * FROM ({statement(name, **query_params)}) ORDER BY customer_id",
    )
    return np.array([[value or 0 for value in row[1:]] for row in rows], dtype=float)


@pytest.fixture(scope="module")
def points(sample_archive) -> np.ndarray:
    return load_feature_matrix(sample_archive, "features_standardized")


def test_training_finds_names_and_saves_well_separated_clusters(spark, tmp_path):
    features = create_features_df(
        spark, [(30, 1, 1, spend, 5, None, 0) for spend in (0, 2, 100, 102, 1000, 1002)]
    )
    report = run_training(features, str(tmp_path))
    assert {
        (c.segment, c.customers, c.feature_means["total_spend"])
        for c in report.clusters
    } == {
        ("Emerging Customers", 2, 1.0),
        ("Regular Customers", 2, 101.0),
        ("High-Value Customers", 2, 1001.0),
    }
    # Scaling by the sample standard deviation instead would give 2.47252e-05.
    assert report.inertia == pytest.approx(2.96702e-05, rel=1e-5)
    assert load_model(spark, str(tmp_path)) == report.model


@pytest.mark.parametrize("spend", [[], [1, 1, 2, 2], [0, None, 5], [1, 2, math.inf]])
def test_training_requires_three_distinct_finite_vectors(spark, tmp_path, spend):
    with pytest.raises(TrainingDataError):
        run_training(
            create_features_df(
                spark, [(30, 1, 1, amount, 5, 0, 0) for amount in spend]
            ),
            str(tmp_path / "model"),
        )
    assert not (tmp_path / "model").exists()


def test_training_requires_model_directory(spark):
    with pytest.raises(ValueError, match="no model folder"):
        run_training(create_features_df(spark, []), None)


def test_sweep_separates_rare_vectors_and_caps_k_at_distinct_vector_count(spark):
    features = create_features_df(spark, [(0,) * 7] * 3000 + [(1,) * 7, (2,) * 7])
    sweep = diagnostics.sweep_cluster_counts(features).collect()
    assert {row.cluster_count for row in sweep} == {2, 3}
    assert sorted(row.customers for row in sweep if row.cluster_count == 3) == [
        1,
        1,
        3000,
    ]


def test_fit_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(6)
    features = create_features_df(
        spark, (rng.normal(size=(90, 7)) + 4 * rng.integers(3, size=(90, 1))).tolist()
    )
    fits = []
    for partitioned_df in (features.coalesce(1), features.repartition(5)):
        with kmeans.cache_scaled_points(
            partitioned_df, Scaler.fit(features)
        ) as scaled_points:
            fits.append(
                [
                    fit.centers
                    for fit in kmeans.fit_random_starts(scaled_points, starts=3)
                ]
            )
    np.testing.assert_allclose(*fits, atol=1e-9)


def test_fit_isolates_outlier_when_customers_far_outnumber_candidate_centers(spark):
    rng = np.random.default_rng(8)
    vectors = np.vstack(
        [
            rng.lognormal(size=(6000, 7)) + 3 * rng.integers(3, size=(6000, 1)),
            [[2000] * 7],
        ]
    )
    features = create_features_df(spark, vectors.tolist()).repartition(4)
    with kmeans.cache_scaled_points(features, Scaler.fit(features)) as scaled_points:
        fit = kmeans.best_of(kmeans.fit_random_starts(scaled_points))
    points = (vectors - vectors.mean(axis=0)) / vectors.std(axis=0)
    labels = compute_squared_distances(points, fit.centers).argmin(axis=1)
    assert fit.sizes == tuple(np.bincount(labels))
    assert min(fit.sizes) == 1
    assert_good_clustering(points, labels, fit.inertia)


def test_training_on_sample_archive_matches_reference_quality(
    spark, sample_archive, points
):
    rows = sorted(segments.segment_model_training(spark, sample_archive).collect())
    assert_good_clustering(
        points,
        [row.cluster_id for row in rows],
        sum(row.squared_distance for row in rows),
    )


def test_training_inertia_is_comparable_to_best_of_ten_mllib_runs(
    spark, sample_archive
):
    scaled_df = segments.features_standardized(spark, sample_archive)
    with cached(
        VectorAssembler(inputCols=SCALED_FEATURES, outputCol="features").transform(
            scaled_df
        )
    ) as vectors_df:
        mllib_inertia = min(
            KMeans(k=3, seed=seed, maxIter=300).fit(vectors_df).summary.trainingCost
            for seed in range(10)
        )
    assert (
        segments.segment_training_report(spark, sample_archive).first().inertia
        <= 1.01 * mllib_inertia
    )


def test_training_report_includes_all_customers(spark, sample_archive, points):
    rows = (
        segments.segment_training_report(spark, sample_archive)
        .orderBy("mean_total_spend")
        .collect()
    )
    assert [row.customer_segment.split()[0] for row in rows] == [
        "Emerging",
        "Regular",
        "High-Value",
    ]
    assert sum(row.customers for row in rows) == len(points)
    assert rows[0].inertia <= 1.1 * compute_reference_inertia(points, 3)


def test_loaded_model_preserves_scaler_and_clustering_quality(
    spark, sample_archive, points
):
    model = (
        segments.segment_model_round_trip(spark, sample_archive)
        .orderBy("feature_pos")
        .toPandas()
    )
    features = load_feature_matrix(sample_archive, "customer_ml_features")
    assert tuple(model.feature) == FEATURES
    np.testing.assert_allclose(
        [model.feature_mean, model.feature_scale],
        [features.mean(axis=0), features.std(axis=0)],
    )
    squared_distances = compute_squared_distances(
        points, [model.center_0, model.center_1, model.center_2]
    )
    assert_good_clustering(
        points, squared_distances.argmin(axis=1), squared_distances.min(axis=1).sum()
    )


def test_retraining_uses_merged_orders_and_names_segments_by_spend(
    spark, sample_archive
):
    backfill_params = {"facts": "orders_backfill", "as_of": "2026-03-15"}
    customer_segments = (
        segments.retrain_and_resegment(spark, sample_archive)
        .orderBy("customer_id")
        .toPandas()
    )
    assert list(customer_segments.total_spend) == list(
        load_feature_matrix(sample_archive, "customer_ml_features", **backfill_params)[
            :, 3
        ]
    )
    assert_good_clustering(
        load_feature_matrix(sample_archive, "features_standardized", **backfill_params),
        customer_segments.cluster_id,
    )
    mean_spend_by_segment = (
        customer_segments.groupby("customer_segment").total_spend.mean().sort_values()
    )
    assert list(mean_spend_by_segment.index) == [
        "Emerging Customers",
        "Regular Customers",
        "High-Value Customers",
    ]


@pytest.mark.parametrize("archive", ["sample_archive", "odd_archive"])
def test_refinement_matches_twenty_lloyd_iterations_from_deployed_centers(
    spark, request, archive
):
    archive = request.getfixturevalue(archive)
    deployed_model = load_model(spark, f"{archive}/segment_model.parquet")
    scaled_points = (
        load_feature_matrix(archive, "customer_ml_features")
        - deployed_model.scaler.means
    ) / deployed_model.scaler.scales
    centers = run_lloyd(scaled_points, np.array(deployed_model.centers), 20)
    cluster_sizes = np.bincount(
        compute_squared_distances(scaled_points, centers).argmin(axis=1), minlength=3
    )
    rows = segments.segment_model_refine(spark, archive).collect()
    assert len(rows) == 21
    for row in rows:
        feature_index = FEATURES.index(row.feature)
        unscaled_center = (
            row.center * deployed_model.scaler.scales[feature_index]
            + deployed_model.scaler.means[feature_index]
        )
        assert (row.center, row.center_unscaled) == pytest.approx(
            (centers[row.cluster_id, feature_index], unscaled_center)
        )
        assert row.customers == cluster_sizes[row.cluster_id]


def test_sweep_matches_reference_quality_for_each_cluster_count(
    spark, sample_archive, points
):
    sweep = (
        segments.segment_count_sweep(spark, sample_archive)
        .orderBy("cluster_id")
        .toPandas()
    )
    assert set(sweep.cluster_count) == {2, 3, 4, 5, 6}
    for num_clusters, fit in sweep.groupby("cluster_count"):
        labels = compute_squared_distances(points, list(fit.center)).argmin(axis=1)
        assert list(fit.customers) == list(np.bincount(labels))
        assert_good_clustering(points, labels, fit.inertia.iloc[0], num_clusters)


def test_stability_report_compares_each_random_start_with_best_fit(
    spark, sample_archive, points
):
    report = (
        segments.segment_start_stability(spark, sample_archive)
        .orderBy("start_no", "cluster_id")
        .toPandas()
    )
    starts = report.groupby("start_no").first()
    assert list(starts.index) == list(range(1, 11))
    assert list(starts.index[starts.is_best]) == [starts.inertia.idxmin()]

    distances_by_start = {
        start_no: compute_squared_distances(points, list(fit.center))
        for start_no, fit in report.groupby("start_no")
    }
    best_labels = distances_by_start[starts.inertia.idxmin()].argmin(axis=1)
    assert_good_clustering(points, best_labels, starts.inertia.min())
    for start_no, squared_distances in distances_by_start.items():
        agreement_rates = [
            (
                np.array(label_mapping)[squared_distances.argmin(axis=1)] == best_labels
            ).mean()
            for label_mapping in permutations(range(3))
        ]
        assert starts.inertia[start_no] == pytest.approx(
            squared_distances.min(axis=1).sum()
        )
        assert starts.agreement[start_no] == pytest.approx(max(agreement_rates))
