"""Train a segmentation model, score customers with a saved model, and publish named segments."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import TrainingDataError
from tillhouse.segmentation import kmeans
from tillhouse.segmentation.diagnostics import cluster_means
from tillhouse.segmentation.features import FEATURES, Scaler, customer_features
from tillhouse.segmentation.model import (
    SegmentModel,
    get_model_table,
    name_clusters_by_spend,
    save_model,
)
from tillhouse.segmentation.scoring import (
    assign_clusters,
    score_features,
    segments_from_predictions,
)
from tillhouse.session import create_small_df
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFINE_ITERATIONS = 20


@dataclass(frozen=True)
class ScoringReport:
    """Counts of customers that were scored and that could not be scored."""

    scored: int
    failed: int


@dataclass(frozen=True)
class ClusterReport:
    """Summary of a trained cluster. Feature means are unscaled and rounded to two decimal places."""

    cluster_id: int
    segment: str
    customers: int
    feature_means: dict[str, float | None]


@dataclass(frozen=True)
class TrainingReport:
    """The saved model, its inertia (sum of squared distances in scaled feature space), and its clusters."""

    model: SegmentModel
    inertia: float
    clusters: list[ClusterReport]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster. `inertia` is the total for the whole model."""
        means_ddl = ", ".join(f"mean_{name} double" for name in FEATURES)
        return create_small_df(
            spark,
            (
                (
                    c.cluster_id,
                    c.segment,
                    c.customers,
                    *c.feature_means.values(),
                    self.inertia,
                )
                for c in self.clusters
            ),
            f"cluster_id int, customer_segment string, customers bigint, {means_ddl}, inertia double",
        )


def write_features(
    warehouse: Warehouse, as_of: date, lifetime: str = "activity"
) -> None:
    """Overwrite the feature table from the customer mart, recording the `lifetime` definition in its metadata."""
    warehouse.features.replace(
        customer_features(warehouse.customer_360.read(), as_of, lifetime),
        lifetime=lifetime,
    )


def run_training(
    features_df: DataFrame,
    model_dir: str,
    *,
    clusters: int = kmeans.DEFAULT_NUM_CLUSTERS,
    starts: int = kmeans.DEFAULT_NUM_STARTS,
    seed: int = kmeans.DEFAULT_SEED,
    lifetime: str | None = "activity",
) -> TrainingReport:
    """Fit the scaler and k-means centroids on a stored feature table, profile the clusters and save the model.

    Cluster ids are arbitrary, so the segment names saved with the model are assigned by mean spend.
    `lifetime` is the customer lifetime definition the features use; the model only scores features that match it.
    """
    spark = features_df.sparkSession
    get_model_table(spark, model_dir)
    if features_df.isEmpty():
        raise TrainingDataError("the feature table is empty")
    scaler = Scaler.fit(features_df)
    with kmeans.cache_scaled_points(features_df, scaler) as points:
        fit = kmeans.best_of(kmeans.fit_random_starts(points, clusters, starts, seed))

    model = SegmentModel(scaler, fit.centers, lifetime=lifetime)
    profiles = sorted(cluster_means(assign_clusters(features_df, model)).collect())
    model = replace(
        model,
        names=name_clusters_by_spend(
            {row.cluster_id: row.mean_total_spend for row in profiles}
        ),
    )
    save_model(spark, model, model_dir, inertia=fit.inertia)

    cluster_reports = [
        ClusterReport(
            row.cluster_id,
            model.names[row.cluster_id],
            row.customers,
            {name: _round_mean(row[f"mean_{name}"]) for name in FEATURES},
        )
        for row in profiles
    ]
    log.info("fitted %d clusters with inertia %s", len(fit.centers), fit.inertia)
    for cluster in cluster_reports:
        log.info("%s", cluster)
    return TrainingReport(model, fit.inertia, cluster_reports)


def run_refinement(
    features_df: DataFrame,
    model: SegmentModel,
    model_dir: str,
    iterations: int = REFINE_ITERATIONS,
) -> kmeans.Clustering:
    """Save a copy of `model` with centroids refitted on `features_df`, keeping its scaler, cluster ids and names."""
    get_model_table(features_df.sparkSession, model_dir)
    with kmeans.cache_scaled_points(features_df, model.scaler) as points:
        fit = kmeans.refine_centers(points, model.centers, iterations)
    save_model(
        features_df.sparkSession,
        replace(model, centers=fit.centers),
        model_dir,
        inertia=fit.inertia,
    )
    return fit


def write_predictions(
    warehouse: Warehouse, features_df: DataFrame, model: SegmentModel
) -> ScoringReport:
    """Overwrite the predictions table. Rows that cannot be scored are dropped and counted in the same pass."""
    observation = Observation()
    scored_df = score_features(features_df, model).observe(
        observation,
        F.count("prediction").alias("scored"),
        F.expr("count_if(prediction IS NULL) AS failed"),
    )
    predictions_df = scored_df.filter("prediction IS NOT NULL").select(
        "customer_id", "prediction", "squared_distance"
    )
    warehouse.predictions.replace(predictions_df)
    report = ScoringReport(**observation.get)
    log.info(
        "scored %d customers; %d could not be scored", report.scored, report.failed
    )
    return report


def publish_segments(warehouse: Warehouse, segment_names: Mapping[int, str]) -> None:
    """Overwrite the segments table from the stored predictions and features."""
    segments_df = segments_from_predictions(
        warehouse.predictions.read(), warehouse.features.read(), segment_names
    )
    warehouse.segments.replace(segments_df)


def run_scoring(warehouse: Warehouse, model: SegmentModel) -> ScoringReport:
    """Score the stored feature table, without refitting, and publish the segments."""
    model.agreed_lifetime(warehouse.features.note("lifetime"))
    report = write_predictions(warehouse, warehouse.features.read(), model)
    publish_segments(warehouse, model.names)
    return report


def _round_mean(mean: Decimal | None) -> float | None:
    return None if mean is None else float(round(mean, 2))
