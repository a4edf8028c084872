"""Assign customers to clusters. Model parameters are inlined as literals, so scoring needs no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.segmentation.features import SCALED_FEATURES, double
from tillhouse.segmentation.model import DEFAULT_NAMES, UNKNOWN, SegmentModel

PUBLISHED_FEATURES = (
    "total_orders",
    "total_spend",
    "average_order_value",
    "customer_lifetime_days",
    "recency_days",
)


def squared_distance_to(center: Sequence[float]) -> str:
    """Return SQL for the squared Euclidean distance from a row's scaled features to `center`."""
    diffs = (
        f"({name} - {double(coordinate)})"
        for name, coordinate in zip(SCALED_FEATURES, center, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def score_features(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Add the scaled features, the nearest cluster as `prediction` and the `squared_distance` to it.

    Ties go to the lowest cluster id. A row with no finite distance to any centre gets a null prediction.
    """
    distance_cols = [
        f"_distance_{cluster_id}" for cluster_id in range(len(model.centers))
    ]
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster_id}"
        for cluster_id, name in enumerate(distance_cols)
    )
    return (
        model.scaler.transform(features)
        .selectExpr(
            "*",
            *(
                f"{squared_distance_to(c)} AS {name}"
                for c, name in zip(model.centers, distance_cols)
            ),
        )
        .selectExpr(
            "*", f"least({', '.join(distance_cols)}, double('inf')) AS squared_distance"
        )
        .selectExpr(
            "*",
            f"CASE squared_distance WHEN double('inf') THEN NULL {when_clauses} END AS prediction",
        )
        .drop(*distance_cols)
    )


def assign_clusters(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Run `score_features` and rename `prediction` to `cluster_id`, the name used in reports."""
    return score_features(features, model).withColumnRenamed("prediction", "cluster_id")


def segment_name(cluster_col: str, names: Mapping[int, str] = DEFAULT_NAMES) -> Column:
    """Map a column of cluster ids to segment names. Unmapped and null ids become 'Unknown'."""
    name_exprs = (
        F.when(F.col(cluster_col) == cluster_id, name)
        for cluster_id, name in names.items()
    )
    return F.coalesce(*name_exprs, F.lit(UNKNOWN))


def segments_from_predictions(
    predictions: DataFrame,
    features: DataFrame,
    names: Mapping[int, str] = DEFAULT_NAMES,
) -> DataFrame:
    """Build the segments table from stored predictions, casting ids that may have been read as strings."""
    assignments_df = predictions.selectExpr(
        "CAST(customer_id AS bigint) AS customer_id",
        "CAST(prediction AS int) AS cluster_id",
    )
    return _select_published_columns(
        assignments_df.join(features, "customer_id"), names
    )


def segment_customers(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Build the segments table by scoring the features directly, which avoids a join."""
    return _select_published_columns(assign_clusters(features, model), model.names)


def _select_published_columns(
    scored_df: DataFrame, names: Mapping[int, str]
) -> DataFrame:
    segment_col = segment_name("cluster_id", names).alias("customer_segment")
    return scored_df.select(
        "customer_id", "cluster_id", segment_col, *PUBLISHED_FEATURES
    )
