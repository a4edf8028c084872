"""Diagnostics for the segmentation model. `assignments` is the result of `scoring.assign_clusters`."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_decimal, exact_mean
from tillhouse.scratch import materialize
from tillhouse.segmentation import kmeans
from tillhouse.segmentation.features import (
    FEATURES,
    SCALED_FEATURES,
    Scaler,
    double,
    feature_statistics,
)
from tillhouse.segmentation.model import SegmentModel
from tillhouse.segmentation.scoring import squared_distance_to
from tillhouse.session import create_small_df


def cluster_means(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and the decimal means of its unscaled features. Nulls are ignored, not imputed."""
    means = (
        exact_mean(F.sum(to_decimal(name)), F.count(name)).alias(f"mean_{name}")
        for name in FEATURES
    )
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("customers"), *means
    )


def cluster_profile(assignments: DataFrame) -> DataFrame:
    """Return `cluster_means` rounded half-even to two decimal places, ordered by cluster id."""
    rounded = (
        f"CAST(bround(mean_{name}, 2) AS double) AS mean_{name}" for name in FEATURES
    )
    return (
        cluster_means(assignments)
        .selectExpr("cluster_id", "customers", *rounded)
        .orderBy("cluster_id")
    )


def cluster_inertia(assignments: DataFrame, model: SegmentModel) -> DataFrame:
    """Sum the squared distances to the model's centers, overall and per cluster, including empty clusters."""
    return _cluster_sums(
        assignments, "squared_distance", range(len(model.centers))
    ).selectExpr(
        "cluster_id",
        "customers",
        "total AS cluster_inertia",
        "try_divide(total, customers) AS mean_squared_distance",
        "grand_total AS model_inertia",
    )


def feature_drift(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Compare each feature's mean and standard deviation with the model's, in units of the model's scale."""
    return (
        feature_statistics(features)
        .join(model.to_table(features.sparkSession), "feature")
        .selectExpr(
            "feature",
            "null_count",
            "mean AS current_mean",
            "deviation AS current_deviation",
            "(mean - feature_mean) / feature_scale AS mean_shift",
            "deviation / feature_scale AS scale_ratio",
        )
    )


def feature_quantiles(assignments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per cluster and feature, with a relative rank error of at most `1 / accuracy`."""
    summary_exprs = (
        f"""struct(
            '{name}' AS feature,
            count({name}) AS value_count,
            percentile_approx(CAST({name} AS double), array(0.5, 0.9, 0.99), {accuracy}) AS quantiles)"""
        for name in FEATURES
    )
    return (
        assignments.groupBy("cluster_id")
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr("cluster_id", "inline(summaries)")
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def outliers(assignments: DataFrame, model: SegmentModel, limit: int = 20) -> DataFrame:
    """Return the customers farthest from their cluster center, and the feature contributing most to the distance."""
    rank_window = Window.partitionBy("cluster_id").orderBy(
        F.desc("squared_distance"), "customer_id"
    )
    squared_diffs = (
        f"pow({name} - array({', '.join(map(double, coordinates))})[cluster_id], 2)"
        for name, coordinates in zip(SCALED_FEATURES, zip(*model.centers))
    )
    top_feature = F.element_at(
        F.lit(list(FEATURES)), F.expr("int(array_position(gaps, array_max(gaps)))")
    )
    return (
        assignments.withColumn("outlier_rank", F.row_number().over(rank_window))
        .filter(F.col("outlier_rank") <= limit)
        .selectExpr("*", f"array({', '.join(squared_diffs)}) AS gaps")
        .select(
            "customer_id",
            "cluster_id",
            "outlier_rank",
            "squared_distance",
            top_feature.alias("top_feature"),
        )
    )


def silhouette(assignments: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per cluster and overall, using squared Euclidean distance.

    The result is exact without computing pairwise distances: the mean squared distance from a point to a
    cluster's members is its squared distance to their mean plus their total variance.
    """
    points = materialize(assignments.select("cluster_id", *SCALED_FEATURES)).filter(
        "cluster_id IS NOT NULL"
    )
    cluster_stats = (
        points.groupBy("cluster_id")
        .agg(
            F.count("*").alias("size"),
            F.expr(
                f"array({', '.join(f'avg({name})' for name in SCALED_FEATURES)}) AS mean"
            ),
            F.expr(
                f"{' + '.join(f'var_pop({name})' for name in SCALED_FEATURES)} AS variance"
            ),
        )
        .collect()
    )
    null_double = F.lit(None).cast("double")
    intra_dists = [null_double]
    inter_dists = [null_double]
    for cluster_id, size, mean, variance in cluster_stats:
        distance = F.expr(f"{squared_distance_to(mean)} + {double(variance)}")
        inter_dists.append(F.when(F.col("cluster_id") != cluster_id, distance))
        if size > 1:
            intra_dists.append(
                F.when(
                    F.col("cluster_id") == cluster_id, distance * (size / (size - 1))
                )
            )
    scores = points.select(
        "cluster_id",
        F.coalesce(*intra_dists).alias("a"),
        F.least(null_double, *inter_dists).alias("b"),
    )
    scores = scores.selectExpr(
        "cluster_id", "coalesce(try_divide(b - a, greatest(a, b)), 0) AS width"
    )
    sums = _cluster_sums(
        scores, "width", [row.cluster_id for row in cluster_stats] or [0]
    )
    return sums.filter("customers > 0").selectExpr(
        "cluster_id",
        "customers",
        "total / customers AS mean_silhouette",
        "grand_total / all_customers AS overall_silhouette",
    )


def describe_centers(
    spark: SparkSession, fit: kmeans.Clustering, scaler: Scaler
) -> DataFrame:
    """Return each center's scaled and unscaled coordinates, one row per cluster and feature."""
    rows = (
        (cluster_id, name, coordinate, coordinate * scale + mean, size)
        for cluster_id, (center, size) in enumerate(zip(fit.centers, fit.sizes))
        for name, coordinate, mean, scale in zip(
            FEATURES, center, scaler.means, scaler.scales
        )
    )
    schema = "cluster_id int, feature string, center double, center_unscaled double, customers bigint"
    return create_small_df(spark, rows, schema)


def sweep_cluster_counts(
    features: DataFrame, cluster_counts: Sequence[int] = range(2, 7)
) -> DataFrame:
    """Return the best fit for each cluster count, to show how inertia falls as clusters are added (elbow method)."""
    with kmeans.cache_scaled_points(features, Scaler.fit(features)) as points:
        best_fits = map(
            kmeans.best_of, kmeans.fit_cluster_counts(points, cluster_counts).values()
        )
    rows = (
        (len(fit.centers), cluster_id, center, size, fit.inertia)
        for fit in best_fits
        for cluster_id, (center, size) in enumerate(zip(fit.centers, fit.sizes))
    )
    schema = "cluster_count int, cluster_id int, center array<double>, customers bigint, inertia double"
    return create_small_df(features.sparkSession, rows, schema)


def initialization_stability(
    features: DataFrame, num_clusters: int = kmeans.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return the fit from each random initialization of one training run, and its agreement with the best fit."""
    with kmeans.cache_scaled_points(features, Scaler.fit(features)) as points:
        fits = kmeans.fit_random_starts(points, num_clusters)
        best_fit = kmeans.best_of(fits)
        agreements = kmeans.agreement(points, fits, best_fit)
    rows = (
        (start_no, cluster_id, center, size, fit.inertia, fit is best_fit, agreement)
        for start_no, (fit, agreement) in enumerate(zip(fits, agreements), start=1)
        for cluster_id, (center, size) in enumerate(zip(fit.centers, fit.sizes))
    )
    schema = """start_no int, cluster_id int, center array<double>, customers bigint, inertia double,
        is_best boolean, agreement double"""
    return create_small_df(features.sparkSession, rows, schema)


def _cluster_sums(
    df: DataFrame, value_col: str, cluster_ids: Iterable[int]
) -> DataFrame:
    """Compute the row count and sum of `value_col` for each of `cluster_ids` and overall, in one aggregation."""
    agg_exprs = (
        f"""struct(
            {cluster_id} AS cluster_id,
            count_if(cluster_id = {cluster_id}) AS customers,
            coalesce(sum(IF(cluster_id = {cluster_id}, {value_col}, NULL)), 0) AS total)"""
        for cluster_id in cluster_ids
    )
    return df.selectExpr(
        f"array({', '.join(agg_exprs)}) AS sums",
        "count(*) AS all_customers",
        f"coalesce(sum(IF(cluster_id IS NULL, NULL, {value_col})), 0) AS grand_total",
    ).selectExpr("inline(sums)", "all_customers", "grand_total")
