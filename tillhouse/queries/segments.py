"""Queries for customer features, the segmentation model and the published segments."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import marts
from tillhouse.plans.daily import run_daily
from tillhouse.plans.exchange import control_totals
from tillhouse.plans.segments import (
    run_refinement,
    run_scoring,
    run_training,
    write_predictions,
)
from tillhouse.queries.shop import QueryContext
from tillhouse.reports import segments
from tillhouse.schemas import FEEDS, PRODUCTS
from tillhouse.scratch import materialize
from tillhouse.segmentation import diagnostics
from tillhouse.segmentation.features import (
    SCALED_FEATURES,
    Scaler,
    customer_features,
    scoring_input,
)
from tillhouse.segmentation.model import load_model
from tillhouse.segmentation.scoring import assign_clusters, segment_customers


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline, from CSV files through the merge and marts, and return the published segments."""
    ctx = QueryContext(spark, data_dir)
    ctx.restore_facts()
    ctx.deliver_for_load(*FEEDS)
    run_daily(ctx.warehouse, ctx.process_date + timedelta(days=1), ctx.model_dir)
    return ctx.warehouse.segments.read()


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two daily runs, a week apart, to one new database and return the control totals after each."""
    ctx = QueryContext(spark, data_dir)
    database = f"shop_{uuid.uuid4().hex}"
    ctx.restore_facts()
    ctx.deliver(*FEEDS)
    totals = []
    for day in (ctx.process_date, ctx.process_date + timedelta(weeks=1)):
        run_daily(
            ctx.warehouse, day + timedelta(days=1), ctx.model_dir, publish_to=database
        )
        totals.append(
            materialize(
                control_totals(spark, database).select(
                    F.lit(day).alias("process_date"), "*"
                )
            )
        )
    return DataFrame.union(*totals)


def customer_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the feature table used for training and scoring (seven features per customer)."""
    return _stored_features(QueryContext(spark, data_dir))


def customer_tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with lifetime measured from signup, so it is also defined for customers without orders."""
    ctx = QueryContext(spark, data_dir)
    return customer_features(
        marts.customer_360(ctx.facts(), ctx.customers()),
        ctx.process_date,
        lifetime="tenure",
    )


def segmentation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the scoring input with one null-free feature array per customer."""
    ctx = QueryContext(spark, data_dir)
    ctx.warehouse.scoring_input.replace(scoring_input(ctx.features()))
    return ctx.warehouse.scoring_input.read()


def features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features to zero mean and unit variance, as in training."""
    features_df = customer_ml_features(spark, data_dir)
    return (
        Scaler.fit(features_df)
        .transform(features_df)
        .select("customer_id", *SCALED_FEATURES)
    )


def customer_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the predictions table with each customer's nearest cluster in the deployed model."""
    ctx = QueryContext(spark, data_dir)
    write_predictions(ctx.warehouse, ctx.features(), ctx.model)
    return ctx.warehouse.predictions.read()


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the deployed model and publish each customer's segment label and main features."""
    ctx = QueryContext(spark, data_dir)
    _stored_features(ctx)
    run_scoring(ctx.warehouse, ctx.model)
    return ctx.warehouse.segments.read()


def segment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a three-segment model; return each customer's cluster and squared distance to its centroid."""
    ctx = QueryContext(spark, data_dir)
    features_df = _stored_features(ctx)
    model = run_training(features_df, ctx.new_model_dir).model
    return assign_clusters(features_df, model).select(
        "customer_id", "cluster_id", "squared_distance"
    )


def segment_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model; return each cluster's label, size and feature means, and the inertia."""
    ctx = QueryContext(spark, data_dir)
    return run_training(_stored_features(ctx), ctx.new_model_dir).to_table(spark)


def segment_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then return its scaler and centroids."""
    ctx = QueryContext(spark, data_dir)
    run_training(_stored_features(ctx), ctx.new_model_dir)
    return load_model(spark, ctx.new_model_dir).to_table(spark)


def retrain_and_resegment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after merging all files, and publish segments labeled by mean spend."""
    ctx = QueryContext(spark, data_dir)
    ctx.warehouse.features.replace(ctx.caught_up_features())
    run_training(ctx.warehouse.features.read(), ctx.new_model_dir)
    run_scoring(ctx.warehouse, load_model(spark, ctx.new_model_dir))
    return ctx.warehouse.segments.read()


def segment_model_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the deployed model with its centroids refitted to current customers; return the centroids."""
    ctx = QueryContext(spark, data_dir)
    fit_result = run_refinement(_stored_features(ctx), ctx.model, ctx.new_model_dir)
    return diagnostics.describe_centers(spark, fit_result, ctx.model.scaler)


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best fit for each k from 2 to 6, to evaluate the choice of three segments."""
    return diagnostics.sweep_cluster_counts(customer_ml_features(spark, data_dir))


def segment_start_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten random initializations of a training run to show how stable the segments are."""
    return diagnostics.initialization_stability(customer_ml_features(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and feature means for each cluster in the deployed model."""
    return diagnostics.cluster_profile(
        QueryContext(spark, data_dir).assigned_customers()
    )


def deployed_model_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's inertia on current customers, per cluster and overall."""
    ctx = QueryContext(spark, data_dir)
    return diagnostics.cluster_inertia(ctx.assigned_customers(), ctx.model)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current feature means and standard deviations with the deployed model's, to decide when to retrain."""
    ctx = QueryContext(spark, data_dir)
    return diagnostics.feature_drift(ctx.features(), ctx.model)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of every feature per segment."""
    return diagnostics.feature_quantiles(
        QueryContext(spark, data_dir).assigned_customers()
    )


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 outlier customers per segment, each with the feature that deviates most."""
    ctx = QueryContext(spark, data_dir)
    return diagnostics.outliers(ctx.assigned_customers(), ctx.model)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separation of the deployed segments using the silhouette score over all customers."""
    return diagnostics.silhouette(QueryContext(spark, data_dir).assigned_customers())


def monthly_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment at the start of each month of the past year."""
    ctx = QueryContext(spark, data_dir)
    return segments.monthly_history(
        ctx.facts(), ctx.customers(), ctx.model, ctx.process_date
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how customers move between segments after loading all order files and a newer snapshot."""
    ctx = QueryContext(spark, data_dir)
    before_df = segment_customers(ctx.features(), ctx.model)
    return segments.migration(
        before_df, segment_customers(ctx.caught_up_features(), ctx.model)
    )


def segment_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, sales, discounts and profit by segment and product category."""
    ctx = QueryContext(spark, data_dir)
    segments_df = materialize(
        segment_customers(ctx.features(), ctx.model).select(
            "customer_id", "customer_segment"
        )
    )
    return segments.category_sales(
        ctx.facts(), segments_df, *ctx.stored_dimensions(PRODUCTS)
    )


def _stored_features(ctx: QueryContext) -> DataFrame:
    ctx.warehouse.features.replace(ctx.features())
    return ctx.warehouse.features.read()
