"""Tests for segment model persistence and customer scoring."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.small_shop import SPEND_MODEL
from tests.support import assert_rows_equal, create_features_df
from tillhouse.errors import InvalidModelError
from tillhouse.plans.segments import ScoringReport, run_scoring
from tillhouse.segmentation import diagnostics
from tillhouse.segmentation.features import SCALED_FEATURES, Scaler
from tillhouse.segmentation.model import (
    SegmentModel,
    load_model,
    name_clusters_by_spend,
    save_model,
)
from tillhouse.segmentation.scoring import (
    assign_clusters,
    score_features,
    segments_from_predictions,
)
from tillhouse.session import create_small_df


def create_spend_features_df(spark, *amounts):
    return create_features_df(
        spark, [(None, 0, 0, amount, 0, None, None) for amount in amounts]
    )


def test_scoring_breaks_ties_by_lowest_cluster_id_and_treats_missing_values_as_zero(
    spark,
):
    scored_df = score_features(
        create_spend_features_df(spark, 150, 151, -7.5, -8, None, math.nan), SPEND_MODEL
    )
    assert_rows_equal(
        scored_df.select("customer_id", "prediction", "squared_distance"),
        [
            (0, 0, 22500.0),
            (1, 1, 22201.0),
            (2, 0, 56.25),
            (3, 2, 49.0),
            (4, 0, 0.0),
            (5, 0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("amounts", "report"),
    [((1, math.inf, 400), ScoringReport(2, 1)), ((), ScoringReport(0, 0))],
)
def test_scoring_counts_unscorable_rows_without_failing(
    spark, warehouse, amounts, report
):
    warehouse.features.replace(create_spend_features_df(spark, *amounts))
    assert run_scoring(warehouse, SPEND_MODEL) == report
    assert warehouse.segments.read().count() == report.scored


def test_predictions_with_string_customer_ids_map_to_segment_names(spark):
    predictions = create_small_df(
        spark,
        zip("012349", [0, 1, 2, 3, None, 1]),
        "customer_id string, prediction int",
    )
    segments = segments_from_predictions(
        predictions, create_spend_features_df(spark, *range(6))
    )
    expected_names = [
        "Regular Customers",
        "High-Value Customers",
        "Emerging Customers",
        "Unknown",
        "Unknown",
    ]
    assert_rows_equal(
        segments.select("customer_id", "customer_segment"), enumerate(expected_names)
    )


def test_clusters_are_named_by_spend_with_ties_broken_by_lowest_id():
    assert name_clusters_by_spend({0: 5, 1: 9, 2: 9}) == {
        1: "High-Value Customers",
        2: "Regular Customers",
        0: "Emerging Customers",
    }


def test_model_round_trips_and_latest_version_is_loaded(spark, tmp_path):
    newer_model = replace(
        SPEND_MODEL,
        scaler=Scaler((0.1,) * 7, (1 / 3,) * 7),
        names={0: "a", 1: "b", 2: "c"},
    )
    for model in (SPEND_MODEL, newer_model):
        save_model(spark, model, str(tmp_path))
        assert load_model(spark, str(tmp_path)) == model
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="no model folder"):
        save_model(spark, SPEND_MODEL, "")


def test_model_built_from_numpy_arrays_round_trips(spark, tmp_path):
    save_model(
        spark,
        SegmentModel(Scaler(np.zeros(7), np.ones(7)), np.array(SPEND_MODEL.centers)),
        str(tmp_path),
    )
    assert load_model(spark, str(tmp_path)) == SPEND_MODEL


@pytest.mark.parametrize(
    ("column", "damaged"),
    [
        ("feature", "IF(feature = 'age', 'years', feature)"),
        ("feature", "IF(feature = 'age', 'total_units', feature)"),
        ("feature_scale", "0D"),
        ("feature_mean", "double('nan')"),
        ("center_1", "double('inf')"),
        ("center_2", "CAST(NULL AS double)"),
    ],
)
def test_invalid_model_is_rejected(spark, column, damaged):
    with pytest.raises(InvalidModelError):
        SegmentModel.from_table(
            SPEND_MODEL.to_table(spark).withColumn(column, F.expr(damaged))
        )


@pytest.mark.parametrize("customers", [1, 3])
def test_constant_feature_scales_to_zero(spark, customers):
    features = create_features_df(
        spark, [(0.1, None, 3, 1e9 + 0.1, -7, 0, 0)] * customers
    )
    scaler = Scaler.fit(features)
    assert scaler.scales == (1.0,) * 7
    assert_rows_equal(
        scaler.transform(features).select(*SCALED_FEATURES), [(0.0,) * 7] * customers
    )


def test_cluster_means_skip_nulls_and_round_half_to_even(spark):
    features = create_features_df(
        spark, [(20, 0, 0, 0.02, 0.03, None, 0), (None, 0, 0, 0.03, 0.04, None, 0)]
    )
    profile = diagnostics.cluster_profile(assign_clusters(features, SPEND_MODEL))
    assert_rows_equal(profile, [(0, 2, 20.0, 0.0, 0.0, 0.02, 0.04, None, 0.0)])


def test_empty_cluster_has_zero_inertia_and_null_mean(spark):
    inertia = diagnostics.cluster_inertia(
        assign_clusters(create_spend_features_df(spark, 1, 3, 302), SPEND_MODEL),
        SPEND_MODEL,
    )
    assert_rows_equal(
        inertia,
        [(0, 2, 10.0, 5.0, 14.0), (1, 1, 4.0, 4.0, 14.0), (2, 0, 0.0, None, 14.0)],
    )


def test_silhouette_matches_pairwise_reference(spark):
    rng = random.Random(4)
    vectors = [[rng.uniform(0, 9) for _ in range(7)] for _ in range(40)]
    for vector in vectors[:15]:
        vector[3] += 300
    vectors += [vectors[0], vectors[20], [0, 0, 0, -40, 0, 0, 0]]

    points = np.array(vectors)
    labels = (
        np.square(points[:, None] - np.array(SPEND_MODEL.centers))
        .sum(axis=2)
        .argmin(axis=1)
    )
    scores = np.zeros(len(points))
    for i, distances in enumerate(np.square(points[:, None] - points).sum(axis=2)):
        if (same_cluster := labels == labels[i]).sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == other_cluster].mean()
                for other_cluster in range(3)
                if other_cluster != labels[i]
            )
            scores[i] = (b - a) / max(a, b)
    assert_rows_equal(
        diagnostics.silhouette(
            assign_clusters(create_features_df(spark, vectors), SPEND_MODEL)
        ),
        [
            (k, int((labels == k).sum()), scores[labels == k].mean(), scores.mean())
            for k in range(3)
        ],
    )
