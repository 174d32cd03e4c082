"""Tests for classification and forecast metrics, using cases that can be verified by hand."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pytest import approx

from stormwarden.operators import metrics
from stormwarden.operators.frames import create_local_frame
from tests.support import collect_sorted_tuples


def make_scores_df(spark, **models):
    rows = [
        (name, p, label)
        for name, (probs, labels) in models.items()
        for p, label in zip(probs, labels)
    ]
    return create_local_frame(
        spark, rows, "model string, probability double, label int"
    )


def collect_ranking_metrics(df):
    metrics_df = metrics.ranking_quality(
        metrics.cumulative_class_counts(df, ["model"]), ["model"]
    )
    return {
        row.model: (row.average_precision, row.roc_auc) for row in metrics_df.collect()
    }


def test_average_precision_and_roc_auc(spark):
    df = make_scores_df(
        spark,
        plain=([0.1, 0.4, 0.35, 0.8, None], [0, 0, 1, 1, 1]),
        tied=([0.5] * 4, [1, 0, 0, 0]),
        no_positives=([0.2, 0.7], [0, 0]),
        no_negatives=([0.2, 0.7], [1, 1]),
    )
    expected = {
        "plain": approx((5 / 6, 0.75)),
        "tied": (0.25, 0.5),
        "no_positives": (0, 0),
        "no_negatives": (1, 0),
    }
    assert collect_ranking_metrics(df) == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_roc_auc_matches_mllib(spark):
    rng = np.random.default_rng(5)
    probabilities = rng.random(2000).round(2)
    df = make_scores_df(
        spark,
        m=(
            probabilities.tolist(),
            (rng.random(2000) < probabilities).astype(int).tolist(),
        ),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    assert collect_ranking_metrics(df)["m"][1] == approx(
        evaluator.evaluate(df), abs=1e-12
    )


@pytest.mark.parametrize("steps", [100, 200])
def test_threshold_sweep_is_exact_at_boundaries(spark, steps):
    thresholds = [0.01 + 0.98 * step / (steps - 1) for step in range(steps - 1)] + [
        0.99
    ]
    probabilities = [
        0.0,
        1.0,
        *thresholds,
        *(math.nextafter(t, toward) for t in thresholds for toward in (0, 1)),
    ]
    sweep_df = metrics.threshold_sweep(
        make_scores_df(spark, m=(probabilities, [1] * len(probabilities))),
        ["model"],
        steps,
    )
    expected = [
        (step, t, sum(p >= t for p in probabilities))
        for step, t in enumerate(thresholds)
    ]
    assert collect_sorted_tuples(sweep_df, "step", "threshold", "tp") == expected


def test_select_best_threshold_breaks_ties_by_lowest_threshold(spark):
    df = make_scores_df(
        spark, separable=([0.2, 0.8], [0, 1]), hopeless=([0.2, 0.8], [0, 0])
    )
    best_df = metrics.select_best_threshold(
        metrics.threshold_sweep(df, ["model"]), ["model"]
    )
    assert collect_sorted_tuples(best_df, "model", "step", "f1") == [
        ("hopeless", 0, 0.0),
        ("separable", 39, 1.0),
    ]


def test_class_report_includes_class_with_zero_support(spark):
    confusion_df = create_local_frame(
        spark, [(0, 1, 0, 3)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    assert collect_sorted_tuples(metrics.class_report(confusion_df, [])) == [
        ("macro", 0.5, 0.375, approx(3 / 7), 4, 0.75),
        ("negative", 1.0, 0.75, approx(6 / 7), 4, 0.75),
        ("positive", 0.0, 0.0, 0.0, 0, 0.75),
        ("weighted", 1.0, 0.75, approx(6 / 7), 4, 0.75),
    ]


def test_forecast_errors(spark):
    rows = [
        ("varied", 2.0, 1.0),
        ("varied", 0.0, 3.0),
        ("hit", 5.0, 5.0),
        ("missed", 5.0, 5.0),
        ("missed", 7.0, 5.0),
    ]
    forecasts_df = create_local_frame(
        spark, rows, "k string, forecast double, target_value double"
    )
    assert collect_sorted_tuples(
        metrics.forecast_errors(forecasts_df, ["k"], "forecast")
    ) == [
        ("hit", 1, 0.0, 0.0, 1.0),
        ("missed", 2, 1.0, approx(2**0.5), 0.0),
        ("varied", 2, 2.0, approx(5**0.5), -4.0),
    ]
