"""Test posterior probabilities, alert scores and alert levels."""

from pytest import approx

from stormwarden.config import AlertConfig
from stormwarden.functions import risk
from stormwarden.operators.frames import create_local_frame

NAN = float("nan")


def evaluate_expression(spark, expression, cases):
    df = create_local_frame(
        spark, cases, ", ".join(f"{name} double" for name in "abc"[: len(cases[0])])
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_posterior_equals_input_probability_without_positive_evidence(spark):
    cases = [
        (0.9, None, None),
        (0.5, -3.0, NAN),
        (0.1, 0.0, 0.0),
        (0.0, 9.0, 9.0),
        (1.0, NAN, -1.0),
    ]
    actual = evaluate_expression(
        spark, risk.posterior_probability("a", "b", "c", AlertConfig()), cases
    )
    assert actual == approx([case[0] for case in cases], abs=1e-7)
    assert max(actual) <= 1


def test_evidence_multiplies_odds(spark):
    cases = [
        (0.5, 5.0, 0.0),
        (0.5, 0.0, 2.0),
        (0.5, 5.0, 2.0),
        (None, 5.0, 2.0),
        (NAN, 5.0, 2.0),
    ]
    actual = evaluate_expression(
        spark, risk.posterior_probability("a", "b", "c", AlertConfig()), cases
    )
    assert actual == [approx(7 / 11), approx(6 / 11), approx(21 / 31), None, None]


def test_prior_odds_ratio_corrects_for_class_rebalancing(spark):
    posterior_expr = risk.posterior_probability(
        "a", "b", "c", AlertConfig(prior_odds_ratio=0.05 / 0.95)
    )
    assert evaluate_expression(spark, posterior_expr, [(0.5, 0.0, 0.0)]) == [
        approx(0.05)
    ]


def test_alert_score_applies_default_weights(spark):
    assert evaluate_expression(
        spark, risk.alert_score("a", "b", AlertConfig()), [(1.0, 0.0), (0.0, 1.0)]
    ) == [0.7, 0.3]


def test_alert_thresholds_are_inclusive_and_missing_scores_map_to_none(spark):
    expected = {
        0.6: "red",
        0.5: "red",
        0.35: "orange",
        0.25: "orange",
        0.15: "yellow",
        0.1: "yellow",
    }
    expected |= dict.fromkeys([0.05, -1.0, NAN, None], "none")
    assert evaluate_expression(
        spark, risk.alert_level("a", AlertConfig()), [(x,) for x in expected]
    ) == list(expected.values())
