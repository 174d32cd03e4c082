"""Jobs that bin logged scores into low, medium and high risk states and model the transitions between them."""

from pyspark.sql import DataFrame, SparkSession

from stormwarden.config import DEFAULTS, RISK_STATES, Settings
from stormwarden.operators import markov
from stormwarden.operators.distributions import approximate_percentiles
from stormwarden.operators.frames import aggregate
from stormwarden.operators.joins import Lookup
from stormwarden.operators.scores import MODEL_KEYS
from stormwarden.plans.study import load_scores
from stormwarden.sources.storage import materialize

_TRAIN_FOLD_FILTER = "fold = 'train'"
_STATE_PROBABILITY_COLUMNS = tuple(f"p_{state}" for state in RISK_STATES)
_FORECAST_MONTHS = 3
_CUT_POINT_RANK_ERROR = 0.001


def fit_markov_chains(scores: DataFrame, settings: Settings) -> DataFrame:
    """Fit each logged model's cut points and transitions on the training fold of its materialized scores."""
    return markov.fit_chains(
        scores.filter(_TRAIN_FOLD_FILTER), MODEL_KEYS, settings.alerting
    )


def state_thresholds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the two exact cut points that divide each model's training scores into low, medium and high risk."""
    return markov.cut_points(
        load_scores(spark, data_dir).filter(_TRAIN_FOLD_FILTER),
        MODEL_KEYS,
        settings.alerting,
    )


def approx_state_thresholds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate each model's two cut points without sorting its scores, within a relative rank error of 0.001."""
    train_scores = load_scores(spark, data_dir).filter(_TRAIN_FOLD_FILTER)
    quantiles = markov.cut_quantiles(settings.alerting)
    return approximate_percentiles(
        train_scores, MODEL_KEYS, "probability", quantiles, _CUT_POINT_RANK_ERROR
    )


def assign_states(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a low, medium or high risk state to every scored municipality-month."""
    scores = materialize(load_scores(spark, data_dir))
    cut_points = markov.cut_points(
        scores.filter(_TRAIN_FOLD_FILTER), MODEL_KEYS, settings.alerting
    )
    return markov.with_states(scores, cut_points, MODEL_KEYS).drop("lower", "upper")


def markov_risk_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each model's risk state transition probabilities and stationary distribution."""
    train_scores = materialize(load_scores(spark, data_dir).filter(_TRAIN_FOLD_FILTER))
    return markov.unpivot_transitions(
        fit_markov_chains(train_scores, settings), MODEL_KEYS
    )


def state_forecast(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each municipality's risk state probabilities for its latest month and each of the next three."""
    scores = materialize(load_scores(spark, data_dir))
    chains = Lookup(fit_markov_chains(scores, settings), MODEL_KEYS)
    latest_scores = aggregate(
        scores,
        [*MODEL_KEYS, "entity"],
        period="max(period)",
        probability="max_by(probability, period)",
    )
    forecast_lookup = Lookup(
        markov.forecast_states(chains.table, MODEL_KEYS, _FORECAST_MONTHS),
        [*MODEL_KEYS, "state"],
    )
    forecast = forecast_lookup.attach(
        markov.with_state_forecast(latest_scores, chains, "probability")
    )
    return forecast.select(
        *MODEL_KEYS,
        "entity",
        "steps_ahead",
        "period",
        "state",
        *_STATE_PROBABILITY_COLUMNS,
    )


def stationary_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each municipality's stationary distribution over risk states from its own training history."""
    states = assign_states(spark, data_dir, settings=settings).filter(
        _TRAIN_FOLD_FILTER
    )
    chains = markov.estimate_chains(states, [*MODEL_KEYS, "entity"])
    return markov.with_stationary_distribution(chains).select(
        *MODEL_KEYS, "entity", "n_pairs", *_STATE_PROBABILITY_COLUMNS
    )
