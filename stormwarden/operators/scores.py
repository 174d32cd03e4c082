"""Operators for the append-only model score log, which may hold duplicates, corrections and out-of-order entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormwarden.functions.risk import valid_probability
from stormwarden.functions.sql import month_start
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.panel import count_monthly_incidents

MODEL_KEYS = ("model_name",)
SCORE_KEYS = ("model_name", "entity", "period")

# Deduplication keeps the entry that sorts last by these columns.
_RECENCY_ORDER = ("period", "scored_at", "score_id")


def parse_score_log(score_log: DataFrame) -> DataFrame:
    """Rename ``score_month`` to ``period`` and set the probability of failed runs to null."""
    return extend(
        score_log.withColumnRenamed("score_month", "period"),
        probability=valid_probability("probability"),
    )


def get_latest_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest entry per key. Map-side aggregation keeps heavily duplicated keys cheap to shuffle."""
    fields = [
        name for name in (*_RECENCY_ORDER, "fold", "probability") if name not in keys
    ]
    return aggregate(
        entries, keys, latest=f"max(struct({', '.join(fields)}))"
    ).selectExpr(*keys, "latest.*")


def get_current_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest ``fold`` and ``probability`` per model, entity and period, even if the latest run failed."""
    return get_latest_entries(parse_score_log(score_log), SCORE_KEYS).select(
        *SCORE_KEYS, "fold", "probability"
    )


def with_labels(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the entity had an incident in the calendar month of the period."""
    incident_counts = count_monthly_incidents(incidents).withColumnRenamed(
        "period", "_month"
    )
    joined = extend(scores, _month=month_start("period")).join(
        incident_counts, ["entity", "_month"], "left"
    )
    return joined.selectExpr(*scores.columns, "int(n_incidents IS NOT NULL) AS label")
