"""Incrementally updated tables, and the transformations that turn raw batches into their updates."""

from pyspark.sql import DataFrame, SparkSession

from stormwarden.operators import moments
from stormwarden.operators.cleaning import (
    IS_VALID_READING,
    clean_readings,
    clean_reports,
    conform_readings,
    parse_readings,
)
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import Lookup
from stormwarden.operators.markov import with_state_forecast
from stormwarden.operators.panel import CELL_KEYS, count_monthly_incidents
from stormwarden.operators.scores import get_latest_entries, parse_score_log
from stormwarden.operators.weather import (
    MONTHLY_KEYS,
    flag_anomalies,
    compute_monthly_moments,
)
from stormwarden.sources.portal import parse_responses
from stormwarden.streaming.keyed_table import KeyedTable

_RISK_STATE_KEYS = ("model_name", "entity")


def open_monthly_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Open the table of moments per variable, entity and month. ``n_added`` counts readings in the row's last batch."""
    schema = (
        "variable string, entity string, period date, n bigint, total double, m2 double, min double, max double,"
        " n_added bigint"
    )

    def combine(partials_df: DataFrame) -> DataFrame:
        return moments.merge_moments(
            partials_df, MONTHLY_KEYS, n_added="sum(if(is_new, n_added, 0))"
        )

    return KeyedTable(
        spark, table_dir, schema, MONTHLY_KEYS, combine, prune_by="period"
    )


def monthly_changes(readings: DataFrame) -> DataFrame:
    """Aggregate raw readings into updates for the monthly table (see :func:`open_monthly_table`)."""
    return extend(
        compute_monthly_moments(readings).filter("entity IS NOT NULL"), n_added="n"
    )


def open_label_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Open the table of incident count, total severity and latest publication time per entity and month."""
    schema = "entity string, period date, n_incidents bigint, total_severity double, last_published_at timestamp_ntz"

    def combine(partials_df: DataFrame) -> DataFrame:
        return aggregate(
            partials_df,
            CELL_KEYS,
            n_incidents="sum(n_incidents)",
            total_severity="sum(total_severity)",
            last_published_at="max(last_published_at)",
        )

    return KeyedTable(spark, table_dir, schema, CELL_KEYS, combine, prune_by="period")


def label_changes(reports: DataFrame) -> DataFrame:
    """Aggregate raw incident reports into updates for the label table (see :func:`open_label_table`)."""
    incidents_df = clean_reports(reports, keep=["published_at"]).filter(
        "ts IS NOT NULL"
    )
    return count_monthly_incidents(
        incidents_df,
        total_severity="sum(severity)",
        last_published_at="max(published_at)",
    )


def open_risk_state_table(
    spark: SparkSession, table_dir: str, chains: Lookup
) -> KeyedTable:
    """Open the table of the latest score, risk state and forecast per entity and model with a Markov chain."""
    schema = (
        "model_name string, entity string, period date, scored_at timestamp_ntz, score_id bigint, fold string,"
        " probability double, state string, p_high_next double"
    )

    def combine(entries: DataFrame) -> DataFrame:
        return with_state_forecast(
            get_latest_entries(entries, _RISK_STATE_KEYS), chains, "probability"
        ).drop("lower", "upper")

    return KeyedTable(spark, table_dir, schema, _RISK_STATE_KEYS, combine)


def board_changes(log: DataFrame) -> DataFrame:
    """Return a batch's latest score per model and entity as candidate updates (see :func:`open_risk_state_table`)."""
    return get_latest_entries(parse_score_log(log), _RISK_STATE_KEYS)


def parse_portal_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into cleaned readings, plus one row flagged ``failed`` for each malformed response.

    Both row types go to the same sink, so each payload is parsed once and its result is committed atomically.
    """
    passthrough_columns = ("failed", "response_id", "dataset")
    flagged_df = extend(parse_responses(responses), failed="records IS NULL")
    parsed_df = parse_readings(
        flagged_df.selectExpr(*passthrough_columns, "inline_outer(records)")
    )
    return conform_readings(
        parsed_df.filter(f"failed OR {IS_VALID_READING}"), passthrough_columns
    )


def filter_anomalous_readings(
    readings: DataFrame, baseline: Lookup, z_threshold: float
) -> DataFrame:
    """Clean raw readings and return those more than ``z_threshold`` standard deviations from a fixed baseline."""
    flagged_df = flag_anomalies(
        clean_readings(readings, keep=["variable", "published_at"]),
        baseline,
        z_threshold,
    )
    return flagged_df.filter("is_anomaly").selectExpr(
        "variable",
        "station",
        "ts",
        "entity",
        "published_at",
        "value",
        "entity_mean AS baseline_mean",
        "entity_std AS baseline_std",
        "z",
    )
