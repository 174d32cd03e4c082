"""Jobs that incrementally update stored tables as data arrives.

Each job ingests the data that has arrived since the last run with the same ``output_dir`` and returns the updated
table, so it can be scheduled as often as needed and stopped at any time. Without an ``output_dir`` it starts with no
state in a scratch directory. ``settings.streaming`` can limit the batch size or keep a stream running.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormwarden.config import DEFAULTS, Settings
from stormwarden.functions.sql import literal
from stormwarden.operators import moments, weather
from stormwarden.operators.frames import extend
from stormwarden.operators.joins import Lookup
from stormwarden.operators.scores import MODEL_KEYS, SCORE_KEYS
from stormwarden.plans.risk_states import fit_markov_chains
from stormwarden.plans.study import load_scores
from stormwarden.sources.storage import OutputTables, materialize, new_scratch_path
from stormwarden.sources.tables import (
    list_reading_files,
    read_readings,
    stream_readings,
    stream_table,
)
from stormwarden.streaming import tables
from stormwarden.streaming.deliveries import IncrementalFileLoader
from stormwarden.streaming.sinks import append_stream, read_appended_rows, upsert_stream


def _resolve_outputs(spark: SparkSession, output_dir: str | None) -> OutputTables:
    return OutputTables(spark, str(output_dir or new_scratch_path(spark)))


def _published_before_expr(day: date) -> str:
    return f"published_at < TIMESTAMP_NTZ'{day.isoformat()}'"


def stream_portal_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest portal responses and return all clean readings. Failed responses go to the ``failed=true`` partition."""
    output_path = _resolve_outputs(spark, output_dir).path("portal_readings")
    parsed_stream = tables.parse_portal_responses(
        stream_table(spark, data_dir, "portal_responses", settings.streaming)
    )
    append_stream(
        parsed_stream, output_path, settings.streaming, partition_by=["failed"]
    ).awaitTermination()
    return (
        read_appended_rows(parsed_stream, output_path)
        .filter("NOT failed")
        .drop("failed")
    )


def stream_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert statistics per variable, municipality and observation month, including all late-arriving readings."""
    table = tables.open_monthly_table(
        spark, _resolve_outputs(spark, output_dir).path("streamed_monthly")
    )
    readings = stream_readings(spark, data_dir, settings.streaming).select(
        *weather.SUMMARY_INPUT_COLUMNS
    )
    upsert_stream(
        readings, tables.monthly_changes, table, settings.streaming
    ).awaitTermination()
    return weather.compute_local_statistics(table.read())


def stream_anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2024, 1, 1),
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return anomalous readings published on or after ``since``.

    Each municipality's baseline is computed from its readings published before that date. The first run persists
    the baseline in the output directory, so later runs do not rescan the history.
    """
    outputs = _resolve_outputs(spark, output_dir)
    history = read_readings(spark, data_dir).filter(_published_before_expr(since))
    baselines = weather.build_baseline_lookup(
        outputs.publish_once(
            f"baseline_before_{since}", lambda: weather.compute_series_moments(history)
        )
    )
    new_readings = stream_readings(spark, data_dir, settings.streaming).filter(
        f"NOT {_published_before_expr(since)}"
    )
    anomalies = tables.filter_anomalous_readings(
        new_readings, baselines, settings.anomaly_z
    )
    output_path = outputs.path(f"extreme_since_{since}")
    append_stream(anomalies, output_path, settings.streaming).awaitTermination()
    return read_appended_rows(anomalies, output_path)


def stream_incident_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the incident count and severity per municipality and month, including all late-arriving reports."""
    table = tables.open_label_table(
        spark, _resolve_outputs(spark, output_dir).path("incident_labels")
    )
    reports = stream_table(spark, data_dir, "incident_reports", settings.streaming)
    upsert_stream(
        reports.drop("remarks"), tables.label_changes, table, settings.streaming
    ).awaitTermination()
    return table.read().drop("delivery")


def stream_risk_states(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest score, risk state and next-month probability of high risk per model and municipality.

    The first run fits the cut points and transitions from the full score log and persists them as ``risk_chains``.
    """
    outputs = _resolve_outputs(spark, output_dir)

    def fit_chains() -> DataFrame:
        return fit_markov_chains(materialize(load_scores(spark, data_dir)), settings)

    chains = Lookup(outputs.publish_once("risk_chains", fit_chains), MODEL_KEYS)
    table = tables.open_risk_state_table(spark, outputs.path("risk_board"), chains)
    scores = stream_table(spark, data_dir, "model_scores", settings.streaming)
    upsert_stream(
        scores, tables.board_changes, table, settings.streaming
    ).awaitTermination()
    return table.read().select(
        *SCORE_KEYS, "score_id", "probability", "state", "p_high_next"
    )


def refresh_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2025, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the reading files that have arrived since the last run into the stored monthly statistics.

    Previously merged files are not read again. The first run backfills the readings published before ``since``
    and treats the rest as its incremental batch. Returns the table with each row's change status for the latest
    batch. The job is idempotent, so it is safe to rerun or resume.
    """
    table = tables.open_monthly_table(
        spark, _resolve_outputs(spark, output_dir).path("monthly_refreshed")
    )
    IncrementalFileLoader(table).take_in(
        list_reading_files(spark, data_dir), _published_before_expr(since)
    )
    latest_batch = table.latest_delivery()
    merged = extend(
        moments.finalize_moments(table.read()),
        n_added=f"if(delivery = {literal(latest_batch)}, n_added, 0)",
    )
    status_expr = "CASE n_added WHEN 0 THEN 'unchanged' WHEN n THEN 'inserted' ELSE 'updated' END AS status"
    return merged.selectExpr(
        *weather.MONTHLY_KEYS, *moments.STATISTICS, "n", "n_added", status_expr
    )
