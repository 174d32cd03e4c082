"""Aggregations for exploratory charts: frequencies, seasonality, and weather versus incidents."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from stormwarden.config import VARIABLES
from stormwarden.functions.sql import is_nearly_constant, literal, month_start, rows
from stormwarden.operators.cleaning import IS_VALID_READING, parse_readings, with_entity
from stormwarden.operators.frames import (
    aggregate,
    fill_missing_rows,
    extend,
    create_local_frame,
    union_by_name,
)
from stormwarden.operators.ordering import with_running_totals, top_rows
from stormwarden.operators.weather import pivot_statistics
from stormwarden.sources.storage import materialize

_MEAN_COLUMNS = tuple(f"{variable}_mean" for variable in VARIABLES)


def unpivot_categories(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot ``fields`` into ``field`` and ``category``, keeping the input columns and dropping null categories."""
    unpivoted = df.selectExpr(
        "*", rows({"field": literal(field), "category": field} for field in fields)
    )
    return unpivoted.filter("category IS NOT NULL")


def category_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the count, share and rank of every non-null value of each field."""
    counts = aggregate(
        unpivot_categories(df, fields), ["field", "category"], n="count(*)"
    )
    ranked = with_running_totals(
        counts, ["field"], ["n DESC", "category"], rank="1", seen="n"
    )
    return ranked.selectExpr(
        "field", "category", "n", "n / seen_total AS share", "rank"
    )


def top_categories(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return a column's most frequent non-null values with ``rank`` and ``n``, breaking ties in code point order."""
    counts = aggregate(df.filter(f"{column} IS NOT NULL"), [column], n="count(*)")
    return top_rows(counts, ["n DESC", column], limit)


def common_types(incidents: DataFrame, limit: int) -> list[str]:
    """Return the names of the most frequent incident types, in rank order."""
    return [
        row.incident_type
        for row in sorted(top_categories(incidents, "incident_type", limit).collect())
    ]


def seasonality(incidents: DataFrame) -> DataFrame:
    """Count incidents per month of the year and per year."""
    buckets = rows(
        {"grain": literal(grain), "bucket": f"{grain}(ts)"}
        for grain in ("month", "year")
    )
    return aggregate(
        incidents.selectExpr(buckets).filter("bucket IS NOT NULL"),
        ["grain", "bucket"],
        n="count(*)",
    )


def types_by_month(incidents: DataFrame, types: list[str]) -> DataFrame:
    """Count incidents per listed type and month of the year, including zero counts.

    Only months that have at least one incident with a non-null type are returned.
    """
    type_array = f"CAST({literal(types)} AS array<string>)"
    valid = incidents.filter("incident_type IS NOT NULL AND ts IS NOT NULL")
    ranked = valid.selectExpr(
        "month(ts) AS month",
        f"int(array_position({type_array}, incident_type)) AS type_rank",
    )
    counts = aggregate(ranked, ["month", "type_rank"], n="count(*)")
    filled = fill_missing_rows(
        counts, ["month"], "type_rank", f"sequence(0, {len(types)})"
    ).filter("type_rank > 0")
    return filled.selectExpr(
        "month", f"get({type_array}, type_rank - 1) AS incident_type", "type_rank", "n"
    )


def with_incident_counts(months: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``n_incidents``, the region-wide incident count for each row's period."""
    counts = aggregate(
        incidents.selectExpr(f"{month_start('ts')} AS period"),
        ["period"],
        n_incidents="count(*)",
    )
    return extend(
        months.join(counts, "period", "left"), n_incidents="coalesce(n_incidents, 0)"
    )


def align_monthly_series(regional: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return regional means and incident counts for the months in which every measured variable has readings.

    The result is empty if fewer than two variables are measured.
    """
    regional = materialize(regional)
    n_vars = regional.select("variable").distinct().count()
    aligned = pivot_statistics(regional, ["period"], present="count(*)").filter(
        f"present = {n_vars} AND present >= 2"
    )
    return with_incident_counts(aligned.select("period", *_MEAN_COLUMNS), incidents)


def correlations(
    df: DataFrame, series: Sequence[str] = (*_MEAN_COLUMNS, "n_incidents")
) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair of columns with non-null values; null if either is constant."""
    records = (
        {"series_a": literal(a), "series_b": literal(b), "a": a, "b": b}
        for a, b in product(series, repeat=2)
    )
    both_vary = f"NOT {is_nearly_constant('min(a)', 'max(a)')} AND NOT {is_nearly_constant('min(b)', 'max(b)')}"
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return aggregate(
        df.selectExpr(rows(records)).filter("a IS NOT NULL AND b IS NOT NULL"),
        ["series_a", "series_b"],
        n_months="count(*)",
        r=f"CASE WHEN {both_vary} THEN greatest(-1D, least(1D, {pearson})) END",
    )


def compare_incident_months(months: DataFrame) -> DataFrame:
    """Compare each variable's regional ``mean`` in months with and without incidents, if it has data for both."""
    incident_filter = "FILTER (WHERE n_incidents > 0)"
    quiet_filter = "FILTER (WHERE n_incidents = 0)"
    is_constant = is_nearly_constant(
        f"min(mean) {quiet_filter}", f"max(mean) {quiet_filter}"
    )
    difference = f"avg(mean) {incident_filter} - avg(mean) {quiet_filter}"
    return aggregate(
        months,
        ["variable"],
        n_incident_months=f"count(*) {incident_filter}",
        n_quiet_months=f"count(*) {quiet_filter}",
        incident_mean=f"avg(mean) {incident_filter}",
        quiet_mean=f"avg(mean) {quiet_filter}",
        difference=difference,
        effect=f"CASE WHEN NOT {is_constant} THEN try_divide({difference}, stddev_samp(mean) {quiet_filter}) END",
    ).filter("n_incident_months > 0 AND n_quiet_months > 0")


def mean_conditions_by_category(
    enriched: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count incidents and average their monthly weather means for each value of each field."""
    measures = {"n_incidents": "count(*)"}
    for variable in VARIABLES:
        measures |= {
            f"{variable}_avg": f"avg({variable}_mean)",
            f"{variable}_count": f"count({variable}_mean)",
        }
    return aggregate(
        unpivot_categories(enriched, fields), ["field", "category"], **measures
    )


def profile_sources(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Profile every source, even if empty: kept and dropped rows, time and value ranges, entity and station counts."""
    measures = {
        "n": "count(*)",
        "total": "sum(value)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    reading_rows = extend(
        parse_readings(readings), source="variable", kept=IS_VALID_READING
    )
    incident_rows = extend(
        incidents, source="'incidents'", kept="true", value="severity"
    )
    zero_counts = [(source, 0) for source in (*VARIABLES, "incidents")]
    partial_stats = union_by_name(
        [
            with_entity(
                aggregate(
                    reading_rows,
                    ["source", "kept", "municipality", "station_code"],
                    **measures,
                )
            ),
            aggregate(incident_rows, ["source", "kept", "entity"], **measures),
            create_local_frame(
                readings.sparkSession, zero_counts, "source string, n bigint"
            ),
        ]
    )
    valid_filter = "FILTER (WHERE kept)"
    return aggregate(
        partial_stats,
        ["source"],
        n_raw="sum(n)",
        n_kept="sum(if(kept, n, 0))",
        n_dropped="sum(if(kept, 0, n))",
        first_ts=f"min(first_ts) {valid_filter}",
        last_ts=f"max(last_ts) {valid_filter}",
        min_value=f"min(min_value) {valid_filter}",
        max_value=f"max(max_value) {valid_filter}",
        mean_value=f"sum(total) {valid_filter} / sum(n) {valid_filter}",
        n_entities=f"count(DISTINCT entity) {valid_filter}",
        n_stations=f"CASE WHEN source != 'incidents' THEN count(DISTINCT station_code) {valid_filter} END",
    )
