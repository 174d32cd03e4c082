"""Filter, parse and normalize raw readings and incident reports. Row-level transformations also support streaming."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from stormwarden.config import SEVERITY_WEIGHTS, ExtractionConfig
from stormwarden.functions.sql import literal, rows
from stormwarden.functions.text import (
    category,
    code,
    entity_key,
    parse_number,
    parse_time,
)
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import Lookup

# Validity predicate for parsed readings.
IS_VALID_READING = "(ts IS NOT NULL AND value IS NOT NULL)"

# Optional raw fields that identify where a reading was taken.
SITE_FIELDS = ("station_code", "latitude", "longitude")


def select_readings(readings: DataFrame, config: ExtractionConfig) -> DataFrame:
    """Filter raw readings to the configured department and year range, and add ``year``."""
    in_department = readings.filter(f"department = {literal(config.department)}")
    with_year = extend(in_department, year=f"year({parse_time('observed_at')})")
    return with_year.filter(f"year BETWEEN {config.first_year} AND {config.last_year}")


def select_reports(reports: DataFrame, config: ExtractionConfig) -> DataFrame:
    """Normalize ``authority`` and filter raw reports to the configured authorities."""
    normalized = extend(reports, authority=code("authority"))
    return normalized.filter(normalized["authority"].isin(*config.authorities))


def _with_optional_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return extend(
        df, **{name: "string(NULL)" for name in columns if name not in df.columns}
    )


def parse_readings(readings: DataFrame) -> DataFrame:
    """Add ``ts`` and ``value``, each null if parsing fails. Already parsed readings are not parsed again."""
    if {"ts", "value"} <= set(readings.columns):
        return _with_optional_columns(readings, SITE_FIELDS)
    # Use a generator so the text is parsed only once. Spark would inline a projection into every downstream filter.
    parse_expr = rows(
        [{"ts": parse_time("observed_at"), "value": parse_number("observed_value")}]
    )
    return _with_optional_columns(readings, SITE_FIELDS).selectExpr("*", parse_expr)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return parsed readings with a timestamp and a value. Names stay raw so they can be normalized after grouping."""
    return parse_readings(readings).filter(IS_VALID_READING)


def with_entity(df: DataFrame) -> DataFrame:
    """Replace the raw ``municipality`` with its normalized key, ``entity``."""
    return extend(df, entity=entity_key("municipality")).drop("municipality")


def with_position(df: DataFrame) -> DataFrame:
    """Replace the raw coordinates with numeric ``lat`` and ``lon`` columns."""
    return extend(df, lat=parse_number("latitude"), lon=parse_number("longitude")).drop(
        "latitude", "longitude"
    )


def build_entity_lookup(counts: DataFrame) -> Lookup:
    """Build a ``municipality`` to ``entity`` lookup from row counts ``n``.

    Joining the lookup is cheaper than normalizing the name on every row.
    """
    name_counts = aggregate(counts, ["municipality"], n="sum(n)")
    return Lookup(
        extend(name_counts, entity=entity_key("municipality")),
        ["municipality"],
        size="n",
    )


def conform_readings(
    parsed: DataFrame, keep: Sequence[str] = ("variable",)
) -> DataFrame:
    """Conform parsed readings to the clean schema, with the ``keep`` columns first. Reuse ``entity`` if present."""
    conformed = with_position(
        parsed if "entity" in parsed.columns else with_entity(parsed)
    )
    return conformed.selectExpr(
        *keep, "station_code AS station", "ts", "entity", "value", "lat", "lon"
    )


def clean_readings(
    readings: DataFrame, keep: Sequence[str] = ("variable",)
) -> DataFrame:
    """Return one clean row per raw reading with a valid timestamp and value. Readings with a null entity are kept."""
    return conform_readings(filter_valid_readings(readings), keep)


def count_readings(readings: DataFrame) -> DataFrame:
    """Count raw readings (``n``) and invalid ones (``n_dropped``) per variable and raw municipality name."""
    keys = ["variable", "municipality"]
    return aggregate(
        parse_readings(readings),
        keys,
        n="count(*)",
        n_dropped=f"count_if(NOT {IS_VALID_READING})",
    )


def count_dropped_readings(counts: DataFrame) -> DataFrame:
    """Roll up the output of :func:`count_readings` to ``n_raw`` and ``n_dropped`` per variable."""
    return aggregate(counts, ["variable"], n_raw="sum(n)", n_dropped="sum(n_dropped)")


def _parse_impact_count(column: str) -> str:
    return f"coalesce({parse_number(column)}, 0D)"


def with_severity(reports: DataFrame) -> DataFrame:
    """Add ``severity``, the weighted sum of the raw impact counts. Missing or invalid counts are treated as 0."""
    terms = [
        f"{weight} * {_parse_impact_count(name)}"
        for name, weight in SEVERITY_WEIGHTS.items()
        if name in reports.columns
    ]
    return extend(reports, severity=" + ".join(terms) or "0D")


def clean_reports(
    reports: DataFrame, keep: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Return one clean incident per raw report, dropping none. Impact count and coordinate columns are optional."""
    reports = _with_optional_columns(
        reports, [*SEVERITY_WEIGHTS, "latitude", "longitude"]
    )
    return with_position(with_entity(with_severity(reports))).selectExpr(
        *keep,
        f"{parse_time('occurred_at')} AS ts",
        "entity",
        f"{category('incident_type')} AS incident_type",
        f"{code('authority')} AS authority",
        *(f"{_parse_impact_count(name)} AS {name}" for name in SEVERITY_WEIGHTS),
        "severity",
        "lat",
        "lon",
    )


def count_name_variants(df: DataFrame) -> DataFrame:
    """Count rows per ``source`` and municipality spelling, and add each spelling's normalized entity key."""
    counts = aggregate(
        df.filter("municipality IS NOT NULL"),
        ["source", "municipality"],
        n_rows="count(*)",
    )
    return counts.selectExpr(
        "source",
        "municipality AS spelling",
        f"{entity_key('municipality')} AS entity",
        "n_rows",
    )
