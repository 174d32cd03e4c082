"""Locate the municipalities that have stations and match each incident to a weather source."""

from pyspark.sql import DataFrame

from stormwarden.config import VARIABLES
from stormwarden.functions.sql import literal, month_start, rows
from stormwarden.operators.cleaning import (
    SITE_FIELDS,
    filter_valid_readings,
    with_entity,
    with_position,
)
from stormwarden.operators.frames import aggregate, extend, union_by_name
from stormwarden.operators.joins import Lookup
from stormwarden.operators.panel import Calendar
from stormwarden.operators.spatial import find_nearest_within_radius
from stormwarden.operators.weather import (
    WEATHER_COLUMNS,
    compute_local_statistics,
    pivot_statistics,
)

PRESENCE_FLAGS = tuple(f"has_{variable}" for variable in VARIABLES)

_HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"


def get_measured_entities(readings: DataFrame) -> DataFrame:
    """Return the (``variable``, ``entity``) pairs that have a valid reading. A pair may appear more than once."""
    distinct_pairs = (
        filter_valid_readings(readings).select("variable", "municipality").distinct()
    )
    return with_entity(distinct_pairs).filter("entity IS NOT NULL")


def aggregate_station_sites(site_moments: DataFrame) -> DataFrame:
    """Sum site moments into a count ``n`` of valid readings per variable, entity, station and position.

    Coordinates are parsed after grouping: once per station, not once per reading.
    """
    entity_moments = site_moments.filter("entity IS NOT NULL")
    return with_position(
        aggregate(entity_moments, ["variable", "entity", *SITE_FIELDS], n="sum(n)")
    )


def compute_centroids(sites: DataFrame) -> DataFrame:
    """Compute each municipality's centroid by averaging reading coordinates per variable, then across variables."""

    def mean_coordinate_expr(axis: str) -> str:
        variable_means = ", ".join(
            f"sum(n * {axis}) FILTER (WHERE variable = '{variable}') / sum(n) FILTER (WHERE variable = '{variable}')"
            for variable in VARIABLES
        )
        return f"aggregate(array({variable_means}), 0D, (total, mean) -> total + coalesce(mean, 0D)) / ({variable_count_expr})"

    variable_count_expr = " + ".join(
        f"int(bool_or(variable = '{variable}'))" for variable in VARIABLES
    )
    return aggregate(
        sites.filter(_HAS_COORDINATES),
        ["entity"],
        lat=mean_coordinate_expr("lat"),
        lon=mean_coordinate_expr("lon"),
        n_variables=variable_count_expr,
        n_stations="count(DISTINCT station_code)",
    )


def build_gazetteer(sites: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return one row per entity in either input with its measured variables, incident count and mean incident position.

    Incidents without an entity are grouped into a single row with a null entity.
    """
    combined = union_by_name(
        [sites.select("entity", "variable"), incidents.select("entity", "lat", "lon")]
    )
    return aggregate(
        combined,
        ["entity"],
        **{
            f"has_{variable}": f"bool_or(variable <=> '{variable}')"
            for variable in VARIABLES
        },
        has_station="count(variable) > 0",
        n_incidents="count_if(variable IS NULL)",
        lat=f"avg(lat) FILTER (WHERE {_HAS_COORDINATES})",
        lon=f"avg(lon) FILTER (WHERE {_HAS_COORDINATES})",
    )


def filter_places_without_stations(gazetteer: DataFrame) -> DataFrame:
    """Filter the gazetteer to municipalities that have geolocated incidents but no station."""
    return gazetteer.filter(
        f"entity IS NOT NULL AND NOT has_station AND {_HAS_COORDINATES}"
    )


def weather_sources(
    gazetteer: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Match each municipality with incidents to a ``direct``, ``nearby`` or ``regional`` weather source."""
    nearby = find_nearest_within_radius(
        filter_places_without_stations(gazetteer), compute_centroids(sites), radius_km
    )
    matched = gazetteer.filter("entity IS NOT NULL AND n_incidents > 0").join(
        nearby, "entity", "left"
    )
    return matched.selectExpr(
        "entity",
        "CASE WHEN has_station THEN 'direct' WHEN source_entity IS NOT NULL THEN 'nearby' ELSE 'regional' END"
        " AS match_level",
        "if(has_station, entity, source_entity) AS source_entity",
        "if(has_station, 0D, round(distance_km, 1)) AS distance_km",
    )


def add_provenance_columns(df: DataFrame, local_level_expr: str) -> DataFrame:
    """Add ``<variable>_level``: ``local_level_expr`` if local readings were used, else ``regional`` or ``no_data``."""
    level_exprs = {
        f"{variable}_level": f"CASE WHEN {variable}_n IS NOT NULL THEN {local_level_expr}"
        f" WHEN {variable}_mean IS NOT NULL THEN 'regional' ELSE 'no_data' END"
        for variable in VARIABLES
    }
    return extend(df, **level_exprs)


def join_incident_weather(
    incidents: DataFrame,
    sources: DataFrame,
    monthly_moments: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Join incidents to their source municipality's monthly weather, with regional fallback and provenance columns."""
    dated_incidents = incidents.selectExpr(
        "report_id", "entity", "incident_type", f"{month_start('ts')} AS period"
    )
    with_source = Lookup(sources, ["entity"]).attach(dated_incidents)
    monthly_weather = pivot_statistics(
        compute_local_statistics(monthly_moments), ["entity", "period"]
    ).withColumnRenamed("entity", "source_entity")
    with_weather = Lookup(monthly_weather, ["source_entity", "period"]).attach(
        with_source
    )
    projected = with_weather.selectExpr(
        *dated_incidents.columns,
        "match_level",
        "source_entity",
        "distance_km",
        *WEATHER_COLUMNS,
    )
    return add_provenance_columns(calendar.fill(projected), "match_level")


def compute_coverage(df: DataFrame) -> DataFrame:
    """Compute the row count, distinct entity count and share of rows per variable and provenance level.

    If present, ``match_level`` is reported under the variable ``any``.
    """
    level_columns = {variable: f"{variable}_level" for variable in VARIABLES}
    if "match_level" in df.columns:
        level_columns["any"] = "match_level"
    unpivoted = df.selectExpr(
        "entity",
        rows(
            {"variable": literal(name), "level": column}
            for name, column in level_columns.items()
        ),
    )
    counts = aggregate(
        unpivoted,
        ["variable", "level"],
        n="count(*)",
        n_entities="count(DISTINCT entity)",
    )
    return extend(counts, share="n / sum(n) OVER (PARTITION BY variable)").filter(
        "level IS NOT NULL"
    )
