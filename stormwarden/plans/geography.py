"""Jobs that match incident locations to weather station locations."""

from pyspark.sql import DataFrame, SparkSession

from stormwarden.config import DEFAULTS, Settings
from stormwarden.functions.sql import literal
from stormwarden.operators import distributions, stations
from stormwarden.operators.antecedents import with_antecedent_weather
from stormwarden.operators.exploration import mean_conditions_by_category
from stormwarden.operators.features import unpivot_variables
from stormwarden.operators.frames import aggregate, union_by_name
from stormwarden.operators.ordering import with_rank, top_rows
from stormwarden.operators.spatial import find_pairs_within_radius
from stormwarden.operators.weather import site_moments
from stormwarden.parallel import run_concurrently
from stormwarden.plans.exploration import BUSIEST_ENTITIES
from stormwarden.plans.study import StudyPipeline, load_incidents
from stormwarden.sources.storage import OutputTables, materialize
from stormwarden.sources.tables import read_readings


def _load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    measured_entities = stations.get_measured_entities(read_readings(spark, data_dir))
    return stations.build_gazetteer(measured_entities, load_incidents(spark, data_dir))


def entity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all municipalities and whether each has incidents, readings or both."""
    entities = _load_gazetteer(spark, data_dir).filter("entity IS NOT NULL")
    return entities.selectExpr(
        "entity",
        *stations.PRESENCE_FLAGS,
        "n_incidents > 0 AS has_incidents",
        "if(has_station, if(n_incidents > 0, 'both', 'readings_only'), 'incidents_only') AS presence",
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variables measured in the top 15 municipalities by incident count.

    Each row also includes the share of all incidents that occur in a municipality with a station.
    """
    places = materialize(_load_gazetteer(spark, data_dir).filter("n_incidents > 0"))
    n_covered, n_total = map(
        literal,
        places.selectExpr(
            "sum(if(has_station, n_incidents, 0))", "sum(n_incidents)"
        ).first(),
    )
    return top_rows(
        places.filter("entity IS NOT NULL"),
        ["n_incidents DESC", "entity"],
        BUSIEST_ENTITIES,
    ).selectExpr(
        "entity",
        "rank",
        "n_incidents",
        *stations.PRESENCE_FLAGS,
        f"bigint({n_covered}) AS total_with_station",
        f"bigint({n_total}) - {n_covered} AS total_without_station",
        f"double({n_covered}) / {n_total} AS share_with_station",
    )


def entity_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each municipality with stations from the coordinates of its readings."""
    return stations.compute_centroids(
        stations.aggregate_station_sites(site_moments(read_readings(spark, data_dir)))
    )


def pair_distances(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each municipality with incidents but no station with all station municipalities in the search radius."""
    study = StudyPipeline.open(spark, data_dir, settings)
    places_without_stations = stations.filter_places_without_stations(
        stations.build_gazetteer(study.sites, study.incidents)
    )
    return find_pairs_within_radius(
        places_without_stations,
        stations.compute_centroids(study.sites),
        settings.search_radius_km,
    )


def nearest_station(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Match each incident municipality to a direct, nearby or regional weather source and publish ``match_levels``."""
    sources = materialize(StudyPipeline.open(spark, data_dir, settings).weather_sources)
    outputs = OutputTables.of(spark, "nearest_station", data_dir, output_dir)
    outputs.publish(
        "match_levels", aggregate(sources, ["match_level"], n_entities="count(*)")
    )
    return sources


def nearby_matches(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank municipalities with a nearby weather source by ascending distance; distant matches are less reliable."""
    nearby = (
        StudyPipeline.open(spark, data_dir, settings)
        .weather_sources.filter("match_level = 'nearby'")
        .drop("match_level")
    )
    return with_rank(nearby, [], ["distance_km", "entity"])


def enrich_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each incident with monthly weather and its provenance, and publish ``weather_coverage``."""
    enriched = materialize(
        StudyPipeline.open(spark, data_dir, settings).by_site().enriched_incidents
    )
    OutputTables.of(spark, "enrich_incidents", data_dir, output_dir).publish(
        "weather_coverage", stations.compute_coverage(enriched)
    )
    return enriched


def antecedent_weather(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weather in the seven days before each incident, from its direct, nearby or regional source."""
    study = StudyPipeline.open(spark, data_dir, settings).by_site("date(ts)")
    return with_antecedent_weather(
        study.incidents,
        study.weather_sources,
        study.site_moments,
        settings.antecedent_days,
    )


def match_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count incidents and panel cells by weather provenance: direct, nearby, regional or no data.

    Publishes ``regional_only_entities``: incident counts for the municipalities with no station in range.
    """
    study = StudyPipeline.open(spark, data_dir, settings).by_site()
    enriched = study.enriched_incidents
    regional_only = aggregate(
        enriched.filter("match_level = 'regional'"), ["entity"], n_incidents="count(*)"
    )
    OutputTables.of(spark, "match_coverage", data_dir, output_dir).publish(
        "regional_only_entities", regional_only
    )
    subjects = {
        "incidents": enriched,
        "panel": stations.add_provenance_columns(study.weather_panel, "'direct'"),
    }
    return union_by_name(
        stations.compute_coverage(df).selectExpr(f"'{name}' AS subject", "*")
        for name, df in subjects.items()
    )


def conditions_by_group(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean monthly weather during incidents, by incident type and by municipality."""
    enriched = (
        StudyPipeline.open(spark, data_dir, settings).by_site().enriched_incidents
    )
    return mean_conditions_by_category(enriched, ["incident_type", "entity"])


def box_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute box plot statistics of the monthly weather for each of the most common incident types."""
    study = StudyPipeline.open(spark, data_dir, settings).by_site()
    enriched, common_types = run_concurrently(
        spark, lambda: study.enriched_incidents, lambda: study.common_types
    )
    means = unpivot_variables(
        enriched.filter(enriched["incident_type"].isin(common_types)),
        ["incident_type"],
        "mean",
    )
    group_keys = ["incident_type", "variable"]
    return distributions.box_plot(
        distributions.count_frequencies(means, group_keys, "mean"), group_keys
    )
