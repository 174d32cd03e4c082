"""Monthly weather statistics and anomaly detection.

Readings are aggregated by raw place name before the name is normalized. Unicode normalization then runs once per
spelling and month instead of once per reading, and high-volume municipalities are pre-aggregated before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormwarden.config import VARIABLES
from stormwarden.functions.sql import literal, month_start
from stormwarden.functions.text import entity_key
from stormwarden.operators import moments
from stormwarden.operators.cleaning import (
    SITE_FIELDS,
    filter_valid_readings,
    with_entity,
)
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import Lookup
from stormwarden.operators.moments import STATISTICS
from stormwarden.sources.storage import materialize

# The only raw reading columns needed for per-municipality statistics.
SUMMARY_INPUT_COLUMNS = ("variable", "municipality", "observed_at", "observed_value")

MONTHLY_KEYS = ("variable", "entity", "period")
SERIES_KEYS = ("variable", "entity")

# Wide-format weather columns for one place and month.
WEATHER_COLUMNS = tuple(
    f"{variable}_{name}" for variable in VARIABLES for name in (*STATISTICS, "n")
)


def compute_monthly_moments(
    readings: DataFrame, place_column: str = "municipality", key_column: str = "entity"
) -> DataFrame:
    """Compute moments of raw readings per variable, normalized place and month. A missing place gives a null key."""
    dated_readings = extend(filter_valid_readings(readings), period=month_start("ts"))
    raw_name_moments = moments.compute_moments(
        dated_readings, ["variable", place_column, "period"]
    )
    return moments.merge_moments(
        extend(raw_name_moments, **{key_column: entity_key(place_column)}),
        ["variable", key_column, "period"],
    )


def site_moments(readings: DataFrame, **time_exprs: str) -> DataFrame:
    """Compute partial moments of raw readings per variable, entity, raw site and time columns. Keys may repeat."""
    dated_readings = extend(filter_valid_readings(readings), **time_exprs)
    return with_entity(
        moments.compute_moments(
            dated_readings, ["variable", "municipality", *SITE_FIELDS, *time_exprs]
        )
    )


def compute_regional_moments(readings: DataFrame) -> DataFrame:
    """Compute moments of raw readings per variable and month, for jobs that need no finer grain."""
    return moments.compute_moments(
        extend(filter_valid_readings(readings), period=month_start("ts")),
        ["variable", "period"],
    )


def compute_series_moments(readings: DataFrame) -> DataFrame:
    """Compute all-time partial moments of raw readings, which can be merged into one row per variable and entity."""
    return with_entity(
        moments.compute_moments(
            filter_valid_readings(readings), ["variable", "municipality"]
        )
    )


def compute_local_statistics(
    monthly_moments: DataFrame, key_column: str = "entity"
) -> DataFrame:
    """Compute the mean, standard deviation, min, max and count per variable, non-null place and month."""
    statistics = moments.finalize_moments(
        monthly_moments.filter(f"{key_column} IS NOT NULL")
    )
    return statistics.select("variable", key_column, "period", *STATISTICS, "n")


def compute_regional_statistics(
    monthly_moments: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Compute statistics per variable and month over all individual readings, including those without a place."""
    return moments.finalize_moments(
        moments.merge_moments(monthly_moments, ["variable", "period"], **extra_aggs)
    )


def pivot_statistics(
    statistics: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Pivot one row per variable into the wide-format :data:`WEATHER_COLUMNS`."""
    pivot_exprs = {
        f"{variable}_{name}": f"max({name}) FILTER (WHERE variable = '{variable}')"
        for variable in VARIABLES
        for name in (*STATISTICS, "n")
    }
    return aggregate(statistics, keys, **extra_aggs, **pivot_exprs)


def _aggregate_baselines(partial_moments: DataFrame) -> DataFrame:
    series_statistics = moments.finalize_moments(
        moments.merge_moments(partial_moments, SERIES_KEYS)
    )
    return series_statistics.selectExpr(
        *SERIES_KEYS, "mean AS entity_mean", "std AS entity_std", "n"
    )


def build_baseline_lookup(partial_moments: DataFrame) -> Lookup:
    """Build a lookup of ``entity_mean`` and ``entity_std`` per variable and entity from moments of any finer grain."""
    return Lookup(_aggregate_baselines(partial_moments), SERIES_KEYS, size="n")


def build_baseline_lookup_by_raw_name(readings: DataFrame) -> Lookup:
    """Build a lookup of the readings' own baselines and ``entity``, keyed by variable and raw municipality name.

    Unlike with :func:`build_baseline_lookup`, the join needs no per-row name normalization.
    """
    keys = ["variable", "municipality"]
    partial_moments = materialize(
        extend(
            moments.compute_moments(filter_valid_readings(readings), keys),
            entity=entity_key("municipality"),
        )
    )
    baselines = partial_moments.select(*keys, "entity", "n").join(
        _aggregate_baselines(partial_moments).drop("n"), list(SERIES_KEYS), "left"
    )
    return Lookup(baselines, keys, size="n")


def flag_anomalies(
    observations: DataFrame, baselines: Lookup, z_threshold: float
) -> DataFrame:
    """Add the baseline, ``z`` (0 for a zero or null standard deviation) and ``is_anomaly`` (``|z| > z_threshold``)."""
    scored = extend(
        baselines.attach(observations),
        z="if(entity_std > 0, (value - entity_mean) / entity_std, 0D)",
    )
    return extend(scored, is_anomaly=f"abs(z) > {literal(z_threshold)}")
