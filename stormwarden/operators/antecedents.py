"""Weather statistics over a lookback window before each incident.

A range join of incidents to individual readings would multiply a high-volume municipality's reports by its readings.
Instead, readings are pre-aggregated by day, and each required window is computed once from the daily aggregates.
"""

from pyspark.sql import DataFrame

from stormwarden.config import VARIABLES
from stormwarden.functions.sql import literal, struct
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import Lookup

_WINDOW_KEYS = ("incident_day", "variable")
_LOCAL_WINDOW_KEYS = ("source_entity", *_WINDOW_KEYS)

_MERGED_STATS = struct(
    {
        "n": "sum(n)",
        "mean": "if(min(min) = max(max), min(min), sum(total) / sum(n))",
        "min": "min(min)",
        "max": "max(max)",
    }
)


def with_antecedent_weather(
    incidents: DataFrame, sources: DataFrame, daily: DataFrame, days: int
) -> DataFrame:
    """Return reading statistics per incident and variable over the ``days`` full days before the incident date.

    ``daily`` holds one or more rows of moments per ``variable``, ``entity`` and ``day``. Statistics come from the
    incident's source municipality, falling back to the whole region if it has no readings in the window.
    ``level`` records which was used.
    """
    dated = incidents.selectExpr(
        "report_id", "entity", "ts", "date(ts) AS incident_day"
    )
    with_source = Lookup(sources.drop("distance_km"), ["entity"]).attach(dated)
    day_offsets = f"explode(sequence(1, {days}))"

    windows = with_source.select("source_entity", "incident_day").dropna().distinct()
    window_days = extend(
        extend(windows, gap=day_offsets), day="date_sub(incident_day, gap)"
    )
    local_days = window_days.join(
        daily.withColumnRenamed("entity", "source_entity"), ["source_entity", "day"]
    )
    local = Lookup(
        aggregate(local_days, _LOCAL_WINDOW_KEYS, local=_MERGED_STATS),
        _LOCAL_WINDOW_KEYS,
    )

    region_stats = aggregate(
        daily,
        ["variable", "day"],
        n="sum(n)",
        total="sum(total)",
        min="min(min)",
        max="max(max)",
    )
    region_days = extend(
        extend(region_stats, gap=day_offsets), incident_day="date_add(day, gap)"
    )
    regional = Lookup(
        aggregate(region_days, _WINDOW_KEYS, regional=_MERGED_STATS), _WINDOW_KEYS
    )

    enriched = regional.attach(
        local.attach(extend(with_source, variable=f"explode({literal(VARIABLES)})"))
    )
    return extend(enriched, used="coalesce(local, regional)").selectExpr(
        "report_id",
        "variable",
        "entity",
        "ts",
        "source_entity",
        "if(local IS NULL, if(regional IS NULL, 'no_data', 'regional'), match_level) AS level",
        "coalesce(used.n, 0) AS n",
        "used.mean",
        "used.min",
        "used.max",
    )
