"""The panel: one labelled row per municipality and observed month, with that month's weather.

The number of municipalities grows with the data, but four-digit years allow fewer than 120,000 months. This bounds
both the calendar that is collected and broadcast here and the rows per municipality that a task must hold.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stormwarden.config import VARIABLES
from stormwarden.functions.sql import literal, month_start
from stormwarden.operators.frames import (
    aggregate,
    extend,
    create_local_frame,
    union_by_name,
)
from stormwarden.operators.moments import STATISTICS
from stormwarden.operators.weather import (
    WEATHER_COLUMNS,
    compute_local_statistics,
    compute_regional_statistics,
    pivot_statistics,
)
from stormwarden.parallel import estimate_task_count

CELL_KEYS = ("entity", "period")

# Dense grid rows per task; computing the features sorts each row four times.
_CELLS_PER_TASK = {"fewest": 10_000, "most": 500_000}

_FILLED_COLUMNS = tuple(
    f"{variable}_{name}" for variable in VARIABLES for name in STATISTICS
)


class EmptyPanelError(ValueError):
    """Raised when there is not enough input data to build a panel or fit a model."""


@dataclass(frozen=True)
class Calendar:
    """The months that have readings, with the regional weather statistics for each.

    ``periods`` are the panel months: those in which at least one municipality has a reading. ``model_periods`` is
    the subset with temperature data; only these months are modelled.
    """

    regional: DataFrame
    periods: list[date]
    model_periods: list[date]

    @classmethod
    def of(cls, monthly: DataFrame) -> Calendar:
        """Derive the calendar from monthly moments."""
        statistics = compute_regional_statistics(
            monthly, located="bool_or(entity IS NOT NULL)"
        )
        pivoted = pivot_statistics(
            statistics, ["period"], located="bool_or(located)"
        ).selectExpr(
            "period",
            "located",
            *(f"{column} AS regional_{column}" for column in _FILLED_COLUMNS),
        )
        months = sorted(pivoted.collect(), key=lambda month: month.period)
        return cls(
            regional=create_local_frame(
                monthly.sparkSession, months, pivoted.schema
            ).drop("located"),
            periods=[month.period for month in months if month.located],
            model_periods=[
                month.period
                for month in months
                if month.located and month.regional_temp_mean is not None
            ],
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null weather statistics with the regional values, column by column. Counts are never imputed."""
        return df.join(broadcast(self.regional), "period", "left").selectExpr(
            *(
                (
                    f"coalesce({column}, regional_{column}) AS {column}"
                    if column in _FILLED_COLUMNS
                    else column
                )
                for column in df.columns
            )
        )


def _union_entities(monthly: DataFrame, incidents: DataFrame) -> DataFrame:
    return union_by_name(
        [monthly.select("entity"), incidents.select("entity")]
    ).dropna()


def panel_entities(monthly: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the distinct municipalities that have a reading or an incident report."""
    return _union_entities(monthly, incidents).distinct()


def estimate_entities(monthly: DataFrame, incidents: DataFrame) -> int:
    """Return the approximate count of :func:`panel_entities`, used to size partitions when building the panel."""
    return (
        _union_entities(monthly, incidents)
        .selectExpr("approx_count_distinct(entity)")
        .first()[0]
    )


def _repartition_by_entity(
    cells: DataFrame, num_entities: int, periods: list[date]
) -> DataFrame:
    """Repartition by entity, sizing for the dense grid, which may be many times larger than the sparse input."""
    return cells.repartition(
        estimate_task_count(
            cells.sparkSession, num_entities * len(periods), **_CELLS_PER_TASK
        ),
        "entity",
    )


def count_monthly_incidents(incidents: DataFrame, **extra: str) -> DataFrame:
    """Compute ``n_incidents`` per municipality and month. Incidents without a timestamp get a null period."""
    located_incidents = extend(
        incidents.filter("entity IS NOT NULL"), period=month_start("ts")
    )
    return aggregate(located_incidents, CELL_KEYS, n_incidents="count(*)", **extra)


def densify(cells: DataFrame, periods: list[date]) -> DataFrame:
    """Expand sparse cells to one row per entity and given period, with null values for missing cells.

    Only existing cells are shuffled. The grid is generated after the shuffle and stays partitioned by entity, so
    windows over a municipality's history need no further exchange.
    """
    if not periods:
        raise EmptyPanelError(
            "no month has a valid reading from a named municipality, so there is no panel"
        )
    value_columns = [name for name in cells.columns if name not in CELL_KEYS]
    entries_expr = f"collect_list(struct(period, struct({', '.join(value_columns)}))) FILTER (WHERE period IS NOT NULL)"
    histories = aggregate(
        cells, ["entity"], history=f"map_from_entries({entries_expr})"
    )
    grid = histories.selectExpr("*", f"explode({literal(periods)}) AS period")
    return grid.selectExpr(*CELL_KEYS, "history[period] AS cell").selectExpr(
        *CELL_KEYS, "cell.*"
    )


def _with_incident_label(grid: DataFrame, *columns: str) -> DataFrame:
    count_expr = "coalesce(n_incidents, 0)"
    return grid.selectExpr(
        *CELL_KEYS,
        f"{count_expr} AS n_incidents",
        f"int({count_expr} > 0) AS label",
        *columns,
    )


def label_grid(
    monthly: DataFrame, incidents: DataFrame, periods: list[date], num_entities: int
) -> DataFrame:
    """Build the panel without weather columns: ``n_incidents`` and a 0/1 ``label`` for every cell."""
    entities_with_readings = monthly.select("entity").dropna().distinct()
    cells = union_by_name([count_monthly_incidents(incidents), entities_with_readings])
    return _with_incident_label(
        densify(_repartition_by_entity(cells, num_entities, periods), periods)
    )


def weather_panel(
    monthly: DataFrame, incidents: DataFrame, calendar: Calendar, num_entities: int
) -> DataFrame:
    """Build the labelled panel with local weather statistics, falling back to regional values where missing."""
    facts = _repartition_by_entity(
        union_by_name(
            [compute_local_statistics(monthly), count_monthly_incidents(incidents)]
        ),
        num_entities,
        calendar.periods,
    )
    cells = pivot_statistics(facts, CELL_KEYS, n_incidents="sum(n_incidents)")
    return calendar.fill(
        _with_incident_label(densify(cells, calendar.periods), *WEATHER_COLUMNS)
    )


def filter_model_rows(panel: DataFrame) -> DataFrame:
    """Keep the panel rows usable for modelling: those with a non-null mean temperature."""
    return panel.filter("temp_mean IS NOT NULL")


def with_type_labels(
    cells: DataFrame, incidents: DataFrame, incident_types: list[str]
) -> DataFrame:
    """Add ``type_labels``: a multi-hot array marking the ``incident_types`` that occurred in the cell, in order."""
    types_expr = f"CAST({literal(incident_types)} AS array<string>)"
    matching_incidents = incidents.filter(
        f"array_contains({types_expr}, incident_type)"
    )
    monthly_types = count_monthly_incidents(
        matching_incidents, seen="collect_set(incident_type)"
    )
    labels_expr = f"transform({types_expr}, name -> int(array_contains(seen, name) IS TRUE)) AS type_labels"
    return cells.join(
        monthly_types.drop("n_incidents"), list(CELL_KEYS), "left"
    ).selectExpr(*cells.columns, labels_expr)
