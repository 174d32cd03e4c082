"""Pipeline stages shared by the jobs. Each stage is computed lazily, at most once per job."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from stormwarden.config import DEFAULTS, Settings
from stormwarden.functions.sql import month_start
from stormwarden.models.climate import ProfileSpace, climate_profiles
from stormwarden.operators import moments, panel, stations
from stormwarden.operators.cleaning import clean_reports
from stormwarden.operators.exploration import common_types
from stormwarden.operators.features import with_features
from stormwarden.operators.frames import extend
from stormwarden.operators.scores import get_current_scores
from stormwarden.operators.splits import (
    TemporalSplit,
    find_cutoff_period,
    compute_temporal_split,
)
from stormwarden.operators.weather import (
    MONTHLY_KEYS,
    compute_monthly_moments,
    site_moments,
)
from stormwarden.parallel import run_concurrently
from stormwarden.sources.storage import materialize
from stormwarden.sources.tables import read_readings, read_table


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all incident reports in a data directory."""
    return clean_reports(read_table(spark, data_dir, "incident_reports"))


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current score log entries from a data directory."""
    return get_current_scores(read_table(spark, data_dir, "model_scores"))


@dataclass
class StudyPipeline:
    """Pipeline from raw readings and incident reports to model rows.

    The readings are by far the largest input. They are scanned once, into ``monthly``; the panel and the models
    read that materialized table. ``fixed_cutoff`` pins the first test month to that of an earlier study.
    Jobs that also need station data can use :meth:`by_site` to derive both from the same scan.
    """

    readings: DataFrame
    reports: DataFrame
    settings: Settings = DEFAULTS
    fixed_cutoff: date | None = None
    site_time: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> StudyPipeline:
        """Create a pipeline over all readings and reports in a data directory."""
        return cls(
            read_readings(spark, data_dir),
            read_table(spark, data_dir, "incident_reports"),
            settings,
        )

    def by_site(self, date_expr: str = month_start("ts")) -> StudyPipeline:
        """Return a copy whose single scan also groups by station and ``date_expr``, a SQL expression over ``ts``."""
        return replace(self, site_time=date_expr)

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the input DataFrames."""
        return self.readings.sparkSession

    @cached_property
    def incidents(self) -> DataFrame:
        """The cleaned incident reports."""
        return clean_reports(self.reports)

    @cached_property
    def common_types(self) -> list[str]:
        """The most frequent incident types."""
        return common_types(self.incidents, self.settings.common_types)

    @cached_property
    def site_moments(self) -> DataFrame:
        """Materialized moments per variable, entity and site, and also per ``day`` when using :meth:`by_site`."""
        return materialize(
            site_moments(self.readings, day=self.site_time or "date(NULL)")
        )

    @cached_property
    def monthly(self) -> DataFrame:
        """Materialized moments per variable, entity and month."""
        if self.site_time:
            return materialize(
                moments.merge_moments(
                    extend(self.site_moments, period=month_start("day")), MONTHLY_KEYS
                )
            )
        return materialize(compute_monthly_moments(self.readings))

    @cached_property
    def calendar(self) -> panel.Calendar:
        """The observed months and their regional weather."""
        return panel.Calendar.of(self.monthly)

    @cached_property
    def cutoff(self) -> date | None:
        """The first test month."""
        return self.fixed_cutoff or find_cutoff_period(
            self.calendar.model_periods, self.settings.splitting
        )

    @property
    def history_end(self) -> date:
        """The exclusive end date for fitting statistics without leakage. Without a cutoff, no month qualifies."""
        return self.cutoff or date.min

    @cached_property
    def split(self) -> TemporalSplit:
        """The train/validation/test split of the model rows."""
        entities = panel.panel_entities(self.monthly, self.incidents)
        return compute_temporal_split(
            entities, self.calendar.model_periods, self.cutoff, self.settings.splitting
        )

    @cached_property
    def _grid_shape(self) -> tuple[panel.Calendar, int]:
        estimate_entity_count = partial(
            panel.estimate_entities, self.monthly, self.incidents
        )
        return tuple(
            run_concurrently(self.spark, lambda: self.calendar, estimate_entity_count)
        )

    @cached_property
    def label_grid(self) -> DataFrame:
        """One labeled row for every municipality and month."""
        calendar, n_entities = self._grid_shape
        return panel.label_grid(
            self.monthly, self.incidents, calendar.periods, n_entities
        )

    @cached_property
    def weather_panel(self) -> DataFrame:
        """One row for every municipality and month, with label and weather columns."""
        return panel.weather_panel(self.monthly, self.incidents, *self._grid_shape)

    @cached_property
    def feature_panel(self) -> DataFrame:
        """The panel with all base features. Spark prunes window expressions whose columns are unused."""
        baseline_before = (
            self.history_end if self.settings.splitting.leak_free else None
        )
        return with_features(
            self.weather_panel, self.settings.wet_months, baseline_before
        )

    @cached_property
    def model_rows(self) -> DataFrame:
        """Materialized feature panel rows that have a temperature, with a ``split`` column."""
        usable_df = panel.filter_model_rows(self.feature_panel)
        materialized_df, split = run_concurrently(
            self.spark, lambda: materialize(usable_df), lambda: self.split
        )
        return split.apply(materialized_df)

    def profile_space(self, panel_df: DataFrame) -> ProfileSpace:
        """Build scaled climate profiles from any of this pipeline's panels."""
        profiles = climate_profiles(panel.filter_model_rows(panel_df), self.cutoff)
        return ProfileSpace.of(
            profiles, "train" if self.settings.splitting.leak_free else "all"
        )

    @cached_property
    def sites(self) -> DataFrame:
        """The stations with their coordinates."""
        return stations.aggregate_station_sites(self.site_moments)

    @cached_property
    def weather_sources(self) -> DataFrame:
        """The weather source assigned to each municipality with incidents."""
        gazetteer = materialize(stations.build_gazetteer(self.sites, self.incidents))
        return stations.weather_sources(
            gazetteer, self.sites, self.settings.search_radius_km
        )

    @cached_property
    def enriched_incidents(self) -> DataFrame:
        """The incidents joined with monthly weather and its provenance."""
        return stations.join_incident_weather(
            self.incidents, self.weather_sources, self.monthly, self.calendar
        )
