"""Jobs that build the municipality-by-month panel, its features, targets and splits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stormwarden.config import DEFAULTS, VARIABLES, Settings
from stormwarden.functions.sql import literal
from stormwarden.operators import features, panel, splits
from stormwarden.operators.frames import extend
from stormwarden.operators.ordering import top_rows
from stormwarden.operators.panel import CELL_KEYS
from stormwarden.parallel import run_concurrently
from stormwarden.plans.study import StudyPipeline
from stormwarden.sources.storage import OutputTables, materialize

_WETTEST_ENTITIES_LIMIT = 20


def label_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every municipality in every observed month, labelled 1 where an incident occurred.

    Fails if there are no observed months.
    """
    return StudyPipeline.open(spark, data_dir).label_grid


def fallback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the labelled panel to each municipality's monthly weather, falling back to regional weather."""
    return StudyPipeline.open(spark, data_dir).weather_panel


def feature_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the labelled panel with all 43 base features; publish its size and class balance as ``panel_balance``."""
    panel_df = materialize(StudyPipeline.open(spark, data_dir, settings).feature_panel)
    outputs = OutputTables.of(spark, "feature_panel", data_dir, output_dir)
    outputs.publish(
        "panel_balance", splits.compute_class_balance(panel_df, {"panel": "true"})
    )
    return panel_df


def panel_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of monthly weather against each municipality's own history."""
    return features.unpivot_variables(
        StudyPipeline.open(spark, data_dir).feature_panel, CELL_KEYS, "mean", "zscore"
    )


def pct_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks, in (0, 1], of monthly weather within each municipality's own history."""
    return features.unpivot_variables(
        StudyPipeline.open(spark, data_dir).feature_panel, CELL_KEYS, "mean", "pct"
    )


def leak_free_zscore(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute z-scores of monthly weather against each municipality's training months only, to avoid leakage."""
    study = StudyPipeline.open(spark, data_dir, settings)
    feature_exprs = {}
    for variable in VARIABLES:
        feature_exprs[f"{variable}_n_baseline"] = features.baseline_size(
            variable, study.history_end
        )
        feature_exprs[f"{variable}_zscore"] = features.zscore(
            variable, study.history_end
        )
    return features.unpivot_variables(
        extend(study.weather_panel, **feature_exprs),
        CELL_KEYS,
        "mean",
        "n_baseline",
        "zscore",
    )


def _build_split_labels(study: StudyPipeline) -> DataFrame:
    grid = study.label_grid
    model_rows = grid.filter(
        f"array_contains(CAST({literal(study.calendar.model_periods)} AS array<date>), period)"
    )
    return study.split.apply(model_rows).select(*CELL_KEYS, "label", "split")


def temporal_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign panel rows that have a temperature to train, validation or test; the latest months form the test set."""
    study = StudyPipeline.open(spark, data_dir, settings)
    return extend(_build_split_labels(study), cutoff=f"date({literal(study.cutoff)})")


def chronological_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the temporal split with the latest training months as validation, so thresholds are tuned out of time."""
    split_config = replace(settings.splitting, validation_order="period")
    return temporal_split(
        spark, data_dir, settings=replace(settings, splitting=split_config)
    )


def class_balance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the class balance of the full panel, each split and the cells with local temperature readings."""
    study = StudyPipeline.open(spark, data_dir, settings)
    return splits.compute_class_balance(
        study.split.apply(study.weather_panel), splits.BALANCE_SCOPES
    )


def lead_targets(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each model row with its future weather values as forecast targets."""
    study = StudyPipeline.open(spark, data_dir, settings)
    purge_cutoff = study.cutoff if settings.splitting.purge_targets else None
    return features.unpivot_targets(
        features.with_targets(
            panel.filter_model_rows(study.weather_panel), purge_cutoff
        ),
        study.cutoff,
    )


def type_labels(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label every model row separately for each of the most common incident types."""
    study = StudyPipeline.open(spark, data_dir, settings)
    cells, common_types = run_concurrently(
        spark,
        lambda: _build_split_labels(study).drop("label"),
        lambda: study.common_types,
    )
    labelled = panel.with_type_labels(cells, study.incidents, common_types)
    exploded = labelled.selectExpr(
        *cells.columns, "posexplode(type_labels) AS (position, label)"
    )
    return exploded.selectExpr(
        f"string(get({literal(common_types)}, position)) AS incident_type",
        *cells.columns,
        "label",
    )


def latest_rain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 municipalities by precipitation z-score in the latest month, with its incident counts."""
    study = StudyPipeline.open(spark, data_dir)
    scored = study.feature_panel.filter("prec_zscore IS NOT NULL")
    latest = scored.filter(
        f"period = {literal(study.calendar.periods[-1])}"
    ).selectExpr(
        *CELL_KEYS,
        "prec_mean",
        "prec_zscore",
        "prec_n IS NOT NULL AS has_own_readings",
        "n_incidents",
        "label",
        f"round(prec_zscore, {features.RANK_DECIMALS}) AS wetness",
    )
    return top_rows(latest, ["wetness DESC", "entity"], _WETTEST_ENTITIES_LIMIT).drop(
        "wetness"
    )
