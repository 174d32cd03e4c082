"""Model features and forecast targets, computed with window functions over each municipality's monthly rows.

Lags and leads are row-based, so they skip months that are missing from the panel.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from stormwarden.config import DEFAULTS, TARGETS, VARIABLES
from stormwarden.functions.sql import is_nearly_constant, literal, rows
from stormwarden.operators.frames import extend
from stormwarden.operators.panel import CELL_KEYS
from stormwarden.operators.weather import WEATHER_COLUMNS

_LAGS = (1, 2, 3)
_ROLLING_SPANS = (3, 6)
_LABEL_LAGS = (1, 2)

# Values are rounded to this many decimals before ranking, so near-equal values tie.
RANK_DECIMALS = 9

_ENTITY_WINDOW = "PARTITION BY entity ORDER BY period"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_FULL_ENTITY_WINDOW = f"{_ENTITY_WINDOW} {_UNBOUNDED_FRAME}"


def _baseline(variable: str, before: date | None) -> str:
    mean_column = f"{variable}_mean"
    return (
        f"if(period < {literal(before)}, {mean_column}, NULL)"
        if before
        else mean_column
    )


def lags(variable: str) -> dict[str, str]:
    """Return SQL expressions for the variable's monthly mean lagged by one, two and three rows."""
    return {
        f"{variable}_lag{lag}": f"lag({variable}_mean, {lag}) OVER ({_ENTITY_WINDOW})"
        for lag in _LAGS
    }


def rolling_means(variable: str) -> dict[str, str]:
    """Return SQL expressions averaging the non-null means of the three and six rows before the current row."""
    windows = {
        span: f"{_ENTITY_WINDOW} ROWS BETWEEN {span} PRECEDING AND 1 PRECEDING"
        for span in _ROLLING_SPANS
    }
    return {
        f"{variable}_roll{span}": f"avg({variable}_mean) OVER ({window})"
        for span, window in windows.items()
    }


def baseline_size(variable: str, before: date | None = None) -> str:
    """Return SQL counting the municipality's non-null monthly means, optionally only those before a date."""
    return f"count({_baseline(variable, before)}) OVER ({_FULL_ENTITY_WINDOW})"


def zscore(variable: str, before: date | None = None) -> str:
    """Return SQL for the monthly mean's z-score against the municipality's baseline, using a std of 1 if constant."""
    mean, std, minimum, maximum = (
        f"{agg_func}({_baseline(variable, before)}) OVER ({_FULL_ENTITY_WINDOW})"
        for agg_func in ("avg", "stddev_samp", "min", "max")
    )
    return f"if({is_nearly_constant(minimum, maximum)}, {variable}_mean - {minimum}, try_divide({variable}_mean - {mean}, {std}))"


def percentile_rank(variable: str, before: date | None = None) -> str:
    """Return SQL for the monthly mean's percentile rank in the municipality's baseline; ties get their average rank.

    A month outside the baseline is ranked as if it were the only value added to the baseline.
    """
    baseline = _baseline(variable, before)
    window = f"PARTITION BY entity ORDER BY round({variable}_mean, {RANK_DECIMALS}) NULLS LAST"
    running_count = f"count({baseline}) OVER ({window})"
    total_count = f"count({baseline}) OVER ({window} {_UNBOUNDED_FRAME})"
    if before is None:
        percentile = (
            f"try_divide(rank() OVER ({window}) + {running_count}, 2 * {total_count})"
        )
    else:
        tie_count = f"count({baseline}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
        added_count = f"int({baseline} IS NULL)"
        percentile = f"try_divide(2 * {running_count} - {tie_count} + 1 + {added_count}, 2 * ({total_count} + {added_count}))"
    return f"CASE WHEN {variable}_mean IS NOT NULL THEN {percentile} END"


def calendar_features(wet_months: Sequence[int]) -> dict[str, str]:
    """Return SQL expressions for the month, year, cyclical month encoding and wet-season flag."""
    angle = "2 * pi() * month(period) / 12"
    return {
        "month": "month(period)",
        "year": "year(period)",
        "month_sin": f"sin({angle})",
        "month_cos": f"cos({angle})",
        "wet_season": f"int(array_contains({literal(wet_months)}, month(period)))",
    }


def label_lags() -> dict[str, str]:
    """Return SQL expressions for the label lagged by one and two rows, defaulting to 0."""
    return {
        f"label_lag{lag}": f"lag(label, {lag}, 0) OVER ({_ENTITY_WINDOW})"
        for lag in _LABEL_LAGS
    }


def _derived_features(wet_months: Sequence[int], before: date | None) -> dict[str, str]:
    columns = {}
    for variable in VARIABLES:
        columns |= lags(variable) | rolling_means(variable)
        columns[f"{variable}_zscore"] = zscore(variable, before)
        columns[f"{variable}_pct"] = percentile_rank(variable, before)
    return columns | calendar_features(wet_months) | label_lags()


BASE_FEATURES = (*WEATHER_COLUMNS, *_derived_features(DEFAULTS.wet_months, None))


def with_features(
    panel: DataFrame,
    wet_months: Sequence[int] = DEFAULTS.wet_months,
    baseline_before: date | None = None,
) -> DataFrame:
    """Add the derived columns of :data:`BASE_FEATURES` to a weather panel.

    With ``baseline_before``, z-score and percentile rank baselines use only earlier months, to prevent leakage.
    """
    feature_exprs = _derived_features(wet_months, baseline_before)
    # Each percentile rank needs its own sort, so compute the ranks first, while the rows are still narrow.
    ranked = extend(
        panel,
        **{name: sql for name, sql in feature_exprs.items() if name.endswith("_pct")},
    )
    select_exprs = (
        name if name.endswith("_pct") else f"{sql} AS {name}"
        for name, sql in feature_exprs.items()
    )
    return ranked.selectExpr(*panel.columns, *select_exprs)


def unpivot_variables(df: DataFrame, keys: Sequence[str], *suffixes: str) -> DataFrame:
    """Unpivot the ``<variable>_<suffix>`` columns into one row per ``variable``."""
    records = (
        {
            "variable": literal(variable),
            **{suffix: f"{variable}_{suffix}" for suffix in suffixes},
        }
        for variable in VARIABLES
    )
    return df.selectExpr(*keys, rows(records))


def with_targets(panel: DataFrame, purge_at: date | None = None) -> DataFrame:
    """Add one column per forecast target: the future mean, or null if either it or the current mean is null.

    With ``purge_at``, rows before that month get a null target if the target falls in that month or later.
    """
    columns = {}
    for name, (column, horizon) in TARGETS.items():
        condition = f"{column} IS NOT NULL"
        if purge_at:
            boundary = literal(purge_at)
            condition += f" AND (period >= {boundary} OR lead(period, {horizon}) OVER ({_ENTITY_WINDOW}) < {boundary})"
        columns[name] = (
            f"CASE WHEN {condition} THEN lead({column}, {horizon}) OVER ({_ENTITY_WINDOW}) END"
        )
    return extend(panel, **columns)


def unpivot_targets(
    panel: DataFrame, cutoff: date | None, predictions: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot the non-null targets of :func:`with_targets`, assigning ``train`` or ``test`` by source month.

    ``predictions`` optionally maps each target to a column, which is returned as ``predicted``.
    """
    records = (
        {"target": literal(name), "current_value": target.column, "target_value": name}
        | ({"predicted": predictions[name]} if predictions else {})
        for name, target in TARGETS.items()
    )
    split_expr = f"if(period >= {literal(cutoff)}, 'test', 'train') AS split"
    unpivoted = panel.selectExpr(*CELL_KEYS, split_expr, rows(records)).filter(
        "target_value IS NOT NULL"
    )
    return unpivoted.selectExpr("target", "* EXCEPT (target)")
