"""Domain constants and the configuration object shared by all jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, NamedTuple

# Temperature, precipitation and relative humidity.
VARIABLES = ("temp", "prec", "hum")

# Weight of each impact count in the severity index of an incident.
SEVERITY_WEIGHTS = {
    "families": 1,
    "homes_destroyed": 5,
    "homes_damaged": 2,
    "injured": 10,
    "dead": 50,
}

# Risk states are in ascending order of severity; alert levels are in descending order.
RISK_STATES = ("low", "medium", "high")
ALERT_LEVELS = ("red", "orange", "yellow", "none")


class ForecastTarget(NamedTuple):
    """A weather forecast target: the panel column to predict and the horizon in rows."""

    column: str
    horizon: int


TARGETS = {
    "temp_t1": ForecastTarget("temp_mean", 1),
    "prec_t1": ForecastTarget("prec_mean", 1),
    "prec_t3": ForecastTarget("prec_mean", 3),
}


@dataclass(frozen=True)
class ExtractionConfig:
    """Filters that select the raw rows for a run. The year range is inclusive."""

    department: str = "SIERRALTA"
    first_year: int = 2020
    last_year: int = 2024
    authorities: tuple[str, ...] = ("CAS", "CDMB")


@dataclass(frozen=True)
class SplitConfig:
    """Settings for splitting the panel into train, validation and test sets.

    ``validation_order`` is ``"entity"`` to hold out the last municipalities by name, or ``"period"`` to hold out
    the latest training months in full. ``purge_targets`` drops forecast examples whose target is in the test months.
    ``leak_free`` fits z-scores, percentile ranks and climate profiles on the training months only.
    ``choose_on`` is the split whose F1 score is used to select the classifier: ``"test"`` or ``"validation"``.
    """

    train_ratio: float = 0.8
    validation_ratio: float = 0.2
    validation_order: str = "entity"
    purge_targets: bool = False
    leak_free: bool = False
    choose_on: str = "test"

    def __post_init__(self) -> None:
        if not (0 < self.train_ratio < 1 and 0 < self.validation_ratio < 1):
            raise ValueError(
                "train_ratio and validation_ratio must lie strictly between 0 and 1"
            )
        if self.validation_order not in ("entity", "period"):
            raise ValueError("validation_order must be 'entity' or 'period'")
        if self.choose_on not in ("test", "validation"):
            raise ValueError("choose_on must be 'test' or 'validation'")


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest hyperparameters."""

    trees: int
    depth: int
    leaf_rows: int


@dataclass(frozen=True)
class GradientBoostingConfig:
    """Gradient-boosted classifier hyperparameters."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8


@dataclass(frozen=True)
class LogisticRegressionConfig:
    """Logistic regression hyperparameters. The objective is ``loss_weight * log loss + 0.5 * squared L2 norm``."""

    loss_weight: float = 0.5
    iterations: int = 2000


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustering climate profiles.

    ``silhouette_error`` bounds the standard error of the estimated silhouette score. The estimate compares a sample of
    ``1 / silhouette_error ** 2`` profiles against all others, so halving the error quadruples the work.
    """

    max_clusters: int = 10
    search_starts: int = 10
    final_starts: int = 20
    silhouette_error: float = 0.007

    def __post_init__(self) -> None:
        if self.max_clusters < 2 or min(self.search_starts, self.final_starts) < 1:
            raise ValueError("clustering needs at least two clusters and one start")
        if not 0 < self.silhouette_error <= 0.1:
            raise ValueError("silhouette_error must be above 0 and at most 0.1")


@dataclass(frozen=True)
class OversamplingConfig:
    """Nearest-neighbour settings for SMOTE oversampling of the minority class.

    The search for a row's ``neighbours`` probes another cell if its boundary is closer than ``reach`` times the
    distance to the farthest neighbour in the row's own cell. A reach of 1 gives an exact search. Neighbours rarely lie
    directly across a boundary, so 0.5 finds almost all of them at a much lower cost.
    """

    neighbours: int = 5
    reach: float = 0.5

    def __post_init__(self) -> None:
        if self.neighbours < 1 or not 0 < self.reach <= 1:
            raise ValueError(
                "oversampling needs at least one neighbour and a reach above 0 and at most 1"
            )


@dataclass(frozen=True)
class AlertConfig:
    """Weights and thresholds that map a predicted probability to an alert level.

    ``prior_odds_ratio`` multiplies the odds of every probability. Set it to the true odds of an incident divided
    by the odds in the training set to correct for class rebalancing.
    """

    rarity_gain: float = 0.15
    rain_gain: float = 0.10
    prior_odds_ratio: float = 1.0
    lower_share: float = 0.33
    upper_share: float = 0.66
    posterior_weight: float = 0.7
    outlook_weight: float = 0.3
    red: float = 0.5
    orange: float = 0.25
    yellow: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.lower_share <= self.upper_share <= 1:
            raise ValueError(
                "lower_share and upper_share must be ordered and lie between 0 and 1"
            )
        if not self.yellow <= self.orange <= self.red:
            raise ValueError("the alert bands must rise from yellow to red")


@dataclass(frozen=True)
class StreamingConfig:
    """Rate limit and trigger settings for streaming queries.

    ``files_per_batch`` caps the input files per micro-batch; 0 means no limit. Without an ``interval``, a query
    processes the available data and stops. With one, such as ``"5 minutes"``, it polls for new files at that interval
    until it is stopped.
    """

    files_per_batch: int = 0
    interval: str = ""


@dataclass(frozen=True)
class Settings:
    """All tunable settings. The defaults describe the standard monthly run.

    The incident type classifier is fitted on all training rows, unless ``type_fit_rows`` is set above 0 to cap
    them for a faster run. All rows are still counted and scored.
    """

    extraction: ExtractionConfig = ExtractionConfig()
    splitting: SplitConfig = SplitConfig()
    clustering: ClusteringConfig = ClusteringConfig()
    oversampling: OversamplingConfig = OversamplingConfig()
    alerting: AlertConfig = AlertConfig()
    streaming: StreamingConfig = StreamingConfig()
    forest: RandomForestConfig = RandomForestConfig(trees=300, depth=10, leaf_rows=5)
    forecast_forest: RandomForestConfig = RandomForestConfig(
        trees=200, depth=8, leaf_rows=5
    )
    type_forest: RandomForestConfig = RandomForestConfig(
        trees=100, depth=30, leaf_rows=1
    )
    boosting: GradientBoostingConfig = GradientBoostingConfig()
    logistic: LogisticRegressionConfig = LogisticRegressionConfig()
    anomaly_z: float = 3.0
    search_radius_km: float = 100.0
    antecedent_days: int = 7
    wet_months: tuple[int, ...] = (4, 5, 10, 11)
    common_types: int = 5
    type_fit_rows: int = 0
    seed: int = 42

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> Settings:
        """Apply overrides to the default settings. Raise ``ValueError`` for an unknown key or a wrong type."""
        return _apply_override("settings", cls(), overrides)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse a TOML document and pass it to :meth:`from_mapping`."""
        return cls.from_mapping(tomllib.loads(text))


def _apply_override(name: str, default: Any, value: Any) -> Any:
    if is_dataclass(default) and isinstance(value, Mapping):
        unknown_keys = value.keys() - {field.name for field in fields(default)}
        if unknown_keys:
            raise ValueError(f"{name} has no {' or '.join(sorted(unknown_keys))}")
        changes = {
            key: _apply_override(f"{name}.{key}", getattr(default, key), item)
            for key, item in value.items()
        }
        return replace(default, **changes)
    if isinstance(default, tuple) and isinstance(value, (list, tuple)):
        return tuple(_apply_override(name, default[0], item) for item in value)
    if type(value) is type(default) or (type(value), type(default)) == (int, float):
        return type(default)(value)
    raise ValueError(f"{name} should look like {default!r}, not {value!r}")


DEFAULTS = Settings()
