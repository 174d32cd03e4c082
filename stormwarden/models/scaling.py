"""Feature standardisation using the population standard deviation (MLlib's scaler uses the sample one)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormwarden.functions.sql import is_nearly_constant, array, literal
from stormwarden.functions.vectors import feature_vector, zero_filled
from stormwarden.operators.frames import aggregate, create_local_frame


@dataclass(frozen=True)
class FeatureScaler:
    """The mean and standard deviation of each feature, in feature order. Missing values are always treated as 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler | None:
        """Fit in one pass, or return None for empty input. Constant features get a standard deviation of 1."""
        values = df.selectExpr(
            f"posexplode({feature_vector(features)}) AS (position, value)"
        )
        is_constant = is_nearly_constant("min(value)", "max(value)")
        stats = aggregate(
            values,
            ["position"],
            mean=f"if({is_constant}, min(value), avg(value))",
            deviation=f"if({is_constant}, 1D, stddev_pop(value))",
        ).collect()
        if not stats:
            return None
        _, means, deviations = zip(*sorted(stats))
        return cls(tuple(features), means, deviations)

    @classmethod
    def identity(cls, features: Sequence[str]) -> FeatureScaler:
        """Return a no-op scaler (mean 0, standard deviation 1)."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    def columns(self) -> dict[str, str]:
        """Return a SQL expression for each scaled feature."""
        return {
            feature: f"({zero_filled(feature)} - {literal(mean)}) / {literal(deviation)}"
            for feature, mean, deviation in zip(
                self.features, self.means, self.deviations
            )
        }

    def vector(self) -> str:
        """Return a SQL expression for the array of all scaled features."""
        return array(self.columns().values())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler to a DataFrame with one row per feature."""
        records = zip(
            range(len(self.features)), self.features, self.means, self.deviations
        )
        return create_local_frame(
            spark,
            records,
            "position int, feature string, mean double, deviation double",
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> FeatureScaler:
        """Load a scaler from the output of :meth:`to_frame`."""
        _, features, means, deviations = zip(*sorted(df.collect()))
        return cls(features, means, deviations)
