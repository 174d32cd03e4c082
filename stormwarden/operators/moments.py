"""Summary statistics that can be merged without rescanning the source rows.

*Moments* are ``n``, ``total``, ``m2`` (the sum of squared deviations from the mean), ``min`` and ``max``. Readings
are aggregated into moments once; rollups to coarser grains and late-arriving data only need to merge them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormwarden.operators.frames import aggregate, extend

STATISTICS = ("mean", "std", "min", "max")

# The between-group sum of squares, sum(n * (mean - overall mean)^2). The covariance form takes a single pass
# and avoids the catastrophic cancellation caused by subtracting two large sums of squares.
_BETWEEN_GROUP_M2 = "count(*) * (covar_pop(total, total / n) - sum(total) / sum(n) * covar_pop(n, total / n))"

MERGE_AGGREGATES = {
    "n": "sum(n)",
    "total": "sum(total)",
    "m2": f"sum(m2) + greatest(0D, {_BETWEEN_GROUP_M2})",
    "min": "min(min)",
    "max": "max(max)",
}


def compute_moments(df: DataFrame, keys: Sequence[str], **extra: str) -> DataFrame:
    """Compute the moments of the non-null ``value`` column per key, plus any extra aggregates."""
    return aggregate(
        df,
        keys,
        n="count(*)",
        total="sum(value)",
        m2="var_pop(value) * count(*)",
        min="min(value)",
        max="max(value)",
        **extra,
    )


def merge_moments(moments: DataFrame, keys: Sequence[str], **extra: str) -> DataFrame:
    """Merge partial moments per key and compute any extra aggregates."""
    return aggregate(moments, keys, **MERGE_AGGREGATES, **extra)


def finalize_moments(moments: DataFrame) -> DataFrame:
    """Convert moments to ``mean`` and sample ``std``. A constant group gets exactly its value and a std of 0."""
    return extend(
        moments,
        mean="if(min = max, min, total / n)",
        std="CASE WHEN n > 1 THEN if(min = max, 0D, sqrt(m2 / (n - 1))) END",
    ).drop("total", "m2")
