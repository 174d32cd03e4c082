"""Percentiles, summary statistics, box plots and histograms.

The exact operators take *frequency tables*: one row per group and distinct ``value`` with its count ``n``. Repeated
values, such as a rain gauge's zero readings, are aggregated before the first shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stormwarden.functions.sql import literal
from stormwarden.operators import moments
from stormwarden.operators.frames import aggregate, fill_missing_rows, extend
from stormwarden.operators.joins import Lookup
from stormwarden.operators.ordering import with_running_totals
from stormwarden.sources.storage import materialize

SUMMARY_SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Values within this distance of a bin edge or box-plot fence are treated as lying on it.
EDGE_TOLERANCE = 1e-9


def count_frequencies(
    df: DataFrame, by: Sequence[str], value: str = "value"
) -> DataFrame:
    """Count the occurrences of each distinct non-null value per group."""
    values = df.selectExpr(*by, f"{value} AS value").filter("value IS NOT NULL")
    return aggregate(values, [*by, "value"], n="count(*)")


def as_moments(counts: DataFrame) -> DataFrame:
    """Convert a frequency table to moments that can be merged to any coarser grain."""
    return extend(counts, total="n * value", m2="0D", min="value", max="value")


def exact_percentiles(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float], **extra: str
) -> DataFrame:
    """Compute ``n`` and exact percentiles per group of a frequency table.

    Each percentile is linearly interpolated at position ``quantile * (n - 1)``.
    Unlike Spark's ``percentile``, this never holds all of a group's values in one task.
    """

    def percentile_expr(quantile: float) -> str:
        # Decimal arithmetic keeps integer positions exact, so the result then equals one of the input values.
        position = f"({quantile}BD * (reached_total - 1))"
        lower, upper = (
            f"min(value) FILTER (WHERE reached > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return (
            f"{lower} + ({upper} - {lower}) * double({quantile}BD * (sum(n) - 1) % 1)"
        )

    measures = {
        "n": "sum(n)",
        **{name: percentile_expr(quantile) for name, quantile in quantiles.items()},
        **extra,
    }
    return aggregate(
        with_running_totals(counts, by, ["value"], reached="n"), by, **measures
    )


def approximate_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute each group's exact ``n`` and percentiles from a mergeable sketch, within ``rank_error * n`` ranks."""
    accuracy = int(4 / rank_error)
    estimates = f"percentile_approx({value}, {literal(quantiles.values())}, {accuracy})"
    grouped = aggregate(
        df.filter(f"{value} IS NOT NULL"), by, n="count(*)", estimates=estimates
    )
    return grouped.selectExpr(
        *by,
        "n",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )


def describe(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles per group of a frequency table."""
    summary = moments.finalize_moments(
        exact_percentiles(
            as_moments(counts), by, SUMMARY_SHARES, **moments.MERGE_AGGREGATES
        )
    )
    return summary.select(*by, "n", "mean", "std", "min", *SUMMARY_SHARES, "max")


def box_plot(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, Tukey whiskers (1.5 * IQR) and the outlier count per group of a frequency table."""
    counts = materialize(counts)
    quartiles = exact_percentiles(
        counts, by, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ).drop("n")
    margin = f"(1.5D * (q3 - q1) + {literal(EDGE_TOLERANCE)})"
    flagged = extend(
        Lookup(quartiles, by).attach(counts),
        inside=f"value BETWEEN q1 - {margin} AND q3 + {margin}",
    )
    box_stats = aggregate(
        flagged,
        [*by, "q1", "median", "q3"],
        n="sum(n)",
        whisker_low="least(q1, min(value) FILTER (WHERE inside))",
        whisker_high="greatest(q3, max(value) FILTER (WHERE inside))",
        n_outliers="sum(if(inside, 0, n))",
    )
    return box_stats.select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def histogram(
    counts: DataFrame, by: Sequence[str], bins: int, tolerance: float = EDGE_TOLERANCE
) -> DataFrame:
    """Compute ``n`` and ``density`` for equal-width bins over each group's range, including empty bins.

    A value on an inner edge falls in the upper bin. A zero-width range is padded by 0.5 on each side.
    """
    counts = materialize(counts)
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = Lookup(
        aggregate(
            counts, by, low=f"min(value) - {margin}", high=f"max(value) + {margin}"
        ),
        by,
    )
    width = f"((high - low) / {bins})"
    position = f"coalesce(try_divide(value - low + {literal(tolerance)}, {width}), 0D)"
    binned = extend(ranges.attach(counts), bin=f"int(least({position}, {bins - 1}))")
    keys = [*by, "low", "high"]
    filled = fill_missing_rows(
        aggregate(binned, [*keys, "bin"], n="sum(n)"),
        keys,
        "bin",
        f"sequence(0, {bins - 1})",
    )
    return filled.selectExpr(
        *by,
        "bin",
        f"low + bin * {width} AS bin_start",
        f"if(bin = {bins - 1}, high, low + (bin + 1) * {width}) AS bin_end",
        "n",
        f"try_divide(n, sum(n) OVER (PARTITION BY {', '.join(keys)}) * {width}) AS density",
    )
