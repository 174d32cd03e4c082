"""Test histograms, box plots, correlations and approximate percentiles."""

import math

from pytest import approx

from stormwarden.operators import distributions
from stormwarden.operators.exploration import correlations
from stormwarden.operators.frames import create_local_frame
from tests.support import collect_sorted_tuples


def counts(spark, **groups):
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    return distributions.count_frequencies(
        create_local_frame(spark, rows, "k string, value double"), ["k"]
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark):
    histogram_df = distributions.histogram(
        counts(spark, edges=[0, 0.3, 0.3, 0.6 - 1e-12, 0.7, 1], flat=[2, 2]), ["k"], 10
    )
    rows = collect_sorted_tuples(
        histogram_df, "k", "bin", "n", "bin_start", "bin_end", "density"
    )
    assert [row[2] for row in rows[:10]] == [1, 0, 0, 2, 0, 0, 1, 1, 0, 1]
    assert sum(row[5] * (row[4] - row[3]) for row in rows[:10]) == approx(1)
    assert (rows[10][3], rows[15][2], rows[19][4]) == (1.5, 2, 2.5)


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(spark):
    frequencies_df = counts(
        spark, fence=[1, 2, 3, 4, 7], out=[1, 2, 3, 4, 7.1], gap=[0, 0, 0, 8]
    )
    assert collect_sorted_tuples(distributions.box_plot(frequencies_df, ["k"])) == [
        ("fence", 5, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
        ("gap", 4, 0.0, 0.0, 2.0, 0.0, 2.0, 1),
        ("out", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
    ]


def test_correlation_is_null_for_constant_column(spark):
    rows = [(x, -2 * x, 5.0, None) for x in (1.0, 2.0, 4.0)]
    df = create_local_frame(spark, rows, "x double, y double, c double, e double")
    actual = {(a, b): r for a, b, _, r in correlations(df, df.columns).collect()}
    assert len(actual) == 9
    assert (actual["x", "x"], actual["x", "y"], actual["x", "c"], actual["c", "c"]) == (
        approx(1),
        approx(-1),
        None,
        None,
    )


def assert_within_rank_error(estimate, values, quantile, relative_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - relative_error) * n)
    max_rank = math.ceil((quantile + relative_error) * n + 1)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )
