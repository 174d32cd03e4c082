"""Tests for panel construction, features, targets and temporal splits."""

from collections import Counter
from datetime import date
from itertools import product

import pytest
from pytest import approx

from stormwarden.config import SplitConfig
from stormwarden.operators import features
from stormwarden.operators.frames import extend, create_local_frame
from stormwarden.operators.splits import find_cutoff_period, compute_temporal_split
from stormwarden.plans import panel
from stormwarden.plans.study import StudyPipeline
from stormwarden.sources.storage import OutputTables
from tests.support import make_reading, reports, collect_sorted_tuples, write_tables


def month(number):
    return date(2020, number, 1)


def make_series_df(spark, values):
    rows = [
        ("A", month(number), value, value)
        for number, value in enumerate(values, start=1)
    ]
    return create_local_frame(
        spark, rows, "entity string, period date, temp_mean double, prec_mean double"
    )


def evaluate_by_period(df, expression):
    return [
        row[1]
        for row in collect_sorted_tuples(
            extend(df, result=expression), "period", "result"
        )
    ]


def test_builds_and_splits_minimal_panel(spark, tmp_path):
    incidents = zip(
        "AABBB", ["2020-03-10", "2020-07-05", "2020-11-20", "2020-11-21", "2019-01-01"]
    )
    data_dir = write_tables(
        tmp_path / "data",
        temperature_readings=[
            make_reading(name, str(month(m)), x)
            for name, m, x in product("AB", range(1, 13), (18, 26))
        ],
        incident_reports=reports(
            *({"municipality": name, "occurred_at": day} for name, day in incidents)
        ),
    )
    panel_df = panel.feature_panel(spark, data_dir, output_dir=str(tmp_path))
    assert panel_df.columns == [
        "entity",
        "period",
        "n_incidents",
        "label",
        *features.BASE_FEATURES,
    ]
    assert len(features.BASE_FEATURES) == 43
    positives = collect_sorted_tuples(
        panel_df.filter("label = 1"), "entity", "period", "n_incidents"
    )
    assert positives == [("A", month(3), 1), ("A", month(7), 1), ("B", month(11), 2)]
    assert (
        collect_sorted_tuples(
            panel_df, "temp_mean", "temp_zscore", "temp_pct", "hum_mean"
        )
        == [(22.0, 0.0, 6.5 / 12, None)] * 24
    )
    assert collect_sorted_tuples(
        OutputTables(spark, str(tmp_path)).read("panel_balance")
    ) == [("panel", 24, 3, 21, 0.125, 7.0)]

    split_rows = panel.temporal_split(spark, data_dir).collect()
    assert {row.cutoff for row in split_rows} == {month(10)}
    assert Counter(row.split for row in split_rows) == {
        "train": 15,
        "validation": 3,
        "test": 6,
    }
    assert sorted(row[:2] for row in split_rows if row.split == "validation") == [
        ("B", month(m)) for m in (7, 8, 9)
    ]


def test_regional_imputation_is_applied_per_column(spark, tmp_path):
    readings = [("ONCE", 10), ("TWICE", 20), ("TWICE", 30)]
    data_dir = write_tables(
        tmp_path,
        temperature_readings=[
            make_reading(name, "2020-01-09", value) for name, value in readings
        ],
        incident_reports=reports(
            {"municipality": "No station", "occurred_at": "unknown"}
        ),
    )
    actual = collect_sorted_tuples(
        StudyPipeline.open(spark, data_dir).weather_panel,
        "entity",
        "temp_mean",
        "temp_std",
        "temp_max",
        "temp_n",
    )
    assert actual == [
        ("NO STATION", 20.0, approx(10), 30.0, None),
        ("ONCE", 10.0, approx(10), 10.0, 1),
        ("TWICE", 25.0, approx(50**0.5), 30.0, 2),
    ]


def test_lags_and_rolling_means_exclude_current_row(spark):
    df = make_series_df(spark, [1.0, None, 3.0, 8.0, 2.0])
    assert evaluate_by_period(df, features.lags("temp")["temp_lag2"]) == [
        None,
        None,
        1,
        None,
        3,
    ]
    assert evaluate_by_period(df, features.rolling_means("temp")["temp_roll3"]) == [
        None,
        1,
        1,
        2,
        5.5,
    ]


def test_percentile_rank_averages_ties(spark):
    df = make_series_df(spark, [1.0, 2.0, 2.0 + 1e-13, 5.0, None])
    assert evaluate_by_period(df, features.percentile_rank("temp")) == [
        0.25,
        0.625,
        0.625,
        1,
        None,
    ]


def test_zscore_ignores_floating_point_error(spark):
    df = make_series_df(spark, [0.1 + 0.2, 0.3, 0.3, None])
    assert evaluate_by_period(df, features.zscore("temp")) == [
        approx(0, abs=1e-12)
    ] * 3 + [None]


@pytest.mark.parametrize(
    ("later", "zscore", "rank"), [(2.0, 0, 0.625), (-8.0, -10, 0.25), (102.0, 100, 1)]
)
def test_leak_free_features_are_fit_only_on_pre_cutoff_months(
    spark, later, zscore, rank
):
    df = make_series_df(spark, [1.0, 2.0, 3.0, later])
    assert evaluate_by_period(df, features.zscore("temp", before=month(4))) == [
        -1,
        0,
        1,
        zscore,
    ]
    assert evaluate_by_period(
        df, features.percentile_rank("temp", before=month(4))
    ) == [1 / 3, 2 / 3, 1, rank]


def test_targets_can_be_purged_at_cutoff(spark):
    df = make_series_df(spark, [1.0, None, 3.0, 4.0, 5.0, 6.0])
    assert evaluate_by_period(features.with_targets(df), "prec_t1") == [
        None,
        None,
        4,
        5,
        6,
        None,
    ]
    assert evaluate_by_period(features.with_targets(df), "prec_t3") == [
        4,
        None,
        6,
        None,
        None,
        None,
    ]
    assert evaluate_by_period(
        features.with_targets(df, purge_at=month(5)), "prec_t1"
    ) == [None, None, 4, None, 6, None]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("entities", "months", "order"),
    [
        (41, 9, "entity"),
        (41, 9, "period"),
        (7, 2, "period"),
        (1, 2, "entity"),
        (3, 1, "entity"),
    ],
)
def test_validation_split_takes_last_rows_before_cutoff(spark, entities, months, order):
    names = [f"d'{i}" for i in range(entities)]
    periods = [month(m + 1) for m in range(months)]
    grid_df = create_local_frame(
        spark, product(names, periods), "entity string, period date"
    )
    split_config = SplitConfig(validation_order=order)
    split = compute_temporal_split(
        grid_df.select("entity").distinct(),
        periods,
        find_cutoff_period(periods, split_config),
        split_config,
    )

    cutoff = periods[months * 4 // 5]
    pre_cutoff_keys = [key for key in product(names, periods) if key[1] < cutoff]
    pre_cutoff_keys.sort(key=lambda key: key if order == "entity" else key[::-1])
    expected = dict.fromkeys(product(names, periods), "test") | dict.fromkeys(
        pre_cutoff_keys, "train"
    )
    validation_size = (
        max(1, len(pre_cutoff_keys) // 5)
        if order == "entity"
        else entities * max(1, periods.index(cutoff) // 5)
    )
    expected |= dict.fromkeys(pre_cutoff_keys[-validation_size:], "validation")
    assert {row[:2]: row.split for row in split.apply(grid_df).collect()} == expected
