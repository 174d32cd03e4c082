"""Test scaling, classifiers and forecasters on synthetic panel data with a known signal, using held-out months."""

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from stormwarden.models.scaling import FeatureScaler
from stormwarden.operators.features import BASE_FEATURES
from stormwarden.operators.frames import extend, create_local_frame
from stormwarden.operators.metrics import select_best_threshold, threshold_sweep
from stormwarden.operators.splits import TemporalSplit
from stormwarden.sources.storage import materialize
from tests.support import collect_sorted_tuples

CUTOFF = date(2020, 10, 1)
FEATURES = ("prec_mean", "prec_max", "temp_mean", "hum_mean", "hum_n")


@pytest.fixture(scope="module")
def panel(spark):
    """Build a synthetic monthly panel in which heavy rainfall drives the incident label.

    Temperature has a constant mean per entity, and rainfall is independent across months.
    """
    rng, n_entities = np.random.default_rng(6), 100
    rainfall = rng.normal(size=12 * n_entities)
    columns = {
        "entity": np.repeat([f"E{i:03d}" for i in range(n_entities)], 12),
        "period": [date(2020, month, 1) for month in range(1, 13)] * n_entities,
        "label": (rainfall + rng.normal(0, 0.3, rainfall.size) > 1.3).astype(np.int32),
        "prec_mean": rainfall,
        "prec_max": rng.normal(size=rainfall.size),
        "temp_mean": np.repeat(rng.uniform(5, 30, n_entities), 12)
        + rng.normal(size=rainfall.size),
        "hum_mean": pa.array(
            rng.normal(size=rainfall.size), mask=rng.random(rainfall.size) < 0.2
        ),
    }
    null_features = {
        name: "double(NULL)" for name in BASE_FEATURES if name not in columns
    }
    panel_df = materialize(
        extend(spark.createDataFrame(pa.table(columns)), **null_features)
    )
    return TemporalSplit(CUTOFF, "entity >= 'E080'").apply(panel_df)


def test_scaler_uses_population_stddev_after_filling_nulls_with_zero(spark):
    df = create_local_frame(
        spark, [(None, 0.1), (4, 0.1)], "count int, constant double"
    )
    scaler = FeatureScaler.fit(df, df.columns)
    assert scaler == FeatureScaler(("count", "constant"), (2.0, 0.1), (2.0, 1.0))
    assert collect_sorted_tuples(df.selectExpr(scaler.vector())) == [
        ([-1.0, 0.0],),
        ([1.0, 0.0],),
    ]
    assert FeatureScaler.from_frame(scaler.to_frame(spark)) == scaler
    assert FeatureScaler.fit(df.limit(0), df.columns) is None
