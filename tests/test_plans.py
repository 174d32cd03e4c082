"""Tests for the query plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from stormwarden.config import DEFAULTS
from stormwarden.operators.cleaning import select_readings
from stormwarden.plans.catalog import JOBS
from stormwarden.plans.study import StudyPipeline
from stormwarden.sources.tables import read_readings


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_department_filter_is_pushed_down(spark, tiny_data, plan):
    plan_text = plan(
        select_readings(read_readings(spark, tiny_data), DEFAULTS.extraction)
    )
    assert plan_text.count("EqualTo(department,SIERRALTA)") == 3


@pytest.mark.usefixtures("like_a_cluster")
def test_dense_panel_and_window_features_add_no_shuffle(spark, tiny_data, plan):
    pipeline = StudyPipeline.open(spark, tiny_data)
    weather_ops = parse_plan_operators(plan(pipeline.weather_panel))
    feature_ops = parse_plan_operators(plan(pipeline.feature_panel))
    assert feature_ops.count("Exchange") == weather_ops.count("Exchange") == 2
    assert "Exchange" not in feature_ops[feature_ops.index("Generate") :]
    assert feature_ops.count("Window") == 4


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "job", ["pair_distances", "type_labels", "ranking_metrics", "confusion_matrix"]
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, tiny_data, plan, job
):
    plan_text = plan(JOBS[job](spark, tiny_data))
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan_text
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimised logical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.mark.parametrize("job", ["enrich_incidents", "antecedent_weather"])
def test_readings_are_parsed_once_for_stations_and_weather(
    spark, tiny_data, plan, written_plans, job
):
    result_plan = plan(JOBS[job](spark, tiny_data))
    assert (
        sum(
            "observed_value" in plan_text for plan_text in [*written_plans, result_plan]
        )
        == 1
    )
