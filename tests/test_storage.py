"""Tests for shared storage: scratch table locations and overwriting published tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from stormwarden.operators.joins import Lookup
from stormwarden.sources.storage import (
    OutputTables,
    drop_scratch_tables,
    materialize,
    get_shared_dir,
)
from tests.support import collect_sorted_tuples


def test_scratch_tables_are_written_to_shared_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_only_scratch_tables_are_dropped(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    named_df = materialize(spark.range(3), str(tmp_path / "named"))
    scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
    drop_scratch_tables(scratch_df, named_df)
    assert (
        scratch_dir.parent.exists()
        and not scratch_dir.exists()
        and named_df.count() == 3
    )


def make_session_without_shared_dir(master, **settings):
    sc = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=sc)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_shared_dir(master))


def test_local_session_uses_stable_shared_dir_under_local_dir(tmp_path):
    session = make_session_without_shared_dir(
        "local[2]", **{"spark.local.dir": f"{tmp_path},/elsewhere"}
    )
    assert get_shared_dir(session) == get_shared_dir(session)
    assert Path(get_shared_dir(session)).parent == tmp_path


def test_lookup_join_strategy_uses_uncompressed_size(spark, like_a_cluster):
    def get_join_plan(lookup_df):
        return (
            Lookup(lookup_df, ["id"])
            .attach(spark.range(5))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    compressible_df = spark.range(4000).selectExpr(
        "id", "array(struct(repeat('x', 10000) AS text)) AS nested"
    )
    assert "SortMergeJoin" in get_join_plan(compressible_df)
    assert "SortMergeJoin" not in get_join_plan(compressible_df.limit(100))


def test_publish_overwrites_existing_table(spark, tmp_path):
    outputs = OutputTables(spark, str(tmp_path))
    outputs.publish(
        "numbers",
        spark.range(3).selectExpr("id", "'old' AS kind"),
        partition_by=["kind"],
    )
    outputs.publish(
        "numbers",
        spark.range(1).selectExpr("id", "'new' AS kind"),
        partition_by=["kind"],
    )
    assert collect_sorted_tuples(outputs.read("numbers")) == [(0, "new")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    outputs = OutputTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    outputs.publish("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        outputs.publish(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert collect_sorted_tuples(outputs.read("numbers")) == [(0,), (1,)]
