"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stormwarden.operators import joins


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # One test loses shuffle output repeatedly, exceeding Spark's default limit on consecutive stage attempts.
        "spark.stage.maxConsecutiveAttempts": "30",
        # DST skips midnight in this zone, which exposes any logic that depends on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        # Small test tables run fastest with low memory settings.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tests")
        .config(map=options)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the join thresholds so no lookup is broadcast and moderately frequent keys count as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
