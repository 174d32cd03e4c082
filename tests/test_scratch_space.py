"""Tests that scratch space used by a single training step is released before the next step."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from stormwarden.sources import storage
from stormwarden.sources.storage import materialize
from tests.support import reports


def capture_scratch_files(module, monkeypatch):
    """Patch the module's `materialize` and return a list that accumulates the paths of the files it writes."""
    files = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        files.extend(Path(urlparse(file).path) for file in materialized_df.inputFiles())
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return files


def test_materializing_large_table_cleans_up_shuffle_files(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def find_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(storage, "RELEASE_BYTES", 1)
    files_before = find_shuffle_files()
    materialized_df = materialize(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 30
    while find_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert find_shuffle_files() <= files_before
    assert materialized_df.count() == 1000
