"""Tests for the end-to-end pipeline's settings and job catalog."""

import json
import re
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx
from stormwarden.config import RandomForestConfig, Settings
from stormwarden.operators.features import BASE_FEATURES
from stormwarden.plans.catalog import JOBS


def test_settings_override_defaults():
    settings = Settings.from_toml(
        'seed = 7\n[forest]\ntrees = 9\n[extraction]\nauthorities = ["X"]'
    )
    assert (settings.seed, settings.forest, settings.extraction.authorities) == (
        7,
        RandomForestConfig(9, 10, 5),
        ("X",),
    )


@pytest.mark.parametrize(
    "text",
    [
        "sede = 7",
        "seed = 0.5",
        "wet_months = ['May']",
        "forest = 3",
        "splitting.train_ratio = 1",
        "alerting.red = 0.1",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_all_jobs_are_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(JOBS)
