"""Fixtures for the sample, edge-case and empty corpora."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from stormwarden.llm import jobs
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df


@pytest.fixture(scope="session")
def sample(spark: SparkSession, small_data: str) -> DataFrame:
    return jobs.read(spark, small_data, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample: DataFrame) -> dict[int, str]:
    return dict(sample.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    """Return a corpus of the edge-case texts, plus a duplicate of document 3 and a row with a null ID."""
    return make_corpus_df(
        spark,
        [
            *EDGE_CASE_TEXTS.items(),
            (3, EDGE_CASE_TEXTS[3]),
            (None, "nobody wrote this"),
        ],
    )


@pytest.fixture(scope="session")
def nothing(spark: SparkSession) -> DataFrame:
    return make_corpus_df(spark, [])
