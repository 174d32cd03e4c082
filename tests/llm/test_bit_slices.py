"""Test bit-sliced nearest-neighbour search against brute-force dot products."""

import math
import random

import pytest

from stormwarden.llm import jobs
from stormwarden.llm.bit_slices import BitSlicedIndex, quantise_embeddings
from stormwarden.operators.frames import extend, create_local_frame


def make_embeddings_df(spark, rows):
    return extend(
        create_local_frame(spark, rows, "vec_id bigint, embedding array<double>"),
        vector="1",
        block="2",
        batch="3",
    )


def brute_force_neighbors(rows, query_stride, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    neighbors = []
    for query_id, query in dict(vectors).items():
        if query_id % query_stride == 0:
            scores = [
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in vectors
                if vec_id != query_id
            ]
            neighbors += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
            ]
    return sorted(neighbors)


def search(df, query_stride, k, **index_options):
    vectors_df = quantise_embeddings(df)
    index = BitSlicedIndex.build(vectors_df, **index_options)
    return sorted(
        index.search(
            vectors_df.filter(f"vec_id % {query_stride} = 0"), k, batch_size=8
        ).collect()
    )


@pytest.mark.parametrize("spread", [1 / 256, 1, 1000])
def test_multi_block_search_matches_brute_force_with_and_without_ties(
    spark, like_a_cluster, spread
):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(5)])
        for vec_id in range(-20, 400)
    ]
    assert search(
        make_embeddings_df(spark, rows), 10, 7, block_components=1500
    ) == brute_force_neighbors(rows, 10, 7)


def test_search_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, []),
        (2, [0.0, 0.0]),
        (3, [-3.0]),
        (4, [1.0, -1.0, 5.0]),
    ]
    valid_rows += [(5, [8e6, -8e6]), (6, [-8e6, 8e6]), (7, [-0.001, 0.001])]
    invalid_rows = [
        (8, None),
        (9, [1.0, None]),
        (10, [math.nan]),
        (11, [-math.inf]),
        (12, [1e30]),
        (None, [1.0]),
    ]
    assert search(
        make_embeddings_df(spark, valid_rows + invalid_rows), 1, 20
    ) == brute_force_neighbors(valid_rows, 1, 20)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0])],
        [(vec_id, [0.5, 0.5]) for vec_id in range(70)],
        [(0, []), (1, [])],
    ],
)
def test_search_handles_degenerate_inputs(spark, rows):
    assert search(make_embeddings_df(spark, rows), 50, 5) == brute_force_neighbors(
        rows, 50, 5
    )


def test_nearest_neighbours_job_matches_brute_force(spark, small_data):
    rows = (
        jobs.read(spark, small_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sorted(
        jobs.find_nearest_neighbours(spark, small_data).collect()
    ) == brute_force_neighbors(rows, 50, 5)
