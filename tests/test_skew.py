"""Tests that operators which distribute skewed keys across tasks match their naive equivalents."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pytest import approx

from stormwarden.operators import distributions, joins
from stormwarden.operators.frames import create_local_frame
from stormwarden.operators.ordering import with_rank, with_running_totals, top_rows
from tests.support import assert_same_table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_running_totals_span_partitions(spark):
    rows = [("hot" if i % 10 else None, i, i % 7) for i in range(2000)]
    df = create_local_frame(
        spark,
        random.Random(1).sample(rows, len(rows)),
        "k string, position int, amount int",
    )
    result_df = with_running_totals(df, ["k"], ["position DESC"], seen="amount")
    expected = []
    for key in ("hot", None):
        group = [row for row in reversed(rows) if row[0] == key]
        totals = list(accumulate(row[2] for row in group))
        expected += sorted(
            (*row, total, totals[-1]) for row, total in zip(group, totals)
        )
    assert collect_sorted_tuples(result_df) == expected


def test_ranks_order_by_code_point_with_nulls_last(spark):
    rows = [
        (1.0, "Z"),
        (1.0, "a"),
        (1.0, "\uffff"),
        (1.0, "\U00010000"),
        (0.5, "A"),
        (None, "A"),
    ]
    df = create_local_frame(spark, rows[::-1], "score double, name string")
    order_by = ["score DESC", "name"]
    expected = [(rank, *row) for rank, row in enumerate(rows, start=1)]
    assert (
        collect_sorted_tuples(with_rank(df, [], order_by), "rank", "score", "name")
        == expected
    )
    assert collect_sorted_tuples(top_rows(df, order_by, 4)) == expected[:4]


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "dry": np.where(rng.random(3001) < 0.6, 0, rng.gamma(2, 3, 3001)),
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    df = create_local_frame(
        spark,
        [(key, float(x)) for key in groups for x in groups[key]],
        "k string, value double",
    )
    quantiles = {"least": 0.0, "third": 0.33, "most": 0.95, "greatest": 1.0}
    percentiles_df = distributions.exact_percentiles(
        distributions.count_frequencies(df, ["k"]), ["k"], quantiles
    )
    assert collect_sorted_tuples(percentiles_df) == [
        approx((key, len(values), *np.quantile(values, list(quantiles.values()))))
        for key, values in groups.items()
    ]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    keys = ["hot"] * 900 + [None] * 300 + ["unknown"] * 50 + ["cold"]
    skewed_df = create_local_frame(
        spark, [(key, i // 3) for i, key in enumerate(keys)], "k string, v int"
    )
    lookup_df = create_local_frame(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
        "k string, w int",
    )
    joined_df = joins.Lookup(lookup_df, ["k"]).attach(skewed_df, how)
    assert_same_table(joined_df, skewed_df.join(lookup_df, "k", how))
    rows_per_partition = Counter(
        row[0]
        for row in joined_df.filter("k = 'hot'")
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_tiled_join_emits_each_pair_once_with_bounded_tile_size(spark):
    left_df = create_local_frame(
        spark, [(i % 10 == 0, i) for i in range(200)], "k boolean, a int"
    )
    right_df = create_local_frame(
        spark, [(False, i) for i in range(90)], "k boolean, b int"
    )
    left_tiles_df, right_tiles_df = joins.partition_into_tiles(
        left_df, right_df, "k", side=20
    )
    pairs_df = left_tiles_df.join(right_tiles_df, ["k", *joins.TILE_KEYS])
    assert collect_sorted_tuples(pairs_df, "k", "a", "b") == collect_sorted_tuples(
        left_df.join(right_df, "k")
    )
    assert (
        max(Counter(collect_sorted_tuples(pairs_df, *joins.TILE_KEYS)).values())
        < 3 * 20 * 20
    )
