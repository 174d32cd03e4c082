"""Test sliding fingerprints and the Hamming index against brute force, and detection of injected benchmark items."""

import math

import numpy as np
import pytest

from stormwarden.llm import jobs
from stormwarden.llm.decontamination import (
    DecontaminationConfig,
    HammingIndex,
    contamination_report,
    decontaminate,
    find_benchmark_matches,
    sliding_fingerprints,
)
from stormwarden.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
)


def make_benchmark_df(spark, items):
    return create_local_frame(spark, items, "item_id bigint, text string")


def test_sliding_fingerprints_match_bitwise_majority_per_window():
    hashes = np.random.default_rng(1).integers(0, 2**64, 9000, np.uint64)
    hashes[100:700] = 2**64 - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, fingerprints in sliding_fingerprints(hashes, [1, 13, 239]).items():
        bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
            axis=2
        )
        assert np.array_equal(
            fingerprints,
            ((2 * bit_counts > size) << np.arange(64, dtype=np.uint64)).sum(axis=1),
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(2)
    fingerprints = np.repeat(rng.integers(0, 2**64, 100, np.uint64), 2)
    noise = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(14), replace=False))
        for _ in range(20_000)
    ]
    queries = rng.choice(fingerprints, len(noise)) ^ np.array(noise, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).within_radius(queries), expected
    )


@pytest.mark.parametrize(
    "settings", [DecontaminationConfig(), DecontaminationConfig(index_words=300)]
)
def test_matches_items_across_lengths_and_positions(spark, settings):
    items = {size: generate_text(size, seed=size) for size in (5, 6, 14, 20, 59, 700)}
    templates = {
        0: "{} " + generate_text(9, 1),
        1: generate_text(3000, 2) + " {}",
        2: "{}",
    }
    texts = {
        10 * size + i: template.format(item)
        for size, item in items.items()
        for i, template in templates.items()
    }
    matches = find_benchmark_matches(
        make_corpus_df(spark, texts.items()),
        make_benchmark_df(spark, items.items()),
        settings,
    ).collect()
    assert sorted(matches) == [
        (doc_id, doc_id // 10, 3000 * (doc_id % 10 == 1), 1.0) for doc_id in texts
    ]


def test_matches_reformatted_and_edited_items_but_not_reversed_or_partial_copies(spark):
    words = ["große", *generate_text(59, seed=3).split()]
    texts = {
        1: "«" + "»,\n".join(words).upper(),
        2: " ".join([*words[:30], "changed", *words[31:]]),
        3: " ".join(reversed(words)),
        4: " ".join(words[:30]),
        5: " ".join(words[30:]),
    }
    documents_df = make_corpus_df(spark, texts.items()).coalesce(1).sort("doc_id")
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(words))])
    similarities = {
        row.doc_id: row.similarity
        for row in find_benchmark_matches(documents_df, benchmark_df).collect()
    }
    assert similarities == pytest.approx({1: 1, 2: 51 / 56})
    assert collect_by_doc_id(decontaminate(documents_df, benchmark_df)).keys() == {
        3,
        4,
        5,
    }


def test_matches_document_shorter_than_item_window(spark):
    items = {
        size: generate_text(size, seed=size)
        for size in DecontaminationConfig().window_sizes
        if size >= 9
    }
    documents_df = make_corpus_df(
        spark, [(size, item.rsplit(" ", 1)[0]) for size, item in items.items()]
    )
    matches = sorted(
        find_benchmark_matches(
            documents_df, make_benchmark_df(spark, items.items())
        ).collect()
    )
    assert matches == [
        (size, size, 0, pytest.approx((size - 5) / (size - 4))) for size in items
    ]


def test_embedded_truncated_items_match_only_at_or_above_threshold(spark):
    items = {i: generate_text(14 + i % 47, seed=i).split() for i in range(2000)}
    texts, expected = [], {}
    for i, words in items.items():
        min_shingles = math.ceil(4 * (len(words) - 4) / 5)
        expected[2 * i, i] = min_shingles / (len(words) - 4)
        for n_missing in (0, 1):
            truncated = " ".join(words[: min_shingles + 4 - n_missing])
            texts.append(
                (
                    2 * i + n_missing,
                    f"{generate_text(40, i, 'bcdfg')} {truncated} {generate_text(40, i, 'hjkmp')}",
                )
            )
    benchmark_df = make_benchmark_df(
        spark, [(i, " ".join(words)) for i, words in items.items()]
    )
    actual = {
        (row.doc_id, row.item_id): row.similarity
        for row in find_benchmark_matches(
            make_corpus_df(spark, texts), benchmark_df
        ).collect()
    }
    assert len(actual) == len(expected) and actual == pytest.approx(expected)


def test_common_shingles_are_downweighted(spark):
    instruction = generate_text(24, seed=4)
    items = [
        (item_id, f"{instruction} {generate_text(3, 100 + item_id)}")
        for item_id in range(50)
    ]
    documents_df = make_corpus_df(spark, [(1, f"{instruction} and nothing else")])
    matches = find_benchmark_matches(
        documents_df,
        make_benchmark_df(spark, items),
        DecontaminationConfig(min_similarity=0.1),
    ).collect()
    expected_similarity = 20 * math.log(2) / (20 * math.log(2) + 3 * math.log(51))
    assert expected_similarity < 0.8 < 20 / 23 and [
        row.similarity for row in matches
    ] == pytest.approx([expected_similarity] * 50)


def test_handles_edge_case_and_empty_inputs(spark, odd, nothing):
    items = [
        (1, EDGE_CASE_TEXTS[3]),
        (1, EDGE_CASE_TEXTS[3]),
        (2, None),
        (3, ""),
        (4, "word"),
        (None, "x"),
        (5, "again " * 9),
    ]
    report = collect_by_doc_id(
        contamination_report(odd, make_benchmark_df(spark, items))
    )
    contaminated = {3: [1], 4: [1], 2**40: [5]}
    assert report == {
        doc_id: (
            doc_id,
            doc_id in contaminated,
            contaminated.get(doc_id, []),
            float(doc_id in contaminated),
        )
        for doc_id in EDGE_CASE_TEXTS
    }
    assert find_benchmark_matches(odd, make_benchmark_df(spark, [])).count() == 0
    assert contamination_report(nothing, make_benchmark_df(spark, items)).count() == 0


def test_contamination_job_flags_documents_containing_benchmark_items(
    spark, small_data, sample_texts
):
    items = jobs.read(spark, small_data, "benchmark").collect()
    expected = {
        doc_id: [item_id for item_id, item in items if item.upper() in text.upper()]
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in jobs.detect_benchmark_contamination(spark, small_data).collect()
    } == expected
