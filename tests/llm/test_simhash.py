"""Test SimHash fingerprints, tiled pair matching and connected components against brute force."""

import itertools
import random

import pytest
import xxhash

from stormwarden.llm import components, jobs, simhash
from stormwarden.llm.components import EDGE_SCHEMA, connected_components
from stormwarden.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    grouping_masks,
    links,
    near_duplicate_groups,
)
from stormwarden.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    split_lowercase_words,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ],
    )


def assert_matches_brute_force(actual_df, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    assert collect_by_doc_id(actual_df) == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in brute_force_groups(fingerprints, 3).items()
    }


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(rng.sample(range(200, 300), 100)),
    ]
    edges += [(999, node) for node in range(400, 500)] + [
        tuple(rng.choices(range(600, 800), k=2)) for _ in range(150)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_frame(spark, edges, EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


@pytest.mark.parametrize(
    ("n_groups", "n_masks"), [(0, 4), (2**16, 4), (2**22, 10), (2**31, 20)]
)
def test_grouping_masks_scale_with_corpus_and_tolerate_three_bit_flips(
    n_groups, n_masks
):
    masks = grouping_masks(n_groups, radius=3)
    assert len(masks) == n_masks and all(
        2 ** mask.bit_count() >= n_groups for mask in masks
    )
    for flipped in itertools.combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(flipped) == 0 for mask in masks)


@pytest.mark.parametrize(
    ("settings", "growth"),
    [
        (SimHashConfig(), 1),
        (SimHashConfig(group_size=100, tile_size=4), 1),
        (SimHashConfig(3, 6, 300, 16), 1),
        (SimHashConfig(group_size=10), 2**25),
    ],
)
def test_tiling_preserves_connected_components(spark, monkeypatch, settings, growth):
    monkeypatch.setattr(
        simhash,
        "grouping_masks",
        lambda n_groups, radius: grouping_masks(growth * n_groups, radius),
    )
    rng = random.Random(2)
    fingerprints = {0, 2**64 - 1}
    while len(fingerprints) < 600:
        perturbed = rng.choice(sorted(fingerprints)) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))
        )
        fingerprints.add(perturbed if rng.random() < 0.9 else rng.getrandbits(64))
    fingerprint_by_node = dict(enumerate(fingerprints))
    signed_rows = [
        (node, value - (value >> 63 << 64))
        for node, value in fingerprint_by_node.items()
    ]
    df = create_local_frame(spark, signed_rows, "node bigint, bits bigint")
    assert find_connected_components(
        fingerprint_by_node, links(df, settings).collect()
    ) == brute_force_groups(fingerprint_by_node, settings.radius)


def test_handles_edge_case_and_empty_inputs(odd, nothing):
    assert_matches_brute_force(near_duplicate_groups(odd), EDGE_CASE_TEXTS)
    assert near_duplicate_groups(nothing).count() == 0


def test_keeps_one_document_from_large_duplicate_group(spark, nothing_is_small):
    original = generate_text(2000, seed=0)
    rows = [
        (
            doc_id,
            [original, f"{original} edit{doc_id}", generate_text(50, doc_id)][
                doc_id % 3
            ],
        )
        for doc_id in range(3, 300)
    ]
    documents_df = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_by_doc_id(deduplicated_df).keys() == {3, *range(5, 300, 3)}


def test_near_duplicates_job_matches_brute_force(spark, small_data, sample_texts):
    assert_matches_brute_force(
        jobs.find_near_duplicates(spark, small_data), sample_texts
    )
