"""Test suffix automata and substring deduplication against a brute-force sliding-window scan."""

import hashlib
import random

import pytest

from stormwarden.llm import jobs, substring_dedup
from stormwarden.llm.substring_dedup import SubstringDedupConfig, deduplicate_substrings
from stormwarden.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    split_words,
)


def find_removed_word_positions(
    texts: dict[int, str | None], window_size: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words, removed[doc_id] = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed[doc_id].update(range(start, start + window_size))
            seen.add(ngram)
    return removed


def assert_matches_brute_force(documents_df, texts, config):
    actual = collect_by_doc_id(deduplicate_substrings(documents_df, config))
    assert actual.keys() == texts.keys()
    for doc_id, removed in find_removed_word_positions(texts, config.window).items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        assert split_words(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            position
            for start, end in row.removed_spans
            for position in range(start, end)
        ] == sorted(removed)
        assert all(
            left.end < right.start
            for left, right in zip(row.removed_spans, row.removed_spans[1:])
        )
        assert removed or row.text == (texts[doc_id] or "")


def test_matching_statistics_and_first_occurrences():
    rng = random.Random(1)
    for _ in range(100):
        source, query = (
            "".join(rng.choices(letters, k=rng.randint(0, 40)))
            for letters in ("ab", "aabbc")
        )
        automaton = SuffixAutomaton(source)
        first_ends = automaton.first_ends(3)
        for end, (length, state) in enumerate(
            zip(*automaton.matching_statistics(query)), start=1
        ):
            assert length == max(
                size for size in range(end + 1) if query[end - size : end] in source
            )
            assert (
                length < 3
                or first_ends[state] == source.index(query[end - 3 : end]) + 2
            )


@pytest.mark.parametrize("broadcast_shards", [0, 3, 1000])
def test_removes_dense_duplicates_regardless_of_broadcast_threshold(
    spark, like_a_cluster, monkeypatch, broadcast_shards
):
    monkeypatch.setattr(substring_dedup, "FAN_IN", 2)
    monkeypatch.setattr(substring_dedup, "HELD_WINDOWS", 5)
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randint(0, 60)))
        for doc_id in rng.sample(range(-50, 500), 80)
    }
    config = SubstringDedupConfig(
        window=7, segment_windows=5, shard_segments=6, broadcast_shards=broadcast_shards
    )
    assert_matches_brute_force(make_corpus_df(spark, texts.items()), texts, config)


def test_keeps_only_first_occurrence_of_common_passage(spark):
    passage = generate_text(60, seed=0)
    texts = {
        doc_id: (
            f"{generate_text(15, doc_id)} {passage} {generate_text(15, doc_id + 1000)}"
            if doc_id % 3
            else passage
        )
        for doc_id in range(1, 400)
    }
    assert_matches_brute_force(
        make_corpus_df(spark, texts.items()), texts, SubstringDedupConfig()
    )


def test_preserves_whitespace_in_retained_text(spark):
    texts = {
        1: "a b c",
        2: " x\ty\n\na  b c\nz ",
        3: "q\nr a b c \n",
        4: " a b c ",
        5: "A b c",
    }
    actual = collect_by_doc_id(
        deduplicate_substrings(
            make_corpus_df(spark, texts.items()), SubstringDedupConfig(window=3)
        )
    )
    assert [actual[doc_id].text for doc_id in texts] == [
        "a b c",
        " x\ty\n\nz ",
        "q\nr",
        "",
        "A b c",
    ]
    assert actual[2].row.text == texts[2] and actual[2].row.spans == "extra"


def test_handles_edge_case_and_empty_inputs(odd, nothing):
    assert_matches_brute_force(odd, EDGE_CASE_TEXTS, SubstringDedupConfig(window=5))
    assert deduplicate_substrings(nothing).count() == 0


def test_deduplication_job_hashes_retained_text(spark, small_data, sample_texts):
    actual = collect_by_doc_id(jobs.deduplicate_passages(spark, small_data))
    for doc_id, removed in find_removed_word_positions(sample_texts, 20).items():
        retained_text = " ".join(
            word
            for position, word in enumerate(split_words(sample_texts[doc_id]))
            if position not in removed
        )
        assert actual[doc_id][2:] == (
            len(removed),
            hashlib.sha256(retained_text.encode()).hexdigest(),
        )
