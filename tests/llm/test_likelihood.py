"""Test lattice likelihoods against exhaustive segmentation, and word scores against unigram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stormwarden.llm import jobs, likelihood
from stormwarden.llm.encoding import resolve_vocabulary_path
from stormwarden.llm.lattice import END_PIECE, PieceModel, read_pieces
from stormwarden.llm.likelihood import LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    split_lowercase_words,
)

BYTE_WEIGHTS = {bytes([byte]): 0.01 for byte in range(256) if byte not in b"\t\n\v\f\r"}
PIECE_WEIGHTS = BYTE_WEIGHTS | {
    END_PIECE: 1,
    b" a": 3,
    b"a": 4,
    b"ab": 2,
    b"ba": 1,
    b" abab": 0.5,
}
TOTAL_WEIGHT = sum(PIECE_WEIGHTS.values())


def enumerate_segmentations(word_bytes: bytes) -> list[list[bytes]]:
    if not word_bytes:
        return [[]]
    prefixes = (word_bytes[:size] for size in range(1, len(word_bytes) + 1))
    return [
        [prefix, *rest]
        for prefix in prefixes
        if prefix in PIECE_WEIGHTS
        for rest in enumerate_segmentations(word_bytes[len(prefix) :])
    ]


def chance(path: list[bytes]) -> float:
    return math.prod(PIECE_WEIGHTS[piece] / TOTAL_WEIGHT for piece in path)


def compute_marginal_probability(word: str) -> float:
    return sum(map(chance, enumerate_segmentations(f" {word}".encode())))


def assert_word_scores(scores, texts, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert scores.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_counts, row = [
            counts[token] for token in [*split_lowercase_words(text), None]
        ], scores[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            abs=1e-6,
        )
        assert -math.inf < row.score < 0


def test_forward_recursion_sums_all_segmentations():
    words = ["a", "abab", "babab", "é", "aaaaaaaaab"]
    actual = PieceModel.of(PIECE_WEIGHTS).log_likelihoods(pa.array(words))
    assert actual == pytest.approx(
        [math.log(compute_marginal_probability(word)) for word in words]
    )


def test_long_word_does_not_underflow():
    actual = PieceModel.of(PIECE_WEIGHTS).log_likelihoods(pa.array(["z" * 20_000]))
    assert actual[0] == pytest.approx(20_001 * math.log(0.01 / TOTAL_WEIGHT))


def test_expected_counts_weight_segmentations_by_posterior_probability():
    expected = Counter()
    for word, count in {"abab": 3, "ba": 2}.items():
        for path in enumerate_segmentations(f" {word}".encode()):
            for piece in path:
                expected[piece] += (
                    count * chance(path) / compute_marginal_probability(word)
                )
    actual = PieceModel.of(PIECE_WEIGHTS).expected_counts(
        pa.array(["abab", "ba"]), np.array([3, 2])
    )
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected.values()))


def test_document_score_includes_words_and_end_token(spark):
    documents_df = make_corpus_df(spark, [(1, "ABAB \n ba"), (2, None)])
    scores = collect_by_doc_id(
        LanguageModel.fit(documents_df, PIECE_WEIGHTS, adaptation_steps=0).score(
            documents_df
        )
    )
    assert scores[1].score == pytest.approx(
        math.log10(
            compute_marginal_probability("abab")
            * compute_marginal_probability("ba")
            / TOTAL_WEIGHT
        )
    )
    assert scores[2].score == pytest.approx(math.log10(1 / TOTAL_WEIGHT))


@pytest.mark.parametrize("common_words", [0, 30, 1 << 18])
def test_word_scores_do_not_depend_on_broadcast_vocabulary_size(
    odd, monkeypatch, common_words
):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common_words)
    model = LanguageModel.fit(
        odd.filter("doc_id % 2 = 0"), PIECE_WEIGHTS, adaptation_steps=1
    )
    assert len(model.common_words) <= common_words
    training_texts = [
        text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id % 2 == 0
    ]
    assert_word_scores(
        collect_by_doc_id(model.score(odd)), EDGE_CASE_TEXTS, training_texts
    )


def test_fit_and_score_handle_empty_corpus(odd, nothing):
    model = LanguageModel.fit(nothing, PIECE_WEIGHTS)
    assert_word_scores(collect_by_doc_id(model.score(odd)), EDGE_CASE_TEXTS, [])
    assert model.score(nothing).count() == 0


def test_likelihood_job_fits_on_training_split_and_outperforms_unadapted_model(
    spark, small_data, sample, sample_texts
):
    scores = collect_by_doc_id(jobs.score_document_likelihoods(spark, small_data))
    held_out = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert {doc_id for doc_id, row in scores.items() if row.held_out} == held_out
    assert_word_scores(
        scores,
        sample_texts,
        [text for doc_id, text in sample_texts.items() if doc_id not in held_out],
    )
    vocabulary = read_pieces(resolve_vocabulary_path("piece_bpe_32k.model"))
    baseline_scores = collect_by_doc_id(
        LanguageModel.fit(sample, vocabulary, adaptation_steps=0).score(sample)
    )
    assert (
        np.mean(
            [
                scores[doc_id].score > baseline_scores[doc_id].score
                for doc_id in held_out
            ]
        )
        > 0.97
    )
