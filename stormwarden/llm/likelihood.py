"""Score documents by their likelihood under a subword language model to distinguish fluent text from noise.

The model uses the pieces of an existing vocabulary. It is initialised from the vocabulary's scores and adapted to
the training corpus. A smoothed word unigram model trained on the same corpus serves as a baseline.
Both models split on ASCII whitespace, lower-case A to Z, and add one end token per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stormwarden.llm.blocks import WordSpans, blocks, offsets_to_run_ids, run_offsets
from stormwarden.llm.corpus import (
    most_frequent,
    broadcast_value,
    materialize_frame,
    select_texts,
)
from stormwarden.llm.lattice import PieceModel
from stormwarden.operators.frames import aggregate, union_by_name

SMOOTHING = 0.5

# Limits on the number and byte length of frequent words whose counts are broadcast. Other words use a join.
COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 64

_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double,"
    " word string, doc_ids array<bigint>"
)


def count_words(documents: DataFrame) -> DataFrame:
    """Return each ``word`` and its count ``n``. Counts are pre-aggregated within each block of documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 8 << 20):
            words, codes = WordSpans.of(pc.ascii_lower(block["text"])).distinct()
            yield pa.record_batch({"word": words, "n": np.bincount(codes)})

    return aggregate(
        select_texts(documents)
        .select("text")
        .mapInArrow(count_partition, "word string, n bigint"),
        ["word"],
        n="sum(n)",
    )


def _expected_counts(word_counts: DataFrame, pieces: PieceModel) -> np.ndarray:
    broadcast_model = broadcast_value(pieces)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.log_probabilities))
        for batch in batches:
            counts += broadcast_model.value.expected_counts(
                batch["word"], batch["n"].to_numpy()
            )
        yield pa.record_batch({"node": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "node bigint, n double"
    )
    totals = aggregate(partial_counts, ["node"], n="sum(n)").toArrow()
    return np.bincount(
        totals["node"], totals["n"], len(pieces.log_probabilities)
    ).astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """Subword piece probabilities and training corpus word counts, with the counts materialised in shared storage."""

    pieces: PieceModel
    word_counts: DataFrame
    common_words: pa.Table
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary: Mapping[bytes, float],
        adaptation_steps: int = 2,
        prior_strength: float = 10_000,
    ) -> LanguageModel:
        """Count all words in the documents and adapt the vocabulary's weights to them.

        Each expectation-maximisation step makes one pass over the distinct words. The original weights act as a prior
        worth ``prior_strength`` pseudo-counts in total; with no steps or no documents they are used unchanged.
        """
        word_counts = materialize_frame(count_words(documents))
        n_documents = select_texts(documents).count()
        n_words, n_distinct = word_counts.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        common_words = most_frequent(
            word_counts.filter(f"octet_length(word) <= {_COMMON_WORD_BYTES}"),
            COMMON_WORDS,
        )

        pieces = PieceModel.of(vocabulary)
        prior_counts = prior_strength * np.exp(pieces.log_probabilities)
        prior_counts[0] += n_documents
        for _ in range(adaptation_steps):
            pieces = pieces.reweighted(
                prior_counts + _expected_counts(word_counts, pieces)
            )
        return cls(
            pieces,
            word_counts,
            common_words,
            n_documents,
            n_words + n_documents,
            n_distinct + (n_documents > 0),
        )

    def _parts(self, documents: DataFrame) -> DataFrame:
        """Return one row of map-side partial scores per document, plus one postings row per block and rare word."""
        broadcast_model = broadcast_value((self.pieces, self.common_words))
        n_documents = self.n_documents

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, common_words = broadcast_model.value
            common_counts = np.append(common_words["n"], 0)
            for block in blocks(batches, 4 << 20):
                words = WordSpans.of(pc.ascii_lower(block["text"]))
                (vocabulary, codes), doc_indices = words.distinct(), offsets_to_run_ids(
                    words.offsets
                )
                counts = common_counts[
                    pc.index_in(vocabulary, common_words["word"])
                    .fill_null(-1)
                    .to_numpy()
                ]
                word_stats = (
                    counts > 0,
                    np.log10(counts + SMOOTHING) * (counts > 0),
                    pieces.log_likelihoods(vocabulary),
                )
                n_known, log_counts, log_likelihood = (
                    np.bincount(doc_indices, stat[codes], len(block))
                    for stat in word_stats
                )
                totals = {
                    "doc_id": block["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_known": n_known.astype(np.int64) + (n_documents > 0),
                    "log_counts": log_counts + math.log10(n_documents + SMOOTHING),
                    "score": (log_likelihood + pieces.log_end) / math.log(10),
                }
                rare_indices = np.flatnonzero(counts[codes] == 0)
                rare_indices = rare_indices[np.argsort(codes[rare_indices])]
                posting_offsets = run_offsets(codes[rare_indices]).astype(np.int32)
                postings = {
                    "word": vocabulary.take(codes[rare_indices[posting_offsets[:-1]]]),
                    "doc_ids": pa.ListArray.from_arrays(
                        posting_offsets, block["doc_id"].take(doc_indices[rare_indices])
                    ),
                }
                combined = pa.concat_tables(
                    [pa.table(totals), pa.table(postings)], promote_options="default"
                )
                yield from combined.to_batches()

        return materialize_frame(
            select_texts(documents).mapInArrow(score_blocks, _PARTIAL_SCORE_SCHEMA)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return base-10 log probabilities with one row per ``doc_id``, even if the input has duplicate rows.

        ``score`` comes from the subword model, summed over all segmentations, and ``base_score`` from the word model.
        ``n_tokens`` counts the words plus the end token, so it is 1 for an empty text. ``n_known`` counts those seen in
        the training corpus, whose size is ``train_tokens``. Runtime is linear in the length of a text or word.
        """
        partial_scores = self._parts(documents)
        totals = partial_scores.filter("word IS NULL").drop("word", "doc_ids")
        rare_words = (
            partial_scores.filter("word IS NOT NULL")
            .select("word", "doc_ids")
            .join(self.word_counts, "word", "left")
        )
        occurrences = rare_words.selectExpr(
            "explode(doc_ids) AS doc_id", "coalesce(n, 0) AS n"
        )
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        # Each duplicate row emits its rare words again, so divide by the number of copies.
        n_copies = "count(n_tokens)"
        return aggregate(
            union_by_name([totals, occurrences]),
            ["doc_id"],
            n_tokens="max(n_tokens)",
            n_known=f"max(n_known) + count_if(n > 0) div {n_copies}",
            train_tokens=f"{self.n_tokens}L",
            base_score=(
                f"max(log_counts) + coalesce(sum(log10(n + {SMOOTHING}D)), 0) / {n_copies} - max(n_tokens) * {log_total}D"
            ),
            score="max(score)",
        )
