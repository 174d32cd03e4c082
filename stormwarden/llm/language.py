"""Identify languages by the rank order of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of a language or a document in descending order of frequency. The out-of-place distance
between two profiles is the sum of the rank differences of the document's n-grams. N-grams are one to three
lower-cased letters of a word, with word boundaries counted as characters. Frequency ties are broken by length
and then by code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stormwarden.llm.blocks import (
    blocks,
    code_points,
    map_characters,
    lookup_sorted,
    concat_ranges,
    run_offsets,
)
from stormwarden.llm.corpus import (
    map_text,
    sanitise_text,
    broadcast_value,
    materialize_frame,
    select_texts,
)
from stormwarden.operators.frames import aggregate, extend

UNDETERMINED = "und"

# Together with the profile size, this limits how much data is collected and broadcast.
MAX_LANGUAGES = 2000

# Maximum number of characters whose n-grams are held in memory at once.
CHUNK_CHARACTERS = 1 << 19

_CHARACTER_BITS = 21
_BLOCK_BYTES = 256 << 10


def _normalise_character(character: str) -> int:
    """Return the lower-case code point of a letter, or 1 (word boundary) for any other character."""
    return ord(character.lower()[0]) if character.isalpha() else 1


class _NgramCounts(NamedTuple):
    """Counts sorted by group and n-gram: ``grams[codes[i]]`` occurs ``counts[i]`` times in text group ``groups[i]``."""

    grams: np.ndarray
    groups: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, groups: np.ndarray, grams: np.ndarray, weights: np.ndarray | None = None
    ) -> _NgramCounts:
        codes, grams = pd.factorize(grams, sort=True)
        bin_ids = groups.astype(np.int64) * len(grams) + codes
        if bin_ids.max(initial=0) < 4 * len(bin_ids):
            dense_counts = np.bincount(bin_ids, weights)
            flat_indices = np.flatnonzero(dense_counts)
            counts = dense_counts[flat_indices]
        else:
            flat_indices, bin_ids = np.unique(bin_ids, return_inverse=True)
            counts = np.bincount(bin_ids, weights)
        return cls(
            grams,
            *np.divmod(flat_indices, max(len(grams), 1)),
            counts.astype(np.int64, copy=False),
        )

    def merged(self, other: _NgramCounts) -> _NgramCounts:
        rows = (
            (partial.groups, partial.grams[partial.codes], partial.counts)
            for partial in (self, other)
        )
        return _NgramCounts.of(*map(np.concatenate, zip(*rows)))


def _count_ngrams(block: pa.Array, groups: np.ndarray) -> _NgramCounts:
    """Count the n-grams in a block of texts by group. Very long texts are processed in chunks."""
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(" ", block.cast(pa.string()), "  ", "")
    )
    char_groups = np.repeat(groups.astype(np.int32), np.diff(offsets))

    def count_chunk(start: int) -> _NgramCounts:
        chunk = slice(start, start + CHUNK_CHARACTERS + 2)
        symbols = map_characters(codepoints[chunk], _normalise_character)
        group_ids = char_groups[chunk][:-2]
        first = symbols[:-2]
        second = symbols[1:-1]
        third = symbols[2:]
        bigrams = first << _CHARACTER_BITS | second
        trigrams = bigrams << _CHARACTER_BITS | third
        candidates = (
            (first, first > 1),
            (bigrams, (first > 1) | (second > 1)),
            (trigrams, second > 1),
        )
        rows = (
            (group_ids[within_word], grams[within_word])
            for grams, within_word in candidates
        )
        return _NgramCounts.of(*map(np.concatenate, zip(*rows)))

    return reduce(
        _NgramCounts.merged,
        map(count_chunk, range(0, len(codepoints) - 2, CHUNK_CHARACTERS)),
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as an inverted index: n-gram ``i`` has the postings ``offsets[i]:offsets[i + 1]``."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    offsets: np.ndarray
    posted_languages: np.ndarray
    posted_ranks: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, size: int = 1000) -> LanguageProfiles:
        """Learn the ``size`` most frequent n-grams of each ``lang`` from all of its ``text``, ignoring null labels."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, 4 * _BLOCK_BYTES):
                labels = block["lang"].dictionary_encode()
                grams, groups, codes, counts = _count_ngrams(
                    block["text"], labels.indices.to_numpy()
                )
                yield pa.record_batch(
                    {
                        "lang": labels.dictionary.take(groups),
                        "gram": grams[codes],
                        "n": counts,
                    }
                )

        rows = labelled.where("lang IS NOT NULL").select(
            col("lang").cast("string"), sanitise_text("text").alias("text")
        )
        counts = aggregate(
            rows.mapInArrow(count_partition, "lang string, gram bigint, n bigint"),
            ["lang", "gram"],
            n="sum(n)",
        )
        # Spark pushes this rank limit down to each task, before the shuffle by language.
        ranked = extend(
            counts, rank="row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram)"
        )
        profiles = materialize_frame(ranked.where(f"rank <= {size}"))
        if profiles.where("rank = 1").count() > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        postings = profiles.toArrow().sort_by("gram")
        language_ids, languages = pd.factorize(postings["lang"].to_numpy(), sort=True)
        grams = postings["gram"].to_numpy()
        offsets = run_offsets(grams)
        return cls(
            tuple(languages),
            size,
            grams[offsets[:-1]],
            offsets,
            language_ids,
            postings["rank"].to_numpy() - 1,
        )

    def similarities(
        self, block: pa.Array, document_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-by-language similarity matrix and the profile size of each text.

        Similarity is one minus the ratio of the distance to its maximum possible value. An n-gram missing from a
        language's profile incurs a rank penalty equal to the profile size.
        """
        grams, doc_indices, codes, counts = _count_ngrams(block, np.arange(len(block)))
        order = np.argsort(
            doc_indices * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
        sizes = np.minimum(np.diff(offsets), min(document_size, self.size))
        ranks = concat_ranges(np.zeros_like(sizes), sizes)
        top_indices = order[np.repeat(offsets[:-1], sizes) + ranks]

        gram_indices = lookup_sorted(self.grams, grams)[codes[top_indices]]
        n_postings = np.append(np.diff(self.offsets), 0)[gram_indices]
        postings = concat_ranges(self.offsets[gram_indices], n_postings)
        rank_scores = self.size - np.abs(
            np.repeat(ranks, n_postings) - self.posted_ranks[postings]
        )
        flat_indices = (
            np.repeat(doc_indices[top_indices], n_postings) * len(self.languages)
            + self.posted_languages[postings]
        )
        shape = len(block), len(self.languages)
        sums = np.bincount(flat_indices, rank_scores, shape[0] * shape[1]).reshape(
            shape
        )
        return sums / (self.size * np.maximum(sizes, 1))[:, None], sizes

    def verdict(self, text: Column | str, document_size: int = 300) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its similarity from 0 to 1, ``score``.

        Texts are never truncated. Ties are broken by language name. The result is ``und`` with score 0 if the text
        contains no letters or the model has no languages.
        """
        broadcast_profiles = broadcast_value(self)

        def predict_block(block: pa.Array) -> pa.Array:
            similarities, sizes = broadcast_profiles.value.similarities(
                block, document_size
            )
            scores = np.column_stack([similarities, np.zeros(len(block))])
            best_indices = np.where(
                sizes > 0, scores.argmax(axis=1), scores.shape[1] - 1
            )
            labels = pa.array([*broadcast_profiles.value.languages, UNDETERMINED])
            return pa.StructArray.from_arrays(
                [labels.take(best_indices), scores.max(axis=1)], ["lang_pred", "score"]
            )

        return map_text(
            text, "lang_pred string, score double", predict_block, _BLOCK_BYTES
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row. See :meth:`verdict`."""
        return (
            select_texts(documents)
            .select("doc_id", self.verdict("text").alias("found"))
            .select("doc_id", "found.*")
        )

    def recognised(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to documents that score above ``min_score`` for any known language, keeping all columns."""
        return documents.where("doc_id IS NOT NULL").where(
            self.verdict("text")["score"] > min_score
        )
