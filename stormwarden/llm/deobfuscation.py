"""Restore words that were obfuscated to evade filters, such as ``1d10t``, ``i d i o t`` or ``idiooot``.

A noisy-channel model interprets each input character as a letter, a homoglyph, a repetition, a spacer or a word
boundary. These interpretations form a lattice, and the Viterbi algorithm finds the most probable path under the
channel and a character language model combined. Costs are negative log probabilities (natural log).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from stormwarden.llm.blocks import (
    WordSpans,
    block_slices,
    blocks,
    code_points,
    map_characters,
    lengths_to_offsets,
    offsets_to_run_ids,
    lookup_sorted,
    concat_ranges,
    run_offsets,
    to_string_array,
)
from stormwarden.llm.corpus import (
    map_text,
    most_frequent,
    broadcast_value,
    materialize_frame,
    select_texts,
)
from stormwarden.operators.frames import aggregate, extend

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}

# An n-gram's symbols are bit-packed into one integer. Symbol 0 means no symbol, and symbol 1 is a word boundary.
NGRAM_ORDER = 5
_CHARACTER_BITS = 12
_WORD_BOUNDARY = 1
_HISTORY_MASK = (1 << _CHARACTER_BITS * (NGRAM_ORDER - 1)) - 1

# Longer spans without whitespace are decoded in pieces of this many characters.
PIECE_LENGTH = 256
# Pieces decoded per batch. A piece index and a history must fit together in 63 bits.
_PIECES_PER_BATCH = 1 << 14

# Each distinct word in a block is decoded once, so larger blocks save work. Distinct words are processed in chunks.
RESTORE_BYTES = 8 << 20
_DISTINCT_BYTES = 1 << 20


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def symbol(character: str) -> int:
    """Return a character's language model id. Letters beyond the alphabetic scripts share the upper half of the ids."""
    half = 1 << _CHARACTER_BITS - 1
    return (
        min(ord(character), half + ord(character) % half)
        if _is_letter(character)
        else _WORD_BOUNDARY
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct_keys = pd.factorize(keys, sort=True)
    return distinct_keys, np.bincount(codes, values, len(distinct_keys))


def _count_ngrams(
    words: pa.Array, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the longest n-gram ending at each letter or word end. Return the distinct n-grams and their counts."""
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    )
    symbols = map_characters(codepoints, symbol)
    ngrams = symbols.copy()
    within_word = np.ones(len(symbols), bool)
    for lag in range(1, NGRAM_ORDER):
        lagged = np.roll(symbols, lag)
        ngrams |= (lagged * within_word) << _CHARACTER_BITS * lag
        within_word &= lagged != _WORD_BOUNDARY
    is_nonempty = ngrams != _WORD_BOUNDARY << _CHARACTER_BITS | _WORD_BOUNDARY
    return _sum_by_key(
        ngrams[is_nonempty], np.repeat(word_counts, np.diff(offsets))[is_nonempty]
    )


@dataclass(frozen=True)
class CharacterModel:
    """Within-word character n-gram model with Witten-Bell interpolation.

    ``pruned`` is the part of each history's total that belongs to pruned n-grams; it is redistributed by backing off
    to the shorter history. Each count array ends with a sentinel 0 for lookups of unknown n-grams or histories.
    """

    grams: np.ndarray
    counts: np.ndarray
    histories: np.ndarray
    totals: np.ndarray
    continuations: np.ndarray
    pruned: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, size: int = 1 << 18) -> CharacterModel:
        """Count n-grams of all orders in the corpus, pruning the highest to at most the ``size`` most frequent."""

        def count_partition_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, RESTORE_BYTES):
                words, codes = WordSpans.of(block["text"]).distinct()
                word_counts = np.bincount(codes)
                for chunk in block_slices(words, _DISTINCT_BYTES):
                    ngrams, counts = _count_ngrams(words[chunk], word_counts[chunk])
                    yield pa.record_batch(
                        {"gram": ngrams, "n": counts.astype(np.int64)}
                    )

        partial_counts_df = (
            select_texts(documents)
            .select("text")
            .mapInArrow(count_partition_ngrams, "gram bigint, n bigint")
        )
        longest_df = aggregate(partial_counts_df, ["gram"], n="sum(n)")
        suffix_exprs = (
            f"if(gram >= {1 << _CHARACTER_BITS * k}, gram & {(1 << _CHARACTER_BITS * (k + 1)) - 1}, NULL)"
            for k in range(NGRAM_ORDER)
        )
        all_orders_df = longest_df.selectExpr(
            f"explode(array_compact(array({', '.join(suffix_exprs)}))) AS gram", "n"
        )
        counts_df = materialize_frame(aggregate(all_orders_df, ["gram"], n="sum(n)"))
        lower_order_counts = counts_df.where(f"gram <= {_HISTORY_MASK}").toArrow()
        ngram_counts = pa.concat_tables(
            [
                lower_order_counts,
                most_frequent(counts_df.where(f"gram > {_HISTORY_MASK}"), size),
            ]
        )
        history_df = extend(counts_df, history=f"shiftright(gram, {_CHARACTER_BITS})")
        return cls.of(
            ngram_counts,
            aggregate(
                history_df, ["history"], total="sum(n)", continuations="count(*)"
            ).toArrow(),
        )

    @classmethod
    def of(cls, ngram_counts: pa.Table, history_stats: pa.Table) -> CharacterModel:
        """Build a model from n-grams (``gram``, ``n``) and all histories (``history``, ``total``, ``continuations``)."""
        ngrams, counts = (
            column.to_numpy() for column in ngram_counts.sort_by("gram").columns
        )
        histories, totals, continuations = (
            column.to_numpy() for column in history_stats.sort_by("history").columns
        )
        pruned = totals - np.bincount(
            np.searchsorted(histories, ngrams >> _CHARACTER_BITS),
            counts,
            len(histories),
        )
        padded_stats = (
            np.append(column, 0) for column in (totals, continuations, pruned)
        )
        return cls(ngrams, np.append(counts, 0), histories, *padded_stats)

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol given its history."""
        codes, ngrams = pd.factorize(ngrams, sort=True)
        probability = np.full(len(ngrams), 2.0**-_CHARACTER_BITS)
        for order in range(NGRAM_ORDER):
            rows = np.flatnonzero(ngrams >> _CHARACTER_BITS * order)
            suffixes = ngrams[rows] & (1 << _CHARACTER_BITS * (order + 1)) - 1
            history_idx = lookup_sorted(self.histories, suffixes >> _CHARACTER_BITS)
            n_continuations = np.maximum(self.continuations[history_idx], 1)
            counts = self.counts[lookup_sorted(self.grams, suffixes)]
            backoff_mass = (n_continuations + self.pruned[history_idx]) * probability[
                rows
            ]
            probability[rows] = (counts + backoff_mass) / (
                self.totals[history_idx] + n_continuations
            )
        return -np.log(probability)[codes]


@dataclass(frozen=True)
class NoisyChannel:
    """Cost of each kind of edit, relative to an unchanged letter or a word-ending space."""

    look_alike: float = 3.0
    punctuation: float = 2.5
    spacer: float = 3.5
    space_in_word: float = 1.5
    doubling: float = 9.0
    stretching: float = 0.5

    def readings(self, character: str, repetition: int) -> list[tuple[str, float]]:
        """Return a character's (output, cost) candidates. An output is a letter, empty, or a word-ending space.

        ``repetition`` is 0 if it differs from the previous character, 1 for the second of a pair and 2 in a longer run.
        """
        if character.isspace():
            return (
                [(" ", 0.0), ("", self.space_in_word)]
                if character == " "
                else [(" ", 0.0)]
            )
        deletions = (
            [("", self.doubling if repetition == 1 else self.stretching)]
            if repetition
            else []
        )
        if _is_letter(character):
            return [(character, 0.0), *deletions]
        substitutions = [
            (letter, self.look_alike) for letter in HOMOGLYPHS.get(character, "")
        ]
        return [
            (" ", self.punctuation),
            min([("", self.spacer), *deletions], key=lambda candidate: candidate[1]),
            *substitutions,
        ]


@dataclass(frozen=True)
class _Arcs:
    """Weighted lattice arcs. Position ``p`` has ``counts[p]`` arcs from ``firsts[p]``; each emits a code point or 0."""

    firsts: np.ndarray
    counts: np.ndarray
    written: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, codepoints: np.ndarray, channel: NoisyChannel) -> _Arcs:
        runs = run_offsets(codepoints)
        repetition = np.repeat(np.minimum(np.diff(runs) - 1, 2), np.diff(runs))
        repetition[runs[:-1]] = 0
        codes, keys = pd.factorize(3 * codepoints + repetition)
        candidates_by_key = [
            channel.readings(chr(key // 3), key % 3) for key in keys.tolist()
        ]
        counts = np.array(
            [len(candidates) for candidates in candidates_by_key], np.int64
        )
        flattened = [
            candidate for candidates in candidates_by_key for candidate in candidates
        ]
        return cls(
            lengths_to_offsets(counts)[codes],
            counts[codes],
            np.array(
                [ord(output) if output else 0 for output, _ in flattened], np.int32
            ),
            np.array(
                [symbol(output) if output else 0 for output, _ in flattened], np.int64
            ),
            np.array([cost for _, cost in flattened]),
        )


def _viterbi(
    arcs: _Arcs,
    model: CharacterModel,
    starts: np.ndarray,
    lengths: np.ndarray,
    histories: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode a batch of pieces, yielding the positions and output code points along their best paths.

    A hypothesis's state is its piece and language model history. Only the lowest-cost hypothesis for each state can
    be on the best path. Nothing else is pruned, so the search is exact.
    """
    pieces = np.arange(len(starts))
    costs = np.zeros(len(starts))
    active = np.arange(len(starts))
    trellis = []
    for step in range(lengths.max()):
        positions = starts[pieces[active]] + step
        backpointers = np.repeat(active, arcs.counts[positions])
        arc_idx = concat_ranges(arcs.firsts[positions], arcs.counts[positions])
        pieces = pieces[backpointers]
        histories = histories[backpointers]
        costs = costs[backpointers] + arcs.costs[arc_idx]

        symbols = arcs.symbols[arc_idx]
        emits = (symbols > _WORD_BOUNDARY) | (symbols == _WORD_BOUNDARY) & (
            histories != _WORD_BOUNDARY
        )
        ngrams = histories[emits] << _CHARACTER_BITS | symbols[emits]
        costs[emits] += model.costs(ngrams)
        histories[emits] = np.where(
            symbols[emits] == _WORD_BOUNDARY, _WORD_BOUNDARY, ngrams & _HISTORY_MASK
        )
        finished = lengths[pieces] == step + 1
        histories[finished] = 0

        states = pieces * (_HISTORY_MASK + 1) + histories
        order = np.argsort(states, kind="stable")
        group_offsets = run_offsets(states[order])
        min_costs = np.repeat(
            np.minimum.reduceat(costs[order], group_offsets[:-1]),
            np.diff(group_offsets),
        )
        min_cost_idx = np.flatnonzero(costs[order] == min_costs)
        best = order[min_cost_idx[run_offsets(states[order[min_cost_idx]])[:-1]]]
        pieces = pieces[best]
        histories = histories[best]
        costs = costs[best]
        finished = finished[best]
        trellis.append(
            (
                starts[pieces] + step,
                arcs.written[arc_idx[best]] * emits[best],
                backpointers[best],
                finished,
            )
        )
        active = np.flatnonzero(~finished)

    path = np.empty(0, np.int64)
    for positions, outputs, backpointers, finished in reversed(trellis):
        path = np.concatenate([path, np.flatnonzero(finished)])
        yield positions[path], outputs[path]
        path = backpointers[path]


def _find_word_spans(block: pa.Array) -> WordSpans:
    """Split texts into word spans, merging single characters separated by one space into the same span."""
    words = WordSpans.of(block)
    is_single_char = (
        pc.utf8_length(pc.ascii_rtrim(words.column(), ".,;:!?")).to_numpy() <= 1
    )
    is_start = np.ones(len(is_single_char) + 1, bool)
    is_start[1:-1] = ~(
        is_single_char[:-1]
        & is_single_char[1:]
        & (words.starts[1:] == words.ends[:-1] + 1)
    )
    is_start[words.offsets] = True
    offsets = lengths_to_offsets(is_start[:-1])[words.offsets]
    return replace(
        words,
        starts=words.starts[is_start[:-1]],
        ends=words.ends[is_start[1:]],
        offsets=offsets,
    )


@dataclass(frozen=True)
class Deobfuscator:
    """Decodes obfuscated text using a character language model and a noisy channel."""

    model: CharacterModel
    channel: NoisyChannel = NoisyChannel()

    def decode(self, spans: pa.Array) -> pa.Array:
        """Return the most probable decoding of each span as lowercase words, each followed by a space."""
        codepoints, offsets = code_points(
            pc.binary_join_element_wise(pc.utf8_lower(spans), "", "\n")
        )
        arcs = _Arcs.of(codepoints, self.channel)
        outputs = arcs.written[arcs.firsts]
        # Most spans are plain words with a single lattice path, so they need no search.
        ambiguous = np.flatnonzero(
            np.bincount(
                offsets_to_run_ids(offsets)[
                    (arcs.counts > 1) | (outputs == np.roll(outputs, 1))
                ]
            )
        )
        n_pieces = -(-np.diff(offsets)[ambiguous] // PIECE_LENGTH)
        span_idx = np.repeat(ambiguous, n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        starts = offsets[span_idx] + PIECE_LENGTH * piece_idx
        lengths = np.minimum(offsets[span_idx + 1] - starts, PIECE_LENGTH)
        histories = np.where(piece_idx == 0, _WORD_BOUNDARY, 0)
        by_length = np.argsort(lengths)
        for batch_start in range(0, len(starts), _PIECES_PER_BATCH):
            batch = by_length[batch_start : batch_start + _PIECES_PER_BATCH]
            for positions, decoded in _viterbi(
                arcs, self.model, starts[batch], lengths[batch], histories[batch]
            ):
                outputs[positions] = decoded
        utf8_lengths = np.searchsorted([1, 0x80, 0x800, 0x10000], outputs, side="right")
        data = outputs[outputs > 0].tobytes().decode("utf-32-le").encode()
        return to_string_array(data, lengths_to_offsets(utf8_lengths)[offsets])

    def restore_block(self, block: pa.Array) -> pa.Array:
        """Deobfuscate every text in a block, decoding each distinct span once."""
        spans = _find_word_spans(block)
        distinct_spans, codes = spans.distinct()
        decoded_chunks = [
            self.decode(distinct_spans[chunk])
            for chunk in block_slices(distinct_spans, _DISTINCT_BYTES)
        ]
        decoded = pa.chunked_array(decoded_chunks, pa.string()).combine_chunks()
        return pc.ascii_rtrim(spans.joined(decoded.take(codes), ""), " ")

    def restored(self, text: Column | str) -> Column:
        """Deobfuscate a column into single-spaced, lowercase, letter-only words. Text with no words becomes empty."""
        broadcast = broadcast_value(self)
        return map_text(
            text,
            "string",
            lambda block: broadcast.value.restore_block(block),
            RESTORE_BYTES,
        )
