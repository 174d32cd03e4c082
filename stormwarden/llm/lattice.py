"""Compute word probabilities by summing over all segmentations into the pieces of a subword vocabulary.

Each piece that matches within a word is a lattice arc between two byte positions. A unigram model (Kudo, 2018)
weights a path by the product of its pieces' probabilities, and the forward algorithm sums over all paths.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from stormwarden.llm.blocks import (
    WHITE_SPACE,
    block_slices,
    to_flat_bytes,
    concat_ranges,
    run_offsets,
)

# The end-of-document piece, stored at the root of the trie.
END_PIECE = b""

# Size in bytes of each batch of words whose arcs are held in memory at once.
_LATTICE_BYTES = 128 << 10


def read_pieces(model_path: str) -> dict[bytes, float]:
    """Read the pieces of a SentencePiece vocabulary and their relative weights. A space marks the start of a word.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces by frequency, so they are
    converted to weights using Zipf's law. Every byte is added as a fallback piece, so any word can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    else:
        weights = np.exp(scores)
    pieces = {bytes([byte]): weights.min() for byte in range(256)} | {
        END_PIECE: weights.mean()
    }
    for piece_id, weight in zip(ids, weights):
        piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
        pieces[piece] = pieces.get(piece, 0) + weight
    return pieces


class _Lattice(NamedTuple):
    """Arcs and forward log probabilities for a batch of words. Steps group arcs by start offset within the word."""

    begins: np.ndarray
    ends: np.ndarray
    nodes: np.ndarray
    steps: list[slice]
    word_ends: np.ndarray
    forward: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Piece probabilities stored in a trie. Edge ``256 * parent + byte`` at position ``i`` leads to node ``i + 1``."""

    edges: pd.Index
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[bytes, float]) -> PieceModel:
        """Build a model from relative piece weights, skipping pieces that span whitespace."""
        edges: dict[int, int] = {}
        weights = {}
        for piece, weight in pieces.items():
            if not set(piece.removeprefix(b" ")) & set(WHITE_SPACE):
                node = 0
                for byte in piece:
                    node = edges.setdefault(256 * node + byte, len(edges) + 1)
                weights[node] = weight
        node_weights = np.bincount(
            list(weights), list(weights.values()), len(edges) + 1
        )
        return cls(pd.Index(list(edges), np.int64), node_weights).reweighted(
            node_weights
        )

    def reweighted(self, weights: np.ndarray) -> PieceModel:
        """Return a copy of the model with new relative weights, indexed by trie node."""
        with np.errstate(divide="ignore"):
            return replace(self, log_probabilities=np.log(weights / weights.sum()))

    @property
    def log_end(self) -> float:
        """The natural log probability of the end-of-document piece."""
        return float(self.log_probabilities[0])

    def _lattice(self, words: pa.Array) -> _Lattice:
        # No piece contains a newline, so appending one to each word stops all matches and marks the end position.
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "\n", "")
        )
        symbols = np.frombuffer(data, np.uint8)
        arcs = []
        begins = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while not arcs or len(begins):
            nodes = (
                self.edges.get_indexer(256 * nodes + symbols[begins + len(arcs)]) + 1
            )
            prefix_matches = np.flatnonzero(nodes)
            begins = begins[prefix_matches]
            nodes = nodes[prefix_matches]
            full_matches = np.flatnonzero(self.log_probabilities[nodes] > -np.inf)
            arcs.append(
                (
                    begins[full_matches],
                    begins[full_matches] + len(arcs) + 1,
                    nodes[full_matches],
                )
            )
        begins, ends, nodes = (np.concatenate(column) for column in zip(*arcs))

        lengths = np.diff(offsets)
        depths = concat_ranges(np.zeros_like(lengths), lengths).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )[begins]
        order = np.argsort(depths, kind="stable")
        begins = begins[order]
        ends = ends[order]
        nodes = nodes[order]
        bounds = run_offsets(depths[order]).tolist()
        steps = list(map(slice, bounds[:-1], bounds[1:]))

        forward = np.full(len(symbols), -np.inf)
        forward[offsets[:-1]] = 0
        weights = self.log_probabilities[nodes]
        for step in steps:
            # Arcs in a step share one start position per word, so their end positions are unique.
            forward[ends[step]] = np.logaddexp(
                forward[ends[step]], forward[begins[step]] + weights[step]
            )
        return _Lattice(begins, ends, nodes, steps, offsets[1:] - 1, forward)

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all segmentations."""
        likelihoods = np.empty(len(words))
        for chunk in block_slices(words, _LATTICE_BYTES):
            lattice = self._lattice(words[chunk])
            likelihoods[chunk] = lattice.forward[lattice.word_ends]
        return likelihoods

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece given the word counts, indexed by trie node."""
        counts = np.zeros(len(self.log_probabilities))
        for chunk in block_slices(words, _LATTICE_BYTES):
            begins, ends, nodes, steps, word_ends, forward = self._lattice(words[chunk])
            # Start with each arc's share of the forward probability at its end position. The backward pass then
            # scales this to an expected count.
            arc_counts = np.exp(
                forward[begins] + self.log_probabilities[nodes] - forward[ends]
            )
            position_counts = np.zeros(len(forward))
            position_counts[word_ends] = word_counts[chunk]
            for step in reversed(steps):
                arc_counts[step] *= position_counts[ends[step]]
                np.add.at(position_counts, begins[step], arc_counts[step])
            counts += np.bincount(nodes, arc_counts, len(counts))
        return counts
