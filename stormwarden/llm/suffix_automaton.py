"""Build a suffix automaton (Blumer et al., 1985) for a shard of passages and compute matching statistics."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np


class SuffixAutomaton:
    """An automaton that recognises every substring of a sequence, using at most two states per symbol.

    Each state represents the substrings that share a set of end positions. It stores their maximum length, their
    first end position, and a suffix link to the state of the longest suffix that ends at more positions.
    """

    def __init__(self, symbols: Iterable[Hashable]):
        transitions: list[dict] = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        first_ends = [-1]
        last = 0
        for position, symbol in enumerate(symbols):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(position + 1)
            first_ends.append(position)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            first_ends.append(first_ends[target])
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
        self._moves = transitions
        self._links = suffix_links
        self._longest = max_lengths
        self._first_ends = first_ends

    def matching_statistics(
        self, symbols: Sequence[Hashable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest matching substring ending at each position."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        lengths, states = [], []
        state = length = 0
        for symbol in symbols:
            target = transitions[state].get(symbol)
            while target is None and state:
                state = suffix_links[state]
                length = max_lengths[state]
                target = transitions[state].get(symbol)
            if target is not None:
                state = target
                length += 1
            lengths.append(length)
            states.append(state)
        return np.array(lengths, np.int64), np.array(states, np.int64)

    def first_ends(self, length: int) -> np.ndarray:
        """For each state, return the first end position in the sequence of a match's last ``length`` symbols.

        Only valid for matches of at least ``length`` symbols.
        """
        suffix_links = np.maximum(self._links, 0)
        max_lengths = np.array(self._longest)
        ancestors = np.where(
            max_lengths[suffix_links] >= length,
            suffix_links,
            np.arange(len(suffix_links)),
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return np.array(self._first_ends)[ancestors]
