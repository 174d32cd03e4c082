"""Encode text as token ids using a ``tokenizers`` vocabulary file and a per-word cache.

A tokenizer that never merges across whitespace produces the same ids whether a text is encoded whole or word by word.
Words repeat, so caching their ids saves most of the tokenizer's work.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from itertools import chain, islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from stormwarden.llm.blocks import (
    WHITE_SPACE,
    byte_mask,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
)

# Cache limits per encoder. When either is exceeded, the most recently added words are evicted.
_MOST_WORDS = 700_000
_MAX_IDS = 8_000_000

# Bytes that may begin Unicode whitespace or a special token. A space before one of them does not start a word.
_NON_WORD_BYTES = WHITE_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3<["

# Cannot occur within a word, because the text would be split at its space.
_SEPARATOR = "\x01 \x02"
_WORDS_PER_CALL = 64

_PROBE_TEXT = "It's  a Test, isn't it?\n\n\tÉtoile 12.5...  end. "


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


@dataclass(frozen=True)
class EncodedBlock:
    """A block's token ids, with the token offsets of its texts and sentence ends."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


def _word_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries as byte offsets, splitting before a word's leading space and its trailing punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(data, WHITE_SPACE)[:-1] & ~byte_mask(data, _NON_WORD_BYTES)[1:]
    )
    # The last byte of a text is never the leading space of a word in the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (
        byte_mask(data, string.ascii_letters.encode())[:-1]
        & byte_mask(data, b".,;:!?")[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``, appending ``end_id`` to each.

    Raises ``ValueError`` if the tokenizer's ids for a word depend on the neighbouring words.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._slots: dict[bytes, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).ids.tolist() != [*expected_ids, end_id]:
            raise ValueError(
                f"{tokenizer_path} does not encode words independently of one another"
            )

    def encode(self, texts: pa.Array) -> EncodedBlock:
        """Encode a block of texts."""
        data, text_offsets = to_flat_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = (
            to_string_array(data, word_offsets).cast(pa.binary()).dictionary_encode()
        )
        slots = self._find(words.dictionary.to_numpy(zero_copy_only=False))
        codes = words.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        token_offsets = lengths_to_offsets(lengths)
        offsets = token_offsets[np.searchsorted(word_offsets, text_offsets)]

        inner_offsets = word_offsets[1:-1]
        is_sentence_end = (
            byte_mask(data, b".!?\n")[inner_offsets - 1]
            | byte_mask(data, b"\n")[inner_offsets]
        )
        sentence_ends = token_offsets[1:-1][is_sentence_end]
        return EncodedBlock(
            np.insert(ids, offsets[1:], self.end_id),
            offsets + np.arange(len(offsets)),
            sentence_ends + np.searchsorted(offsets[1:], sentence_ends, side="right"),
        )

    def _find(self, words: np.ndarray) -> np.ndarray:
        """Return the cache slot of each distinct word, encoding any cache misses."""
        while len(self._slots) > _MOST_WORDS or len(self._ids) > _MAX_IDS:
            n_retained = 2 * len(self._slots) // 3
            self._slots = dict(islice(self._slots.items(), n_retained))
            self._offsets = self._offsets[: n_retained + 1]
            self._ids = self._ids[: self._offsets[-1]]
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._slots) + np.arange(len(misses))
        self._learn(words[misses].tolist())
        return slots

    def _learn(self, words: list[bytes]) -> None:
        """Encode words in batches, joined by a custom separator token, and append them to the cache."""
        separator = _SEPARATOR.encode()
        batches = (
            (
                separator.join(words[start : start + _WORDS_PER_CALL]) + separator
            ).decode()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batches
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        self._slots.update(
            zip(words, range(len(self._slots), len(self._slots) + len(words)))
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids[~is_separator]])
