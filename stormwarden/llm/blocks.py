"""NumPy views of a single bounded block of texts. Spark determines which texts are batched together."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text that a task processes at once. Longer texts are not split across blocks.
BLOCK_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the offsets of consecutive runs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted keys, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive slices that split the texts into blocks of about ``block_bytes`` bytes."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_offsets(starts // block_bytes).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``block_bytes`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["text"], block_bytes)
    )


def to_flat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 data and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into a binary column, which Spark treats as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpacked(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a column built by :func:`to_binary_array` into a flat NumPy array."""
    return np.frombuffer(to_flat_bytes(column)[0], dtype)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the offsets of each text."""
    points = np.frombuffer(
        to_flat_bytes(texts)[0].decode().encode("utf-32-le"), np.int32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def map_characters(points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map every character through ``func``, calling it once per distinct code point."""
    lookup_table = np.bincount(points)
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup_table[points]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each complete sliding window of ``window_size`` hashes."""
    n_windows = max(0, len(hashes) - window_size + 1)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(window_size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + n_windows]
    return combined


@dataclass(frozen=True)
class WordSpans:
    """Word spans of a block: word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` contains words ``offsets[t]:offsets[t + 1]``. In ``data``, each text is followed by one space.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
        """Split texts on runs of ASCII separators, which must include the space character."""
        data, text_offsets = to_flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(np.diff(byte_mask(data, separators), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_string_array(self.data, boundaries).take(
            2 * np.arange(len(self.starts))
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.column().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        return hash_strings(vocabulary)[indices]

    def joined(self, replacements: pa.Array, separator: str) -> pa.Array:
        """Rebuild each text by joining one replacement per word with the separator."""
        return pc.binary_join(
            pa.ListArray.from_arrays(self.offsets.astype(np.int32), replacements),
            separator,
        )
