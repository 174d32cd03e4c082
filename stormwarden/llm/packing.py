"""Pack documents into fixed-length training sequences, preserving document order.

Documents are concatenated into one token stream, which is then cut into sequences. A cut at a document boundary has
no penalty but may require a lot of padding; a cut at a sentence boundary splits a document; a cut inside a sentence
truncates it. Dynamic programming finds the cuts that minimise total padding plus penalties.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormwarden.llm.blocks import blocks, to_binary_array, concat_ranges
from stormwarden.llm.corpus import shard_by_id_range, broadcast_value
from stormwarden.llm.encoding import EncodedBlock, Encoder
from stormwarden.operators.frames import aggregate

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_PIECES_PER_BATCH = 2048


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Each penalty is the cost of a cut, measured in padding tokens."""

    sequence_length: int = 4096
    sentence_penalty: int = 16
    truncation_penalty: int = 128
    # Number of tokens between candidate cuts inside a sentence.
    truncation_step: int = 64
    # Bytes of text per task. Only a shard's last sequence may have more padding than if the corpus were packed whole.
    shard_bytes: int = 16 << 20


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the cuts, from the first position to the last, that minimise padding plus penalties.

    Positions must be ascending and at most ``capacity`` apart. A window from ``j`` to ``i`` costs
    ``capacity - (positions[i] - positions[j]) + penalties[i]``, so the best ``j`` within capacity minimises
    ``cost[j] + positions[j]``. A monotonic queue keeps that minimum at the front. Ties go to the later cut.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > capacity:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        total_cost = min_cost + capacity + penalties[index]
        while queue and queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def find_candidate_cuts(
    stream: EncodedBlock, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions in the token stream and the penalty for each."""
    boundaries = np.sort(np.concatenate([stream.offsets, stream.sentence_ends]))
    step = min(config.truncation_step, config.sequence_length)
    n_splits = np.maximum(np.diff(boundaries) - 1, 0) // step
    truncations = np.repeat(boundaries[:-1], n_splits) + step * concat_ranges(
        np.ones_like(n_splits), n_splits
    )
    positions = np.unique(np.concatenate([boundaries, truncations]))
    penalties = np.full(len(positions), config.truncation_penalty)
    penalties[np.searchsorted(positions, stream.sentence_ends)] = (
        config.sentence_penalty
    )
    penalties[np.searchsorted(positions, stream.offsets)] = 0
    return positions, penalties


def _concat_encoded(parts: list[EncodedBlock]) -> EncodedBlock:
    part_offsets = np.cumsum([0, *(len(part.ids) for part in parts)])
    return EncodedBlock(
        np.concatenate([part.ids for part in parts]),
        np.concatenate(
            [
                [0],
                *(
                    part.offsets[1:] + offset
                    for part, offset in zip(parts, part_offsets)
                ),
            ]
        ),
        np.concatenate(
            [part.sentence_ends + offset for part, offset in zip(parts, part_offsets)]
        ),
    )


def _split_into_pieces(
    shard_id: int, doc_ids: np.ndarray, stream: EncodedBlock, config: PackingConfig
) -> pa.Table:
    positions, penalties = find_candidate_cuts(stream, config)
    cuts = np.array(
        find_optimal_cuts(
            positions.tolist(), penalties.tolist(), config.sequence_length
        )
    )
    boundaries = np.union1d(cuts, stream.offsets)
    piece_starts = boundaries[:-1]
    doc_indices = np.searchsorted(stream.offsets, piece_starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, piece_starts, side="right") - 1
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices],
            "start": piece_starts - stream.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(stream.offsets)[doc_indices],
            "sequence_id": (shard_id << 32) + sequence_indices,
            "offset": piece_starts - cuts[sequence_indices],
            "ids": to_binary_array(stream.ids.astype("<u4", copy=False), boundaries),
        }
    )


def pack(
    documents: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Each token is in exactly one piece.

    ``start`` is the piece's token offset in its document and ``offset`` its token offset in the sequence; ``ids``
    holds its tokens as little-endian unsigned 32-bit integers. ``sequence_id`` increases with ``doc_id`` but has gaps
    between shards. An empty text yields only its end token, a long text spans multiple sequences, and duplicate rows
    are each packed. The result is independent of the input partitioning.
    """
    broadcast_encoder = broadcast_value(encoder)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, parts = [], []
        for block in blocks(batches):
            shard_id = block["shard"][0].as_py()
            doc_ids.append(block["doc_id"].to_numpy().copy())
            parts.append(broadcast_encoder.value.encode(block["text"]))
        if parts:
            stream, parts = _concat_encoded(parts), []
            yield from _split_into_pieces(
                shard_id, np.concatenate(doc_ids), stream, config
            ).to_batches(_PIECES_PER_BATCH)

    return shard_by_id_range(documents, config.shard_bytes).mapInArrow(
        pack_shard, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into one row per sequence.

    Returns ``sequence_id``, ``doc_ids``, their ``offsets``, ``padding`` and ``ids``. A sequence is padded to the full
    length unless its own length is a power of two, in which case it can be batched without padding.
    """
    grouped = aggregate(
        pieces,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
        used="sum(length)",
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return grouped.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        f"if(bit_count(used) = 1, 0, {config.sequence_length} - used) AS padding",
        f"concat(aggregate(parts.ids, X'', (a, b) -> concat(a, b)), unhex(repeat('{pad_hex}', int(padding)))) AS ids",
    )
