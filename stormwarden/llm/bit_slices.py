"""Exact top-k search by inner product on a bit-sliced index (O'Neil and Quass, 1997; Rinfret et al., 2001).

The index stores each quantised component of a block of vectors as *slices*: bitmap ``s`` has the ``s``-th bit of that
component for all rows. A query's weighted sum is computed on whole bitmaps, 64 rows per operation, and is itself
bit-sliced. The top rows are then selected from the most significant slice downward, and only their scores are decoded.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormwarden.llm.corpus import materialize_frame
from stormwarden.operators.frames import aggregate, extend

_BLOCK_SCHEMA = "block bigint, vec_ids binary, lows binary, slices binary, width int"
_MIN_BATCH_SIZE = 64


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_slices(addends: dict[int, list[np.ndarray]], n_words: int) -> np.ndarray:
    """Return a sum's bit slices, least significant first. ``addends[w]`` holds bitmap stacks of weight ``2 ** w``.

    Carry-save adders reduce three bitmaps of equal weight to a sum and a carry, until one bitmap per weight remains.
    """
    sum_slices, carries = [], []
    while carries or len(sum_slices) <= max(addends, default=-1):
        stack = np.concatenate(
            [np.empty((0, n_words), "<u8"), *addends.get(len(sum_slices), []), *carries]
        )
        carries = []
        while len(stack) > 2:
            n_adders = len(stack) // 3
            a = stack[:n_adders]
            b = stack[n_adders : 2 * n_adders]
            c = stack[2 * n_adders : 3 * n_adders]
            carry = a & b
            a ^= b
            carry |= a & c
            c ^= a
            carries.append(carry)
            stack = stack[2 * n_adders :]
        if len(stack) == 2:
            carries.append(stack[:1] & stack[1:])
        sum_slices.append(np.bitwise_xor.reduce(stack, axis=0))
    return np.array(sum_slices, "<u8").reshape(len(sum_slices), n_words)


def top_k_rows(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` eligible rows with the largest values, breaking ties by lowest index."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in slices[::-1]:
        candidates = tied & bitmap
        if np.bitwise_count(selected | candidates).sum() > k:
            tied = candidates
        else:
            selected = selected | candidates
            tied = tied & ~bitmap
    selected_indices = _set_bit_indices(selected)
    return np.concatenate(
        [selected_indices, _set_bit_indices(tied)[: k - len(selected_indices)]]
    )


def _build_index_block(rows: pa.Table) -> pa.Table:
    """Build one index row. Each component is stored as a non-negative offset from its minimum in the block."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(vectors), lengths.max()), np.int64)
    values[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten()
    lows = values.min(axis=0)
    values -= lows
    max_value = int(values.max(initial=0))
    columns = np.ascontiguousarray(values.astype(np.min_scalar_type(max_value)).T)
    slices = b"".join(
        _pack_bitmaps(columns >> bit & 1).tobytes()
        for bit in range(max_value.bit_length())
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "vec_ids": [rows["vec_id"].to_numpy().tobytes()],
            "lows": [lows.tobytes()],
            "slices": [slices],
            "width": pa.array([max_value.bit_length()], pa.int32()),
        }
    )


class _IndexBlock:
    """A deserialised, searchable row of the index."""

    def __init__(self, vec_ids: bytes, lows: bytes, slices: bytes, width: int):
        self.vec_ids = np.frombuffer(vec_ids, np.int64)
        self.lows = np.frombuffer(lows, np.int64)
        self.n_words = -(-len(self.vec_ids) // 64)
        bitmaps = np.frombuffer(slices, "<u8").reshape(
            width, len(self.lows), self.n_words
        )
        # Inverted slices encode the offset below the maximum representable value and are used for negative weights.
        self.slices = np.concatenate([bitmaps, ~bitmaps], axis=1)
        self.highs = self.lows + (1 << width) - 1

    def search(
        self, query_id: int, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, excluding the query's own id."""
        weights = weights[: len(self.lows)]
        operands = np.arange(len(weights)) + len(self.lows) * (weights < 0)
        addends = defaultdict(list)
        for bit in range(int(np.abs(weights).max(initial=0)).bit_length()):
            for slice_index, stack in enumerate(
                self.slices[:, operands[np.abs(weights) >> bit & 1 > 0]]
            ):
                addends[bit + slice_index].append(stack)
        sum_slices = add_slices(addends, self.n_words)
        rows = top_k_rows(sum_slices, _pack_bitmaps(self.vec_ids != query_id), k)
        # Intermediate terms may overflow and wrap around, but the final score fits in 64 bits.
        bits = sum_slices[:64, rows // 64] >> (rows % 64).astype(np.uint64) & 1
        offsets = (
            (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
            .sum(axis=0, dtype=np.uint64)
            .view(np.int64)
        )
        return (
            self.vec_ids[rows],
            offsets + weights @ np.concatenate([self.lows, self.highs])[operands],
        )


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each component ``x`` of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors whose norm is large
    enough that an inner product could overflow 64 bits.
    """
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    valid_df = embeddings.filter(f"vec_id IS NOT NULL AND {squared_norm} < pow(2, 63)")
    vector = f"transform(embedding, x -> floor({scale} * double(x)))"
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", f"{vector} AS vector")


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index table in shared storage with one row of bit slices per block of vectors."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, vectors: DataFrame, block_components: int = 1 << 21
    ) -> BitSlicedIndex:
        """Index :func:`quantise_embeddings` output in blocks of about ``block_components`` values. Keeps duplicates."""
        n_vectors, dimensions = vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 16)"
        ).first()
        n_blocks = max(1, math.ceil(n_vectors * dimensions / block_components))
        bucketed_df = extend(
            vectors.select("vec_id", "vector"),
            block=f"pmod(xxhash64(vec_id), {n_blocks})",
        )
        return cls(
            materialize_frame(
                bucketed_df.groupBy("block").applyInArrow(
                    _build_index_block, _BLOCK_SCHEMA
                )
            ),
            n_blocks,
        )

    def search(self, queries: DataFrame, k: int, batch_size: int = 8192) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        Queries come from :func:`quantise_embeddings` and are deduplicated by id. A query never matches its own id and
        returns fewer than ``k`` rows if there are too few candidates. Ties go to the smaller id. The shorter of two
        vectors is zero-padded. Each (query batch, index block) pair forms a tile that emits up to ``k`` rows per query.
        """

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in batches:
                for row, query_batch in enumerate(tiles["queries"]):
                    block = _IndexBlock(
                        **tiles.drop_columns("queries")[row : row + 1].to_pylist()[0]
                    )
                    query_ids, vectors = query_batch.values.flatten()
                    matches = [
                        block.search(*query, k)
                        for query in zip(query_ids.to_numpy(), vectors.to_numpy(False))
                    ]
                    vec_ids, scores = (
                        np.concatenate(column) for column in zip(*matches)
                    )
                    repeated_query_ids = np.repeat(
                        query_ids, [len(ids) for ids, _ in matches]
                    )
                    yield pa.record_batch(
                        {
                            "query_id": repeated_query_ids,
                            "vec_id": vec_ids,
                            "score": scores,
                        }
                    )

        queries = materialize_frame(
            aggregate(queries, ["vec_id"], vector="min(vector)")
        )
        # An explicit partition count stops Spark from coalescing tiles that are small but expensive to process.
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_queries = queries.count()
        # The index is replicated per batch, so use smaller batches only to fill otherwise idle partitions.
        n_batches = max(
            1,
            math.ceil(n_queries / batch_size),
            min(n_partitions // self.n_blocks, n_queries // _MIN_BATCH_SIZE),
        )
        bucketed_df = extend(queries, batch=f"pmod(xxhash64(vec_id), {n_batches})")
        batches_df = aggregate(
            bucketed_df, ["batch"], queries="collect_list(struct(vec_id, vector))"
        )
        join_keys = ["block", "batch"]
        left_df = extend(
            self.blocks, batch=f"explode(sequence(0L, {n_batches - 1}))"
        ).repartition(n_partitions, *join_keys)
        right_df = extend(
            batches_df, block=f"explode(sequence(0L, {self.n_blocks - 1}))"
        ).repartition(n_partitions, *join_keys)
        tiles_df = left_df.join(right_df.hint("merge"), join_keys).drop(*join_keys)
        matches_df = tiles_df.mapInArrow(
            search_tiles, "query_id bigint, vec_id bigint, score bigint"
        )
        ranked_df = extend(
            matches_df,
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
        )
        return ranked_df.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score"
        )
