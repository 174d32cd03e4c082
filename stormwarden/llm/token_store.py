"""Store a tokenised corpus as Parquet, laid out for predicate pushdown and column pruning.

``tokens/`` has one file per shard (a range of document ids), with one row per document in ascending order:
``shard``, ``doc_id``, ``shard_start`` (token offset within the shard), ``n_tokens`` and the ``token_ids`` array.
Row groups and pages are kept small, and because the files are sorted, their statistics and page indexes narrow a
filter on ``doc_id`` or ``shard_start`` to a few pages. ``shards/`` records each shard's global token offset.
It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, crc32

from stormwarden.llm.blocks import blocks, to_binary_array
from stormwarden.llm.corpus import shard_by_id_range, broadcast_value
from stormwarden.llm.encoding import Encoder
from stormwarden.operators.frames import aggregate
from stormwarden.operators.ordering import with_running_totals

_TOKEN_SCHEMA = "shard int, doc_id bigint, shard_start bigint, n_tokens bigint, token_ids array<int>"
_SHARD_SCHEMA = "shard int, first_token bigint, shard_tokens bigint, longest bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet sizing and encoding settings. Use dictionary encoding for natural text, delta for closely spaced ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_bytes: int = 32 << 20
    row_group_bytes: int = 4 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer. Parquet v2 falls back to delta encoding for integers."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding '{self.encoding}'")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check the page size more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenised corpus stored as Parquet. Every read method includes ``start``, the row's global token offset."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: Encoder,
        folder: str,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Tokenise the documents and write them to ``folder``, which must not already contain a store.

        An empty text yields only its end token, a long text stays a single array, and duplicate rows are preserved.
        """
        broadcast_encoder = broadcast_value(encoder)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for block in blocks(batches):
                encoded = broadcast_encoder.value.encode(block["text"])
                token_ids = pa.ListArray.from_arrays(
                    encoded.offsets.astype(np.int32), encoded.ids.view(np.int32)
                )
                yield pa.record_batch(
                    {
                        "shard": block["shard"],
                        "doc_id": block["doc_id"],
                        "shard_start": token_offset + encoded.offsets[:-1],
                        "n_tokens": np.diff(encoded.offsets),
                        "token_ids": token_ids,
                    }
                )
                token_offset += len(encoded.ids)

        rows = shard_by_id_range(documents, layout.shard_bytes).mapInArrow(
            encode_shard, _TOKEN_SCHEMA
        )
        rows.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")
        store = cls(documents.sparkSession, folder)
        shard_sizes = aggregate(
            store._rows(),
            ["shard"],
            shard_tokens="sum(n_tokens)",
            longest="max(n_tokens)",
        )
        totals = with_running_totals(shard_sizes, [], ["shard"], reached="shard_tokens")
        shards = totals.selectExpr(
            "shard", "reached - shard_tokens AS first_token", "shard_tokens", "longest"
        )
        shards.write.parquet(f"{folder}/shards")
        return store

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.folder}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self, df: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most ``corpus.MAX_SHARDS`` shards.
        joined = df.join(broadcast(self._shards()), "shard")
        return joined.selectExpr(
            "doc_id", "first_token + shard_start AS start", "n_tokens", "token_ids"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``. Filtering on ``doc_id`` prunes pages."""
        return self._placed(self._rows())

    def metadata(self) -> DataFrame:
        """Return :meth:`documents` without ``token_ids``, so that column's pages are never read."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return corpus tokens in ``[start, stop)`` as document slices: ``doc_id``, ``start`` and ``token_ids``."""
        overlapping_shards = self._shards().filter(
            f"first_token < {stop} AND first_token + shard_tokens > {start}"
        )
        first, last = overlapping_shards.selectExpr(
            "min(struct(*))", "max(struct(*))"
        ).first()
        predicate = "false"
        if first:
            predicate = (
                f"shard BETWEEN {first.shard} AND {last.shard}"
                f" AND (shard > {first.shard} OR shard_start > {start - first.first_token - first.longest})"
                f" AND (shard < {last.shard} OR shard_start < {stop - last.first_token})"
            )
        slice_start = f"greatest(start, {start})"
        slice_end = f"least(start + n_tokens, {stop})"
        overlapping_docs = self._placed(self._rows().filter(predicate)).filter(
            f"{slice_start} < {slice_end}"
        )
        slice_expr = f"slice(token_ids, int({slice_start} - start) + 1, int({slice_end} - {slice_start}))"
        return overlapping_docs.selectExpr(
            "doc_id", f"{slice_start} AS start", f"{slice_expr} AS token_ids"
        )

    def checksums(self) -> DataFrame:
        """Return :meth:`metadata` plus ``ids_crc32``, the CRC-32 of the token ids as little-endian 32-bit integers."""

        @arrow_udf("binary")
        def to_bytes(token_ids: pa.Array) -> pa.Array:
            return to_binary_array(
                token_ids.values.to_numpy().astype("<i4", copy=False),
                token_ids.offsets.to_numpy(),
            )

        return self.documents().select(
            "doc_id",
            "start",
            "n_tokens",
            crc32(to_bytes("token_ids")).alias("ids_crc32"),
        )
