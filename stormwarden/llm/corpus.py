"""Shared Spark utilities for the text operators."""

import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
)

from stormwarden.llm.blocks import BLOCK_BYTES, block_slices
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.ordering import with_running_totals
from stormwarden.sources.storage import drop_scratch_tables, materialize

# Every task holds all shard boundaries, so the shard count is capped. Past the cap, shards get larger instead.
MAX_SHARDS = 1 << 22

# Broadcast up to this many excluded ids to avoid shuffling the texts. Larger sets use a shuffle join.
BROADCAST_IDS = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, since a task holds several copies of each batch.

    The setting is not restored, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8 << 20)


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised ``text``, dropping rows with a null id."""
    _limit_arrow_batch_size(documents.sparkSession)
    valid_df = documents.filter("doc_id IS NOT NULL")
    return valid_df.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose id is null or appears in ``excluded_df``, preserving the input schema."""
    ids_df = materialize_frame(excluded_df.select("doc_id"))
    if ids_df.count() <= BROADCAST_IDS:
        ids_df = broadcast(ids_df)
    return (
        documents.filter("doc_id IS NOT NULL")
        .join(ids_df, "doc_id", "left_anti")
        .to(documents.schema)
    )


def map_text(
    text: Column | str,
    schema: str,
    func: Callable[[pa.Array], pa.Array],
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one block of texts at a time."""

    @arrow_udf(schema)
    def map_blocks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[block_slice])
                for block_slice in block_slices(batch, block_bytes)
            ]
        )

    return map_blocks(sanitise_text(text))


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even on workers without this package installed."""

    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_value(value: Any) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker loads it once and caches it across tasks."""
    return SparkSession.active().sparkContext.broadcast(_SelfContainedPickle(value))


def materialize_frame(df: DataFrame, instead_of: Sequence[DataFrame] = ()) -> DataFrame:
    """Write a DataFrame to shared storage, then delete its shuffle files and the scratch tables in ``instead_of``."""
    conf = df.sparkSession.conf
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        materialized_df = materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    drop_scratch_tables(*instead_of)
    return materialized_df


def most_frequent(counts_df: DataFrame, size: int) -> pa.Table:
    """Collect at most ``size`` rows of a materialized table, using the lowest power-of-two cutoff on ``n`` that fits.

    A limit would gather the top rows of every partition in one task; a cutoff needs only a small histogram.
    """
    histogram = aggregate(
        extend(counts_df, digits="length(bin(n))"), ["digits"], rows="count(*)"
    ).collect()
    buckets = sorted(histogram, reverse=True)
    running_totals = accumulate(bucket.rows for bucket in buckets)
    cutoff_bits = next(
        (
            bucket.digits
            for bucket, total in zip(buckets, running_totals)
            if total > size
        ),
        0,
    )
    return counts_df.filter(f"n >= {1 << cutoff_bits}").toArrow().combine_chunks()


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return (
        select_texts(documents)
        .selectExpr("coalesce(sum(octet_length(text)), 0)")
        .first()[0]
    )


def shard_by_id_range(documents: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition documents by id into sorted shards of about ``shard_bytes`` of text each.

    Returns ``shard``, ``doc_id`` and ``text``, with one partition per shard. Boundaries come from exact running
    totals rather than sampling, so they are deterministic.
    """
    texts_df = select_texts(documents)
    # Add a per-row overhead so that empty documents count too.
    sizes_df = materialize_frame(
        texts_df.selectExpr("doc_id", "octet_length(text) + 16L AS size")
    )
    total_bytes = sizes_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    target_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
    totals_df = with_running_totals(sizes_df, [], ["doc_id"], reached="size")
    boundaries_df = totals_df.filter(
        f"(reached - size) div {target_bytes} < reached div {target_bytes}"
    )
    splits = boundaries_df.selectExpr(
        "sort_array(collect_set(double(doc_id) + 1))"
    ).first()[0]
    if not splits:
        return (
            extend(texts_df, shard="0")
            .repartitionById(1, "shard")
            .sortWithinPartitions("doc_id")
        )
    bucketed_df = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="doc_id", outputCol="shard"
    ).transform(texts_df)
    return (
        extend(bucketed_df, shard="int(shard)")
        .repartitionById(len(splits) + 1, "shard")
        .sortWithinPartitions("doc_id")
    )
