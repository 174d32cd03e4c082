"""Streaming sinks that append or upsert to Parquet tables.

The checkpoint is stored in the table directory, so restarting with the same directory resumes where the last run
stopped. No stream sets a watermark: all state is in the target table, so late data is never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stormwarden.config import StreamingConfig
from stormwarden.sources.storage import is_directory
from stormwarden.streaming.keyed_table import KeyedTable

_CHECKPOINT_DIR_NAME = "progress"


def _start_query(
    writer: DataStreamWriter, table_dir: str, config: StreamingConfig
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=config.interval)
        if config.interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{table_dir}/{_CHECKPOINT_DIR_NAME}"
    ).start()


def append_stream(
    stream: DataFrame,
    table_dir: str,
    config: StreamingConfig,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append every row exactly once. Spark's file sink logs the files of committed batches; readers see only those."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{table_dir}/rows")
    )
    return _start_query(writer, table_dir, config)


def read_appended_rows(stream: DataFrame, table_dir: str) -> DataFrame:
    """Read the rows written by :func:`append_stream` so far."""
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(f"{table_dir}/rows")
        .selectExpr(*stream.columns)
    )


def upsert_stream(
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    config: StreamingConfig,
) -> StreamingQuery:
    """Aggregate each micro-batch and upsert it into the table. Replays after a restart are skipped by batch ID.

    Spark does not prune columns through ``foreachBatch``, so pass only those that the aggregation needs.
    """
    if table.has("batch-0") and not is_directory(
        table.spark, f"{table.folder}/{_CHECKPOINT_DIR_NAME}"
    ):
        # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as replays.
        raise FileNotFoundError(
            f"{table.folder} has lost its '{_CHECKPOINT_DIR_NAME}' folder; start anew in another folder"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate_batch(batch_df), f"batch-{batch_id}")

    return _start_query(
        stream.writeStream.foreachBatch(upsert_batch), table.folder, config
    )
