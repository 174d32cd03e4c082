"""Incremental batch loading of reading files into the monthly moments table, merging each file exactly once."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormwarden.operators.frames import create_local_frame
from stormwarden.sources.storage import materialize
from stormwarden.sources.tables import read_reading_files
from stormwarden.streaming.keyed_table import KeyedTable
from stormwarden.streaming.tables import monthly_changes

log = logging.getLogger(__name__)

_FILE_IDENTITY_COLUMNS = ["variable", "name", "length", "modified"]


@dataclass(frozen=True)
class IncrementalFileLoader:
    """Loads files into a monthly table, writing a cumulative manifest of the ingested files for each batch.

    A manifest is written before its batch is merged and is valid only while that batch is the table's latest.
    The table and manifest therefore stay consistent if the job is interrupted at any point.
    """

    table: KeyedTable

    def _manifest_path(self, batch_id: str) -> str:
        return f"{self.table.folder}/manifests/{batch_id}"

    def _merge(
        self,
        readings: DataFrame,
        manifest: DataFrame,
        write: Callable[[DataFrame, str], object],
    ) -> None:
        batch_id = uuid.uuid4().hex
        manifest.write.parquet(self._manifest_path(batch_id))
        write(monthly_changes(readings), batch_id)

    def take_in(self, files_df: DataFrame, history_predicate: str) -> None:
        """Merge the listed files that have not been ingested yet, without reading the others.

        A new table is backfilled with the readings matching ``history_predicate``; the rest form its first
        incremental batch. Merges cannot be undone, so the table is rebuilt if an ingested file changes or is removed.
        """
        spark = self.table.spark
        latest_batch_id = self.table.latest_delivery()
        files_df = materialize(files_df)
        empty_manifest = create_local_frame(spark, [], files_df.schema)
        manifest = (
            spark.read.schema(files_df.schema).parquet(
                self._manifest_path(latest_batch_id)
            )
            if latest_batch_id
            else empty_manifest
        )
        stale_file = manifest.join(
            files_df, _FILE_IDENTITY_COLUMNS, "left_anti"
        ).first()
        if stale_file:
            log.warning(
                "%s was changed or removed after it was merged; building the table anew",
                stale_file.path,
            )
        if stale_file or manifest.isEmpty():
            readings = read_reading_files(files_df)
            self._merge(
                readings.filter(history_predicate), empty_manifest, self.table.replace
            )
            self._merge(
                readings.filter(f"NOT ({history_predicate})"),
                files_df,
                self.table.upsert,
            )
        elif not (
            new_files_df := files_df.join(manifest, _FILE_IDENTITY_COLUMNS, "left_anti")
        ).isEmpty():
            self._merge(read_reading_files(new_files_df), files_df, self.table.upsert)
