"""Idempotent upserts on plain Parquet."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormwarden.functions.sql import literal
from stormwarden.operators.frames import extend, create_local_frame, union_by_name
from stormwarden.sources.storage import (
    TableVersion,
    get_latest_version,
    iter_versions,
    allocate_next_version,
)

_WHOLE, _CHANGES = "whole", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Each batch, identified by ``delivery``, is applied exactly once.

    A batch writes the rows it affects as one delta version tagged with its ID, so commits are atomic and replays
    are detected. After ``rewrite_after`` deltas, the next write compacts the table into a full snapshot to keep
    reads cheap. Concurrent writers are not supported.

    ``combine`` reduces existing and incoming rows, distinguished by the ``is_new`` column, to one row per key.
    ``prune_by`` may name a low-cardinality key, such as the month; upserts then skip values absent from the batch.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    prune_by: str | None = None
    rewrite_after: int = 16

    def read(self) -> DataFrame:
        """Return the latest row per key, with the ID of the batch that last wrote it in ``delivery``."""
        return self._newest(self._versions(self._live_editions()))

    def has(self, delivery: str) -> bool:
        """Return whether the batch has already been committed."""
        return any(
            iter_versions(
                self.spark,
                self.folder,
                {f"{kind}-{delivery}" for kind in (_WHOLE, _CHANGES)},
            )
        )

    def latest_delivery(self) -> str | None:
        """Return the ID of the last committed batch, if any."""
        version = get_latest_version(self.spark, self.folder)
        return version.tag.partition("-")[2] if version else None

    def replace(self, rows: DataFrame, delivery: str) -> None:
        """Replace the table contents with a new snapshot built from ``rows``."""
        self._write(self._newest(self._versions([])), rows, _WHOLE, delivery)

    def upsert(self, updates_df: DataFrame, delivery: str) -> bool:
        """Merge the updates unless this batch is already committed. Return whether they were merged."""
        if self.has(delivery):
            return False
        active_versions = self._live_editions()
        versions_df = self._versions(active_versions)
        if not active_versions or len(active_versions) > self.rewrite_after:
            self._write(self._newest(versions_df), updates_df, _WHOLE, delivery)
            return True
        updates_df = updates_df.persist()
        try:
            self._write(
                self._newest(self._touched(versions_df, updates_df)),
                updates_df,
                _CHANGES,
                delivery,
            )
        finally:
            updates_df.unpersist()
        return True

    def _live_editions(self) -> list[TableVersion]:
        active_versions = []
        for version in iter_versions(self.spark, self.folder):
            active_versions.append(version)
            if version.tag.startswith(_WHOLE):
                break
        return active_versions

    def _versions(self, active_versions: list[TableVersion]) -> DataFrame:
        schema = f"{self.schema}, delivery string, edition int"
        if not active_versions:
            return create_local_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in active_versions)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        ranked_df = extend(
            versions_df,
            age=f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY edition DESC)",
        )
        return ranked_df.filter("age = 1").drop("age", "edition")

    def _touched(self, versions_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        if self.prune_by:
            values = [
                row[0] for row in updates_df.select(self.prune_by).distinct().collect()
            ]
            versions_df = versions_df.filter(
                f"{self.prune_by} IN ({', '.join(map(literal, values or [None]))})"
            )
        return versions_df.join(updates_df, list(self.keys), "left_semi")

    def _write(
        self, existing_df: DataFrame, updates_df: DataFrame, kind: str, delivery: str
    ) -> None:
        if not re.fullmatch(r"[\w.-]+", delivery):
            raise ValueError(
                f"a delivery's name may hold only letters, digits, '_', '.' and '-', not {delivery!r}"
            )
        version = allocate_next_version(self.spark, self.folder, f"{kind}-{delivery}")
        unioned_df = union_by_name(
            [
                extend(existing_df.drop("delivery"), is_new="false"),
                extend(updates_df, is_new="true"),
            ]
        )
        merged_df = extend(
            self.combine(unioned_df),
            delivery=literal(delivery),
            edition=literal(version.number),
        )
        merged_df.sortWithinPartitions(self.prune_by or self.keys[0]).write.parquet(
            version.path
        )
        version.mark_complete(self.spark)
