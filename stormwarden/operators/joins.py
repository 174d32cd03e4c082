"""Joins that handle key skew through broadcasting, salting and tiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from stormwarden.operators.frames import aggregate, extend, union_by_name
from stormwarden.sources.storage import materialize

# A lookup table is broadcast only if its estimated in-memory size is within this limit.
BROADCAST_BYTES = 32 << 20

# Otherwise hot keys are salted, with one task per this many rows. Only the most frequent keys can need salting:
# any other key holds less than 1 / _MAX_HOT_KEYS of the rows.
ROWS_PER_TASK = 1_000_000
_MAX_HOT_KEYS = 10_000

TILE_KEYS = ("_tile_row", "_tile_column")


def _byte_size_expr(value: str, kind: DataType) -> str:
    """Return SQL estimating a value's size in a row: an 8-byte slot plus any variable-length data."""
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in kind.fields
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {_byte_size_expr('item', kind.elementType)}), 8)"
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({value}), 0) + 16"
    if isinstance(kind, AtomicType):
        return "8"
    return f"coalesce(octet_length(string({value})), 0) * 4 + 16"


def estimate_memory_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size, which can be 100 times its compressed file size."""
    total_bytes_df = table.selectExpr("struct(*) AS whole").selectExpr(
        f"sum({_byte_size_expr('whole', table.schema)})"
    )
    return total_bytes_df.collect()[0][0] or 0


class Lookup:
    """A materialized lookup table that is joined by broadcast if small enough, and with salted hot keys otherwise.

    ``size`` optionally names a column with the expected row count per key, which is left out of the join output. It
    saves a counting pass when the table is too large to broadcast, and affects only load balancing, not the result.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], size: str | None = None):
        materialized = materialize(table)
        self.table = materialized.drop(size) if size else materialized
        self.keys = list(keys)
        self._sizes = materialized.selectExpr(*keys, f"{size} AS n") if size else None
        self._small = estimate_memory_bytes(self.table) <= BROADCAST_BYTES

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table with a ``left`` or ``inner`` join."""
        if self._small:
            return rows.join(broadcast(self.table), self.keys, how)
        key_counts = (
            aggregate(rows, self.keys, n="count(*)")
            if self._sizes is None
            else self._sizes
        )
        # Wrap the join key in a struct so that null keys can also be matched as hot keys.
        key = f"struct({', '.join(self.keys)})"
        hot_keys = (
            key_counts.filter(f"n > {ROWS_PER_TASK}")
            .orderBy(desc("n"))
            .limit(_MAX_HOT_KEYS)
        )
        salt_counts = broadcast(
            materialize(
                hot_keys.selectExpr(
                    f"{key} AS _key", f"ceil(n / {ROWS_PER_TASK}) AS _salts"
                )
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return extend(
                extend(df, _key=key).join(salt_counts, "_key", "left"), _salt=salt_expr
            ).drop("_key", "_salts")

        # Hashing the partition ID spreads duplicate rows across salts, and is stable across task retries.
        salted_rows = add_salt(
            rows, "pmod(xxhash64(struct(*), spark_partition_id()), coalesce(_salts, 1))"
        )
        replicated_lookup = add_salt(
            self.table, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return salted_rows.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def partition_into_tiles(
    left: DataFrame, right: DataFrame, key: str, side: int
) -> tuple[DataFrame, DataFrame]:
    """Split the per-key cross join of two sets of distinct rows into tiles of about ``side`` by ``side`` rows.

    Both DataFrames are returned partitioned by the key and :data:`TILE_KEYS`. Each pair of left and right rows with
    the same key appears in exactly one tile, so a hot key becomes many evenly sized units of work.
    """
    tagged_keys = union_by_name(
        [
            left.selectExpr(key, "true AS is_left"),
            right.selectExpr(key, "false AS is_left"),
        ]
    )
    grid_shapes = aggregate(
        tagged_keys,
        [key],
        _rows=f"ceil(count_if(is_left) / {side})",
        _columns=f"ceil(count_if(NOT is_left) / {side})",
    )
    grid_lookup = Lookup(grid_shapes.filter("_rows > 0 AND _columns > 0"), [key])
    # An explicit partition count stops AQE from coalescing tiles that are small in bytes but expensive to process.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        tiled = grid_lookup.attach(df, "inner").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), _{hash_axis}s) AS _tile_{hash_axis}",
            f"explode(sequence(0L, _{replicate_axis}s - 1)) AS _tile_{replicate_axis}",
        )
        # Re-alias the columns to avoid an ambiguous self-join when both sides come from the same table.
        return tiled.toDF(*tiled.columns).repartition(num_partitions, key, *TILE_KEYS)

    return assign_tiles(left, "row", "column"), assign_tiles(right, "column", "row")
