"""Helpers for building DataFrames from SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the keys and compute the named aggregate expressions."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_rows(
    counts: DataFrame, by: Sequence[str], column: str, domain: str
) -> DataFrame:
    """Expand each group to one row per value of a fixed ``domain`` array, zero-filling the remaining columns.

    Values of ``column`` must be unique within a group and belong to the domain, which bounds the group size.
    """
    value_columns = [
        name for name in counts.columns if name != column and name not in by
    ]
    map_expr = f"map_from_entries(collect_list(struct({column}, struct({', '.join(value_columns)}))))"
    expanded = aggregate(counts, by, _found=map_expr).selectExpr(
        "*", f"explode({domain}) AS {column}"
    )
    return expanded.selectExpr(
        *by,
        column,
        *(f"coalesce(_found[{column}].{name}, 0) AS {name}" for name in value_columns),
    )


def create_local_frame(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local records via Arrow, so that evaluating it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = list(records)
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema.toNullable())
