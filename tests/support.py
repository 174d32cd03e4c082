"""Shared test helpers for comparing tables, running SQL queries and writing small input datasets."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stormwarden.config import GradientBoostingConfig, RandomForestConfig, Settings
from stormwarden.plans import sql
from stormwarden.sources.tables import SCHEMAS

# Small tree ensembles for tests that cover the pipeline around model fitting.
SMALL_MODELS = Settings(
    forest=RandomForestConfig(trees=24, depth=6, leaf_rows=5),
    forecast_forest=RandomForestConfig(trees=6, depth=6, leaf_rows=5),
    type_forest=RandomForestConfig(trees=8, depth=8, leaf_rows=1),
    boosting=GradientBoostingConfig(trees=8),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def run_sql_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql.render_query(name)).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error does not affect the order."""
    column_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )

    def sort_key(row: tuple) -> list:
        values = (row[i] for i in column_indices)
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def write_part_file(
    data_dir: Path, table_name: str, records: Iterable[Mapping[str, Any]] | pa.Table
) -> None:
    """Append a Parquet part file to an input table. Missing record fields are written as null."""
    if not isinstance(records, pa.Table):
        fields = (field.split() for field in SCHEMAS[table_name].split(","))
        records = pa.Table.from_pylist(
            list(records),
            pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields),
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a streaming query watching the directory never reads a partial file.
    pq.write_table(records, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(
    data_dir: Path, **tables: Sequence[Mapping[str, Any]] | pa.Table
) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_part_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_reading(
    municipality: str | None, observed_at: str | None, value: Any, **fields: Any
) -> dict[str, Any]:
    """Build a raw reading record."""
    return {
        "municipality": municipality,
        "observed_at": observed_at,
        "observed_value": None if value is None else str(value),
        "department": "SIERRALTA",
        "published_at": datetime(2023, 1, 1),
    } | fields


def reports(*records: Mapping[str, Any]) -> list[dict[str, Any]]:
    """Build raw incident reports with sequential IDs starting at 1."""
    defaults = {"authority": "CAS", "published_at": datetime(2023, 1, 1)}
    return [
        {"report_id": report_id, **defaults, **record}
        for report_id, record in enumerate(records, start=1)
    ]
