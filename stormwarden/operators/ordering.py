"""Ranks and running totals over groups of any size.

A window function processes each group in a single task. These operators use range partitioning instead, so even a
heavily skewed group is spread across all tasks. A sort key is a column name, optionally followed by ``DESC``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from stormwarden.operators.frames import aggregate, extend, union_by_name
from stormwarden.sources.storage import materialize


def _sort_columns(sort_keys: Sequence[str]) -> list[Column]:
    return [
        desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else asc(key)
        for key in sort_keys
    ]


def with_running_totals(
    df: DataFrame, by: Sequence[str], sort_keys: Sequence[str], **measures: str
) -> DataFrame:
    """For each measure, add its inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    Rows are range-partitioned into slices. Each slice is prefixed with an offset row holding the sum of the
    preceding slices, so only the subtotals, one row per slice, are ever gathered in a single task.
    """
    range_partitioned = df.repartitionByRange(*by, *_sort_columns(sort_keys))
    # Materialize, because range boundaries are sampled and both passes below must see the same slices.
    sliced = materialize(
        extend(
            range_partitioned,
            _group=f"struct({', '.join(by) or 0})",
            _slice="spark_partition_id()",
        )
    )

    window_prefix = (
        "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    subtotals = aggregate(
        sliced,
        ["_group", "_slice"],
        **{name: f"sum({sql})" for name, sql in measures.items()},
    )
    offset_rows = subtotals.selectExpr(
        "_group",
        "_slice",
        "true AS _leads",
        *(
            f"coalesce(sum({name}) OVER ({window_prefix} 1 PRECEDING), 0) AS _add_{name}"
            for name in measures
        ),
        *(
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _all_{name}"
            for name in measures
        ),
    )
    data_rows = extend(
        sliced,
        _leads="false",
        **{f"_add_{name}": sql for name, sql in measures.items()},
    )
    # Assign one slice per task; hash partitioning would leave some tasks idle and give others several slices.
    repartitioned = union_by_name([data_rows, offset_rows]).repartitionById(
        len(sliced.inputFiles()) + 1, "_slice"
    )
    slice_window = f"PARTITION BY _group, _slice ORDER BY _leads DESC, {', '.join(sort_keys)} ROWS UNBOUNDED PRECEDING"
    totals = repartitioned.selectExpr(
        *df.columns,
        "_leads",
        *(f"sum(_add_{name}) OVER ({slice_window}) AS {name}" for name in measures),
        *(
            f"first(_all_{name}) OVER ({slice_window}) AS {name}_total"
            for name in measures
        ),
    )
    return totals.filter("NOT _leads").drop("_leads")


def with_rank(df: DataFrame, by: Sequence[str], sort_keys: Sequence[str]) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` within each group. The sort keys must not produce ties."""
    return with_running_totals(df, by, sort_keys, rank="1").drop("rank_total")


def top_rows(df: DataFrame, sort_keys: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows in sort order, with their ``rank``. Each task emits only its local top rows."""
    # The limit leaves its few rows in a single partition, so numbering them moves no data.
    limited = extend(
        df.orderBy(*_sort_columns(sort_keys)).limit(count), _only="spark_partition_id()"
    )
    rank_expr = f"row_number() OVER (PARTITION BY _only ORDER BY {', '.join(sort_keys)}) AS rank"
    return limited.selectExpr(rank_expr, *df.columns)
