"""Split the panel into train, validation and test sets and compute the class balance of each."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from stormwarden.config import SplitConfig
from stormwarden.functions.sql import literal, rows
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.ordering import with_running_totals

# SQL predicates for the subsets of a split panel whose class balance is reported.
BALANCE_SCOPES = {
    "panel": "true",
    "observed": "temp_n IS NOT NULL",
    "train": "temp_mean IS NOT NULL AND split = 'train'",
    "validation": "temp_mean IS NOT NULL AND split = 'validation'",
    "test": "temp_mean IS NOT NULL AND split = 'test'",
    "before_cutoff": "temp_mean IS NOT NULL AND split != 'test'",
}


def find_cutoff_period(
    periods: Sequence[date], split_config: SplitConfig
) -> date | None:
    """Return the first test month of the sorted periods, or None if ``periods`` is empty."""
    return periods[int(len(periods) * split_config.train_ratio)] if periods else None


@dataclass(frozen=True)
class TemporalSplit:
    """The first test month and the SQL predicate that selects validation rows before it."""

    cutoff: date | None
    is_validation: str = "false"

    def apply(self, panel: DataFrame) -> DataFrame:
        """Add the ``split`` column. Rows are compared with literals, so no sort or shuffle is needed."""
        is_test = f"period >= {literal(self.cutoff)}"
        return extend(
            panel,
            split=f"CASE WHEN {is_test} THEN 'test' WHEN {self.is_validation} THEN 'validation' ELSE 'train' END",
        )


def compute_temporal_split(
    entities: DataFrame,
    periods: Sequence[date],
    cutoff: date | None,
    split_config: SplitConfig,
) -> TemporalSplit:
    """Compute the split boundaries for the full grid of distinct entities and sorted periods.

    The validation set is either the last whole months before the cutoff or the last pre-cutoff rows in entity order,
    with a minimum of one month or row. Every entity has the same months, so the offset of the first validation row
    determines a month and an entity rank, and only the entity names need to be ranked.
    """
    pre_cutoff_periods = [period for period in periods if period < cutoff]
    if not pre_cutoff_periods:
        return TemporalSplit(cutoff)
    if split_config.validation_order == "period":
        n_validation_months = max(
            1, int(len(pre_cutoff_periods) * split_config.validation_ratio)
        )
        return TemporalSplit(
            cutoff, f"period >= {literal(pre_cutoff_periods[-n_validation_months])}"
        )

    row_count_expr = f"(rank_total * {len(pre_cutoff_periods)})"
    offset_expr = f"({row_count_expr} - greatest(1, floor({row_count_expr} * {literal(split_config.validation_ratio)})))"
    boundary = with_running_totals(entities, [], ["entity"], rank="1").filter(
        f"rank - 1 = {offset_expr} DIV {len(pre_cutoff_periods)}"
    )
    [(entity_name, period_index)] = boundary.selectExpr(
        "entity", f"{offset_expr} % {len(pre_cutoff_periods)}"
    ).collect()
    entity = literal(entity_name)
    period = literal(pre_cutoff_periods[period_index])
    return TemporalSplit(
        cutoff, f"(entity > {entity} OR entity = {entity} AND period >= {period})"
    )


def compute_class_balance(panel: DataFrame, scopes: Mapping[str, str]) -> DataFrame:
    """Compute class counts, prevalence and imbalance in one pass. ``scopes`` maps subset names to SQL predicates."""
    count_exprs = {}
    for scope, condition in scopes.items():
        count_exprs[f"{scope}_n"] = f"count_if({condition})"
        count_exprs[f"{scope}_positives"] = f"count_if(({condition}) AND label = 1)"
    records = (
        {"scope": literal(scope), "n": f"{scope}_n", "positives": f"{scope}_positives"}
        for scope in scopes
    )
    return extend(
        aggregate(panel, [], **count_exprs).selectExpr(rows(records)),
        negatives="n - positives",
        prevalence="try_divide(positives, n)",
        imbalance="(n - positives) / greatest(positives, 1)",
    )
