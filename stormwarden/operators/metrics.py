"""Exact classification and forecast metrics, computed for any number of models in one pass.

*Scores* are rows with a 0/1 ``label`` and a ``probability``; null probabilities are ignored. *Confusion counts* are
rows with a ``threshold`` and the ``tp``, ``fp``, ``fn`` and ``tn`` that result from predicting 1 at or above it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormwarden.functions.sql import is_nearly_constant, literal, safe_divide, rows
from stormwarden.operators.frames import aggregate, fill_missing_rows, extend
from stormwarden.operators.ordering import with_running_totals

# Candidate decision thresholds are evenly spaced over this range.
LOWEST_THRESHOLD = 0.01
HIGHEST_THRESHOLD = 0.99
THRESHOLD_STEPS = 200

PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")

_CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}


def threshold_sweep(
    scores: DataFrame, by: Sequence[str], steps: int = THRESHOLD_STEPS
) -> DataFrame:
    """Compute each group's confusion counts and ``f1`` at every candidate threshold, indexed by ``step``.

    Each row is bucketed under the highest threshold it meets; the sweep is a running sum over the bucket counts.
    """
    low = literal(LOWEST_THRESHOLD)
    span = literal(HIGHEST_THRESHOLD - LOWEST_THRESHOLD)
    last_step = steps - 1

    def threshold_expr(step: str) -> str:
        return f"if({step} = {last_step}, {literal(HIGHEST_THRESHOLD)}, {low} + {span} * {step} / {last_step})"

    # Round to the nearest threshold, then compare against its exact value to pick the correct bucket.
    nearest_step = f"int(least({last_step}, greatest(0, rint((probability - {low}) / {span} * {last_step}))))"
    with_nearest_step = extend(
        scores.filter("probability IS NOT NULL"), closest=nearest_step
    )
    bucketed = extend(
        with_nearest_step,
        step=f"closest - int(probability < {threshold_expr('closest')})",
    )
    counts = fill_missing_rows(
        aggregate(bucketed, [*by, "step"], **_CLASS_COUNTS),
        by,
        "step",
        f"sequence(-1, {last_step})",
    )

    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    window_prefix = (
        f"{partition_clause} ORDER BY step DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    tp, fp = (
        f"sum({column}) OVER ({window_prefix} CURRENT ROW)" for column in _CLASS_COUNTS
    )
    positives, negatives = (
        f"sum({column}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        for column in _CLASS_COUNTS
    )
    confusion_exprs = {
        "tp": tp,
        "fp": fp,
        "fn": f"{positives} - {tp}",
        "tn": f"{negatives} - {fp}",
    }
    sweep = extend(counts, threshold=threshold_expr("step"), **confusion_exprs)
    return extend(sweep.filter("step >= 0").drop(*_CLASS_COUNTS), f1=F1)


def select_best_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the sweep row with the highest F1 in each group, breaking ties by lowest threshold."""
    best_expr = "max_by(struct(step, threshold, tp, fp, fn, tn, f1), struct(f1, -step))"
    return aggregate(sweep, by, best=best_expr).selectExpr(*by, "best.*")


def evaluate_held_out(
    scores: DataFrame,
    by: Sequence[str],
    tune_on: str = "validation",
    test_on: str = "test",
) -> DataFrame:
    """Tune each group's threshold on one ``fold`` and return its confusion counts on another. Both must have rows."""
    tune_filter = f"fold = {literal(tune_on)}"
    test_filter = f"fold = {literal(test_on)}"
    sweep = threshold_sweep(
        scores.filter(f"{tune_filter} OR {test_filter}"), [*by, "fold"]
    )
    best_step = f"max_by(step, if({tune_filter}, struct(f1, -step), NULL)) OVER (PARTITION BY {', '.join(by)})"
    return (
        extend(sweep, chosen=best_step)
        .filter(f"{test_filter} AND step = chosen")
        .drop("fold", "chosen")
    )


def confusion_cells(confusion_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows of ``actual``, ``predicted`` and ``n``."""
    cells = {"tn": ("0", "0"), "fp": ("0", "1"), "fn": ("1", "0"), "tp": ("1", "1")}
    records = (
        {
            "actual": actual,
            "predicted": predicted,
            "threshold": "threshold",
            "n": column,
        }
        for column, (actual, predicted) in cells.items()
    )
    return confusion_counts.selectExpr(*by, rows(records))


def class_report(confusion_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages and accuracy."""
    positive = {"precision": PRECISION, "recall": RECALL, "f1": F1}
    negative = {
        "precision": safe_divide("tn", "tn + fn"),
        "recall": safe_divide("tn", "tn + fp"),
        "f1": safe_divide("2 * tn", "2 * tn + fn + fp"),
    }
    total = "tp + fp + fn + tn"
    macro = {name: f"({negative[name]} + {positive[name]}) / 2" for name in positive}
    weighted = {
        name: safe_divide(
            f"{negative[name]} * (tn + fp) + {positive[name]} * (tp + fn)", total
        )
        for name in positive
    }
    records = [
        {"line": "'negative'", **negative, "support": "tn + fp"},
        {"line": "'positive'", **positive, "support": "tp + fn"},
        {"line": "'macro'", **macro, "support": total},
        {"line": "'weighted'", **weighted, "support": total},
    ]
    return confusion_counts.selectExpr(
        *by, rows(records), f"{safe_divide('tp + tn', total)} AS accuracy"
    )


def cumulative_class_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per group and distinct probability; ``tp`` and ``fp`` are the counts at or above it."""
    class_counts = aggregate(
        scores.filter("probability IS NOT NULL"), [*by, "probability"], **_CLASS_COUNTS
    )
    return with_running_totals(
        class_counts, by, ["probability DESC"], tp="positives", fp="negatives"
    )


def precision_recall_curve(
    cumulative_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute precision and recall for each row of :func:`cumulative_class_counts`, in groups that have positives."""
    return cumulative_counts.filter("tp_total > 0").selectExpr(
        *by,
        "probability AS threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "tp / tp_total AS recall",
        "tp_total / (tp_total + fp_total) AS baseline",
    )


def ranking_quality(cumulative_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute non-interpolated average precision and ROC AUC from :func:`cumulative_class_counts`; 0 if undefined."""
    return aggregate(
        cumulative_counts,
        by,
        n="sum(positives + negatives)",
        n_positive="sum(positives)",
        average_precision=safe_divide(
            "sum(positives * (tp / (tp + fp)))", "sum(positives)"
        ),
        roc_auc=safe_divide(
            "sum(negatives * (tp - positives / 2))",
            "double(sum(positives)) * sum(negatives)",
        ),
    )


def best_threshold_metrics(
    scores: DataFrame, by: Sequence[str], steps: int = THRESHOLD_STEPS
) -> DataFrame:
    """Compute the best in-sample ``threshold``, its ``f1`` and the ranking metrics per group of materialized scores."""
    best_thresholds = select_best_threshold(threshold_sweep(scores, by, steps), by)
    metrics = best_thresholds.join(
        ranking_quality(cumulative_class_counts(scores, by), by), list(by)
    )
    return metrics.select(
        *by, "n", "n_positive", "threshold", "f1", "average_precision", "roc_auc"
    )


def forecast_errors(
    forecasts: DataFrame,
    by: Sequence[str],
    predicted: str,
    actual: str = "target_value",
) -> DataFrame:
    """Compute ``mae``, ``rmse`` and ``r2`` per group. For a constant target, r2 is 1 for an exact forecast, else 0."""
    error = f"({predicted} - {actual})"
    is_constant = is_nearly_constant(f"min({actual})", f"max({actual})")
    is_exact = f"double(bool_and({is_nearly_constant(f'least({predicted}, {actual})', f'greatest({predicted}, {actual})')}))"
    return aggregate(
        forecasts,
        by,
        n="count(*)",
        mae=f"avg(abs({error}))",
        rmse=f"sqrt(avg({error} * {error}))",
        r2=f"if({is_constant}, {is_exact}, 1 - try_divide(avg({error} * {error}), var_pop({actual})))",
    )
