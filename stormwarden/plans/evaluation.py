"""Jobs that evaluate the logged scores of external models against observed incidents."""

from pyspark.sql import DataFrame, SparkSession

from stormwarden.operators import metrics
from stormwarden.operators.ordering import with_rank
from stormwarden.operators.scores import MODEL_KEYS, with_labels
from stormwarden.plans.study import load_incidents, load_scores
from stormwarden.sources.storage import materialize

_MODEL_FOLD_KEYS = (*MODEL_KEYS, "fold")


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the current score per model, municipality and month with whether an incident occurred."""
    return with_labels(load_scores(spark, data_dir), load_incidents(spark, data_dir))


def f1_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at 200 decision thresholds per model and fold."""
    return metrics.threshold_sweep(
        label_scores(spark, data_dir), _MODEL_FOLD_KEYS
    ).drop("tn")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest decision threshold that maximizes F1 per model and fold."""
    sweep = metrics.threshold_sweep(label_scores(spark, data_dir), _MODEL_FOLD_KEYS)
    return metrics.select_best_threshold(sweep, _MODEL_FOLD_KEYS).select(
        *_MODEL_FOLD_KEYS, "step", "threshold", "f1"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on the test fold at its validation-tuned threshold."""
    return metrics.confusion_cells(
        metrics.evaluate_held_out(label_scores(spark, data_dir), MODEL_KEYS), MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and average precision, recall and F1 on the test fold."""
    return metrics.class_report(
        metrics.evaluate_held_out(label_scores(spark, data_dir), MODEL_KEYS), MODEL_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score in the test fold."""
    cumulative_counts = metrics.cumulative_class_counts(
        label_scores(spark, data_dir).filter("fold = 'test'"), MODEL_KEYS
    )
    return metrics.precision_recall_curve(cumulative_counts, MODEL_KEYS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC AUC per model and fold."""
    return metrics.ranking_quality(
        metrics.cumulative_class_counts(
            label_scores(spark, data_dir), _MODEL_FOLD_KEYS
        ),
        _MODEL_FOLD_KEYS,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models by F1 on the test fold, each at its validation-tuned threshold."""
    held_out = label_scores(spark, data_dir).filter("fold IN ('validation', 'test')")
    scores = materialize(held_out.select(*_MODEL_FOLD_KEYS, "probability", "label"))
    ranking_quality = metrics.ranking_quality(
        metrics.cumulative_class_counts(scores.filter("fold = 'test'"), MODEL_KEYS),
        MODEL_KEYS,
    )
    test_metrics = metrics.evaluate_held_out(scores, MODEL_KEYS).join(
        ranking_quality, list(MODEL_KEYS)
    )
    results = test_metrics.selectExpr(
        *MODEL_KEYS, "threshold", "n AS n_test", "f1", "average_precision", "roc_auc"
    )
    ranked = with_rank(results, [], ["f1 DESC", *MODEL_KEYS])
    return ranked.selectExpr(
        *results.columns, "int(rank) AS rank", "rank = 1 AS is_best"
    )
