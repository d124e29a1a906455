"""Queries that evaluate the stored test-set scores of earlier training runs."""

from pyspark.sql import DataFrame, SparkSession

from tastelab.ml import metrics
from tastelab.ml.evaluation import evaluate
from tastelab.sources.storage import resolve_output_folder
from tastelab.sources.tables import read_table

_MODEL_KEY = ("run_id", "model")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model, including cells with a zero count."""
    outcomes = metrics.outcome_counts(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEY
    )
    return metrics.confusion_cells(outcomes, _MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each model, plus accuracy and average rows."""
    outcomes = metrics.outcome_counts(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEY
    )
    return metrics.class_report(outcomes, _MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model."""
    return metrics.roc_areas(read_table(spark, data_dir, "holdout_scores"), _MODEL_KEY)


def model_metrics_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the six summary metrics for each model, flag the best model per run, and write a text report."""
    evaluation = evaluate(
        read_table(spark, data_dir, "holdout_scores"), contest=["run_id"]
    )
    evaluation.write_report(
        f"{resolve_output_folder(spark, out_dir, 'evaluation')}/report"
    )
    return evaluation.scorecard.select(
        *_MODEL_KEY, "n", *metrics.HEADLINE_METRICS, "is_best"
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and macro F1 per threshold, for tuning on imbalanced labels."""
    return metrics.threshold_sweep(
        read_table(spark, data_dir, "holdout_scores"), _MODEL_KEY
    )
