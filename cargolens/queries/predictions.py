"""Queries that evaluate logged predictions by model version and recommend actions."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import advice, evaluation
from cargolens.sources.tables import read_table

_MODEL_VERSION_KEYS = ("model_version",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model version."""
    return evaluation.confusion_matrix(
        _read_outcomes(spark, data_dir), _MODEL_VERSION_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, probability RMSE, and precision, recall and F1 for the delayed class."""
    metrics_df = evaluation.classification_metrics(
        _read_outcomes(spark, data_dir), _MODEL_VERSION_KEYS
    )
    metric_columns = ("accuracy", "precision", "recall", "f1", "rmse")
    return metrics_df.select(*_MODEL_VERSION_KEYS, "row_count", *metric_columns)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version."""
    return evaluation.roc_auc(_read_outcomes(spark, data_dir), _MODEL_VERSION_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each model version to within 0.004."""
    return evaluation.estimated_roc_auc(
        _read_outcomes(spark, data_dir), _MODEL_VERSION_KEYS
    )


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered recommendations for each logged prediction."""
    return advice.recommend_actions(read_table(spark, data_dir, "prediction_log"))


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_valid_outcomes(read_table(spark, data_dir, "prediction_log"))
