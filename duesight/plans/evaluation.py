"""Scoring jobs over recorded model output.

Inputs are ``model_predictions`` (one row per task, estimator, split and
receivable), ``model_probabilities`` (the same for classifiers' probabilities)
and ``candidate_scores`` (one row per search candidate). Each
``(Task, Estimator, Split)`` is one model run and is scored separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.operators import metrics, probabilities
from duesight.session import work_path
from duesight.sources.sinks import write_partitioned_results
from duesight.sources.tables import read_candidate_scores, read_model_predictions, read_model_probabilities

RUN_KEYS = ("Task", "Estimator", "Split")
REGRESSION_KEYS = ("Estimator", "Split")
CLASSIFICATION_TASKS = (1, 2)
REGRESSION_TASK = 3


def _classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_model_predictions(spark, base_dir).where(F.col("Task").isin(*CLASSIFICATION_TASKS))


def _regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_model_predictions(spark, base_dir).where(F.col("Task") == REGRESSION_TASK)


def evaluation_metrics(predictions: DataFrame, keys=RUN_KEYS) -> DataFrame:
    """Headline metrics in long form: accuracy and macro F1 for the
    classification tasks, RMSE and tolerance accuracy for the regression task."""
    cls = predictions.where(F.col("Task").isin(*CLASSIFICATION_TASKS))
    reg = predictions.where(F.col("Task") == REGRESSION_TASK)
    head = metrics.headline_classification(cls, keys)
    cls_long = head.select(*keys, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("Metric"), F.col("accuracy").alias("Value")),
        F.struct(F.lit("macro_f1").alias("Metric"), F.col("macro_f1").alias("Value")))))
    rmse = metrics.regression_error(reg, keys).select(
        *keys, F.lit("rmse").alias("Metric"), F.col("Rmse").alias("Value"))
    within = metrics.tolerance_accuracy(reg, keys).select(
        *keys, F.concat(F.lit("within_"), F.col("Tolerance").cast("string")).alias("Metric"),
        F.col("Accuracy").alias("Value"))
    return cls_long.unionByName(rmse).unionByName(within)


# Query functions of (spark, base_dir).

def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(_classification(spark, base_dir), RUN_KEYS)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_classification(spark, base_dir), RUN_KEYS)


def class_metrics_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.class_metrics_by_day(_classification(spark, base_dir), RUN_KEYS)


def regression_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.regression_error(_regression(spark, base_dir), REGRESSION_KEYS)


def tolerance_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.tolerance_accuracy(_regression(spark, base_dir), REGRESSION_KEYS)


def tolerance_accuracy_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.tolerance_accuracy_by_day(_regression(spark, base_dir), REGRESSION_KEYS)


def best_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.best_candidate(read_candidate_scores(spark, base_dir))


def estimator_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimators ranked per task and split: macro F1 (higher better) for the
    classification tasks, RMSE (lower better) for the regression task."""
    preds = read_model_predictions(spark, base_dir)
    cls = metrics.headline_classification(
        preds.where(F.col("Task").isin(*CLASSIFICATION_TASKS)), RUN_KEYS
    ).select(*RUN_KEYS, F.col("macro_f1").alias("Score"))
    reg = metrics.regression_error(preds.where(F.col("Task") == REGRESSION_TASK), RUN_KEYS
                                   ).select(*RUN_KEYS, F.col("Rmse").alias("Score"))
    scores = cls.unionByName(reg)
    ranked = metrics.rank_by_score(scores, ("Task", "Split"),
                                   F.col("Task").isin(*CLASSIFICATION_TASKS))
    return ranked.select("Task", "Split", "Estimator", "Score", "Rank")


def publish_results(predictions: DataFrame, results_dir: str) -> None:
    """Store headline metrics partitioned by task, estimator and split; only
    the runs present in ``predictions`` are replaced."""
    write_partitioned_results(evaluation_metrics(predictions), results_dir, RUN_KEYS)


def read_results(spark: SparkSession, results_dir: str) -> DataFrame:
    df = spark.read.parquet(results_dir)
    return df.select(F.col("Task").cast("int").alias("Task"), F.col("Estimator").cast("string"),
                     F.col("Split").cast("string"), "Metric", "Value")


def publish_evaluation_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every run's metrics to a fresh results table and read it back."""
    out = work_path(spark, "evaluation_results", fresh=True)
    publish_results(read_model_predictions(spark, base_dir), out)
    return read_results(spark, out)


def probability_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each classifier run's probabilities rank and fit the labels."""
    return probabilities.probability_metrics(read_model_probabilities(spark, base_dir), RUN_KEYS)


def calibration_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted probability beside the observed late share, per decile of each run."""
    return probabilities.calibration_by_decile(read_model_probabilities(spark, base_dir), RUN_KEYS)


def decision_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each classifier's best threshold on validation rows, and its gain on the test month."""
    return probabilities.decision_threshold(read_model_probabilities(spark, base_dir), ("Task", "Estimator"))
