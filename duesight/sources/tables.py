"""Master data and recorded model output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.sources.ledger import table_path


def read_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "customer_accounts"))


def read_model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded scoring output: one row per task, estimator, split and receivable."""
    return (spark.read.parquet(table_path(base_dir, "model_predictions"))
            .select(F.col("Task").cast("int").alias("Task"), "Estimator", "Split",
                    "CustomerKey", F.col("DueDate").cast("date").alias("DueDate"),
                    F.col("Label").cast("double").alias("Label"),
                    F.col("Prediction").cast("double").alias("Prediction")))


def read_model_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded probabilities of label 1, one per row of a classifier run."""
    return (spark.read.parquet(table_path(base_dir, "model_probabilities"))
            .select(F.col("Task").cast("int").alias("Task"), "Estimator", "Split",
                    F.col("Label").cast("double").alias("Label"),
                    F.col("Probability").cast("double").alias("Probability")))


def read_candidate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hyper-parameter search candidates and their validation scores."""
    return spark.read.parquet(table_path(base_dir, "candidate_scores"))
