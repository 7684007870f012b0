"""Raw documents to token ids: filter, remove near copies and leaks, redact, encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
their columns; the last returns their token ids. Every stage's result is written
and read again, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm import bpe, decontamination, queries, secret_scan, simhash, toxicity
from duesight.llm.stages import written
from duesight.session import work_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the folder's labels, accepts."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, data_dir, docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` counted anew."""
    ledger = work_path(spark, "corpus", "secret_ledger", fresh=True)
    secret_scan.open_ledger(spark, ledger)
    clean = secret_scan.redacted(docs, secret_scan.scan_delivery(docs, ledger, "first"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the round trip."""
    return bpe.encode_texts(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_near_copy),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
