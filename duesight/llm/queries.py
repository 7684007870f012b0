"""Each corpus job over the tables of one folder, as reports of one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm import bpe, decontamination, fingerprints, language, secret_scan, sharding, shingle_join, simhash, substrings, token_files, toxicity, vector_clusters
from duesight.session import work_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary() -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    return bpe.encode_texts(_documents(spark, data_dir), vocabulary(), ids=False)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard out of 16 with near-equal bytes, and its place there."""
    placed = sharding.assign_shards(_documents(spark, data_dir), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document, counted by kind, with their positions."""
    ledger = work_path(spark, "corpus", "secret_ledger", fresh=True)
    secret_scan.open_ledger(spark, ledger)
    found = secret_scan.scan_delivery(_documents(spark, data_dir), ledger, "first")
    kinds = F.array(*map(F.lit, secret_scan.RULES))
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("bigint").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.RULES)]
    return (found.select(F.col("path").alias("doc_id"), *counts, spans.alias("spans"))
            .withColumn("base_sha256", F.sha2("spans", 256)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's category probabilities and whether it counts as toxic."""
    docs = _documents(spark, data_dir)
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir, docs))
    return scores.withColumn("toxic", F.col("toxic_probability") >= 0.5)


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityChain:
    """The chain that the folder's labels of ``docs`` train: first low quality, then toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit_toxicity_chain(docs, labels.withColumn("low_quality", 1 - F.col("quality")),
                                       ("low_quality", "toxic"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, and how many went as parts of repeated passages."""
    kept = substrings.remove_repeated_passages(_documents(spark, data_dir), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in the token files, as read back."""
    folder = work_path(spark, "corpus", "token_files", fresh=True)
    token_files.write_token_files(_documents(spark, data_dir), vocabulary(), folder, end_id=0)
    return token_files.read_token_files(spark, folder)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, with a fifth of the documents held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = _documents(spark, data_dir)
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or reworded."""
    return decontamination.contaminated_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness, and its group of near copies."""
    return fingerprints.compare_with_edits(_documents(spark, data_dir))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster, its distance to the centroid, and how tight the clusters are."""
    placed, centroids = vector_clusters.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return vector_clusters.with_inertia(placed, centroids)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of similar texts of each document."""
    return shingle_join.similar_text_groups(_documents(spark, data_dir))
