"""Incremental ledger ingestion and receivable maintenance with Structured Streaming.

Both jobs read the export shards as file streams, so new export files are
picked up as they land, and keep their progress in a checkpoint folder so a
stopped job resumes where it left off.

* ``run_invoice_ingest`` cleans each micro-batch with the same rules as the
  batch job and writes the clean lines and the quarantined ones under a
  folder named by the batch id, overwriting it. A batch re-run after a
  failure therefore replaces its own output: nothing is lost or doubled.
* ``run_receivable_consolidation`` keeps one state row per customer and due
  date (min issue date, max clearing date, counts and exact sums, all of
  which merge), so lines of one receivable may arrive in any batch. Each
  batch writes the updated receivables under its batch id; the current table
  is the newest version of every key (merge on read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duesight.functions.calendar import week_monday
from duesight.functions.stats import safe_ratio
from duesight.operators import cleaning
from duesight.operators.receivables import MONEY_SUM, RECEIVABLE_COLUMNS, money_as_double
from duesight.session import work_path
from duesight.sources.ledger import LEDGER_SHARDS, select_raw, shard_paths, union_shards

BATCH_COL = "batch_id"
#: Bytes of a shard's new files that one micro-batch reads. Batches run one after the other, so each must hold work for a whole cluster.
BATCH_BYTES = 1 << 30


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    A folder is watched as is: every export file landing in it is picked up.
    A single export file is watched through a glob that matches only it, since
    a file stream needs a folder or a pattern.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def ledger_stream(spark: SparkSession, shards: dict[str, str], batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The shards as one streaming DataFrame of ``Shard`` plus raw text columns.

    A micro-batch takes new files of each shard up to ``batch_bytes``, but one at least.

    Each shard's schema is taken from its current files; columns are then
    matched by name, as in the batch reader.
    """
    streams = []
    for name, path in shards.items():
        schema: StructType = spark.read.parquet(path).schema
        raw = (spark.readStream.schema(schema)
               .option("maxBytesPerTrigger", batch_bytes)
               .parquet(stream_path(spark, path)))
        streams.append(select_raw(raw, name))
    return union_shards(streams)


def _write_batch(invoices_dir: str, quarantine_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = cleaning.tag_lines(batch).persist()
        clean = tagged.where(F.col("is_final")).select(
            *[F.col(f"p_{c}").alias(c) for c in cleaning.INVOICE_FIELDS])
        clean.write.mode("overwrite").parquet(f"{invoices_dir}/{BATCH_COL}={batch_id}")
        bad = cleaning.quarantined_lines(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/{BATCH_COL}={batch_id}")
        tagged.unpersist()
    return process


def run_invoice_ingest(spark: SparkSession, shards: dict[str, str], out_dir: str,
                       available_now: bool = True):
    """Start (or resume) the ingest stream into ``out_dir``; returns the query."""
    stream = ledger_stream(spark, shards)
    writer = (stream.writeStream
              .option("checkpointLocation", f"{out_dir}/_checkpoint/ingest")
              .foreachBatch(_write_batch(f"{out_dir}/invoices", f"{out_dir}/quarantine")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(cleaning.INVOICE_SCHEMA + f", {BATCH_COL} bigint").parquet(
        f"{out_dir}/invoices").drop(BATCH_COL)


def receivable_state(invoice_lines: DataFrame) -> DataFrame:
    """Mergeable per-receivable aggregates of streaming invoice lines."""
    monday = week_monday(F.col("DueDate"))
    is_open = F.col("ClearingDate") > monday
    amount = F.col("InvoicedAmount").cast(MONEY_SUM)
    return (invoice_lines.groupBy("CustomerKey", "DueDate")
            .agg(F.min("DocumentDate").alias("DocumentDate"),
                 F.max("ClearingDate").alias("ClearingDate"),
                 F.count(F.lit(1)).alias("InvoiceCount"),
                 F.count_if(is_open).alias("OSInvoiceCount"),
                 F.sum(amount).alias("InvoiceAmount"),
                 F.sum(F.when(is_open, amount).otherwise(F.lit(0).cast(MONEY_SUM))).alias("OSInvoiceAmount")))


def _upsert_batch(receivables_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{receivables_dir}/{BATCH_COL}={batch_id}")
    return process


def run_receivable_consolidation(spark: SparkSession, shards: dict[str, str], out_dir: str,
                                 available_now: bool = True):
    """Start (or resume) the stateful consolidation stream; returns the query."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    lines = cleaning.clean_invoices(ledger_stream(spark, shards))
    state = receivable_state(lines)
    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir}/_checkpoint/consolidate")
              .foreachBatch(_upsert_batch(f"{out_dir}/receivables")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_receivables(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every receivable, with its ratios; money as double."""
    versions = spark.read.parquet(f"{out_dir}/receivables")
    value_cols = ["DocumentDate", "ClearingDate", "InvoiceCount", "OSInvoiceCount",
                  "InvoiceAmount", "OSInvoiceAmount"]
    latest = (versions.groupBy("CustomerKey", "DueDate")
              .agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("_v"))
              .select("CustomerKey", "DueDate", "_v.*"))
    out = latest.select(
        "CustomerKey", "DocumentDate", "DueDate", "ClearingDate", "InvoiceCount", "OSInvoiceCount",
        safe_ratio(F.col("OSInvoiceCount"), F.col("InvoiceCount")).alias("R_OSInvoiceCount"),
        "InvoiceAmount", "OSInvoiceAmount",
        safe_ratio(F.col("OSInvoiceAmount"), F.col("InvoiceAmount")).alias("R_OSInvoiceAmount"))
    return money_as_double(out.select(*RECEIVABLE_COLUMNS))


# Query functions of (spark, base_dir): run the stream over all available
# export files into a fresh folder, then read the result.

def stream_invoice_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_ingest", fresh=True)
    run_invoice_ingest(spark, shard_paths(base_dir, LEDGER_SHARDS), out).awaitTermination()
    return read_ingested(spark, out)


def stream_receivable_consolidation(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_consolidate", fresh=True)
    run_receivable_consolidation(spark, shard_paths(base_dir, LEDGER_SHARDS), out).awaitTermination()
    return read_current_receivables(spark, out)
