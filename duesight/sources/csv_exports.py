"""Ledger exports delivered as CSV files, with their broken records set aside."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.operators import cleaning
from duesight.sources.ledger import select_raw, union_shards
from duesight.sources.sinks import write_stage_table

BROKEN = "_broken_record"


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """All records of a CSV file or folder as text columns named by the header line.

    Fields may be quoted and then hold commas, line breaks and doubled quotes; an
    unquoted empty field is null. Adds ``File`` and ``_broken_record``, the raw text
    of a record whose number of fields differs from the header's, else null. Files
    of a folder share one order of columns. As a line break may belong to a field,
    a file is read by one task: large exports should come in many files.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    columns = ", ".join(f"`{name}` string" for name in [*reader.csv(path).columns, BROKEN])
    return (reader.options(columnPruning=False, columnNameOfCorruptRecord=BROKEN, mode="PERMISSIVE")
            .schema(columns).csv(path).withColumn("File", F.col("_metadata.file_path")))


def load_csv_ledger(spark: SparkSession, exports: Mapping[str, str], out_dir: str) -> DataFrame:
    """The typed invoices of CSV exports, given by shard name, written below ``out_dir``.

    Writes ``invoices``, ``broken_records`` (``File`` and ``RawText``) and
    ``quarantine``, the complete invoice lines that can't be parsed, with their
    ``File`` and the reason. ``out_dir`` is a new folder.
    """
    read = union_shards([select_raw(read_csv_export(spark, path), name, extra=("File", BROKEN)) for name, path in exports.items()])
    write_stage_table(read, f"{out_dir}/records", None)  # parsed once
    records = spark.read.parquet(f"{out_dir}/records")
    broken = records.where(F.col(BROKEN).isNotNull()).select("File", F.col(BROKEN).alias("RawText"))
    write_stage_table(broken, f"{out_dir}/broken_records", None)
    whole = records.where(F.col(BROKEN).isNull())
    unparsed = cleaning.quarantined_lines(whole.withColumn("Shard", F.col("File")))
    write_stage_table(unparsed.withColumnRenamed("Shard", "File"), f"{out_dir}/quarantine", None)
    write_stage_table(cleaning.clean_invoices(whole), f"{out_dir}/invoices", ())
    return spark.read.parquet(f"{out_dir}/invoices")
