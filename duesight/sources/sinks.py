"""Writers for stage tables and result tables, and the stage-resume helper."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def inputs_key(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short name for the present state of some inputs: their files' paths,
    sizes and modification times. The files' contents aren't read."""
    files = spark.read.format("binaryFile").load(list(paths))
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return f"{state & (1 << 64) - 1:016x}"


def write_stage_table(df: DataFrame, path: str, order_by: Sequence[str] | None = ("DueDate", "CustomerKey"),
                      fmt: str = "parquet") -> None:
    """Write a stage table to a new folder, globally ordered by ``order_by``.

    The sort is a range-partitioned exchange, so the output files are ordered
    one after another and the write stays parallel. With an empty ``order_by``
    the table is written as its partitions stand, each sorted by due date so
    Parquet row-group statistics still prune date filters; this is for stages
    the next step re-shuffles anyway. With None nothing is sorted.
    """
    if order_by:
        df = df.orderBy(*order_by)
    elif order_by is not None:
        df = df.sortWithinPartitions("DueDate")
    df.write.format(fmt).options(**({"header": "true"} if fmt == "csv" else {})).save(path)


def read_stage_table(spark: SparkSession, path: str, schema: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Reload a stage table; CSV needs the declared schema (it binds by position)."""
    if fmt == "csv":
        return spark.read.option("header", True).schema(schema).csv(path)
    return spark.read.format(fmt).load(path)


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """The first finished copy of a stage below ``path``, or None."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    copies = sorted(c.getPath().toString() for c in fs.listStatus(folder)) if fs.exists(folder) else []
    return next((c for c in copies if path_exists(spark, f"{c}/_SUCCESS")), None)


def resumable_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                    order_by: Sequence[str] | None = ("DueDate", "CustomerKey")) -> DataFrame:
    """Return the stage table below ``path``, computing and writing it only when a
    finished copy is absent.

    A rerun after a failure resumes from the last finished stage, and each later
    stage reads the written table instead of the whole lineage. Every attempt
    writes a folder of its own, so what a failed one left is never mixed in. The
    path must name all that the table depends on.
    """
    copy = finished_copy(spark, path)
    if copy is None:
        copy = f"{path}/{uuid.uuid4().hex}"
        write_stage_table(build(), copy, order_by)
    return spark.read.parquet(copy)


def write_partitioned_results(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append-or-replace by partition: only the partitions present in ``df``
    are overwritten (dynamic partition overwrite), others stay as stored."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
