"""Raw ledger export shards.

Shards differ in column order and extra columns, so columns are matched by
name. Only the seven columns the cleaning rules need are read, which lets the
Parquet scan prune wide free-text columns. Every shard yields text columns so
that Parquet and CSV exports parse alike, plus a ``Shard`` tag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SHARDS = ("ledger_a", "ledger_b", "ledger_c")

RAW_COLUMNS = (
    "TransactionType", "DocumentKey", "CustomerKey", "DocumentDate",
    "DueDate", "ClearingDate", "InvoicedAmount",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def shard_paths(base_dir: str, names: Sequence[str] = LEDGER_SHARDS) -> dict[str, str]:
    """Map shard names to the Parquet files of a folder of exports."""
    return {name: table_path(base_dir, name) for name in names}


def select_raw(df: DataFrame, shard: str, extra: Sequence[str] = ()) -> DataFrame:
    """Pick the raw columns by name as text; a missing column becomes null.

    ``extra`` names shard-specific columns (such as ``DunningLevel``) that are
    carried with their own type; a shard without one yields null.
    """
    present = set(df.columns)
    cols = [F.lit(shard).alias("Shard")]
    for name in RAW_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    for name in extra:
        cols.append(F.col(name) if name in present else F.lit(None).alias(name))
    return df.select(*cols)


def read_shard(spark: SparkSession, path: str, shard: str, fmt: str = "parquet",
               extra: Sequence[str] = ()) -> DataFrame:
    """Read one export. CSV is read with its header and every field as text."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return select_raw(df, shard, extra)


def union_shards(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; repeated lines stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_ledger(spark: SparkSession, shards: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """All shards as one DataFrame of ``Shard`` plus the raw text columns."""
    return union_shards([read_shard(spark, path, name, fmt) for name, path in shards.items()])


def read_ledger_dir(spark: SparkSession, base_dir: str,
                    names: Sequence[str] = LEDGER_SHARDS) -> DataFrame:
    return read_ledger(spark, shard_paths(base_dir, names))
