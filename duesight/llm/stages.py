"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duesight.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The plan is computed a single time however often the result is used, and a
    lost executor costs only a re-read of the files.
    """
    path = work_path(df.sparkSession, "corpus", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
