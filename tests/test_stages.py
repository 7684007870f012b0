"""Written stages: reuse, rebuilds after a change, and updates by delivery."""

import os
import shutil
from duesight.sources import sinks


def test_a_failed_attempt_is_not_taken_for_a_stage(spark, tmp_path):
    left = tmp_path / "stage" / "attempt"
    left.mkdir(parents=True)
    (left / "part-0.parquet").write_text("cut off")
    table = sinks.resumable_stage(spark, str(tmp_path / "stage"), lambda: spark.range(3), order_by=None)
    assert table.count() == 3


def test_csv_stage_round_trip(spark, tmp_path):
    df = spark.sql("select date'2021-01-04' as DueDate, 5L as CustomerKey, 12.5D as Amount")
    sinks.write_stage_table(df, str(tmp_path / "t"), fmt="csv")
    back = sinks.read_stage_table(spark, str(tmp_path / "t"), "DueDate date, CustomerKey bigint, Amount double", fmt="csv")
    assert back.collect() == df.collect()
