"""Streams over export folders: two arrivals and a restart give the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from duesight.operators import cleaning
from duesight.operators.receivables import RECEIVABLE_COLUMNS, consolidate, money_as_double
from duesight.sources.ledger import LEDGER_SHARDS, read_ledger_dir
from duesight.streaming import ingest


@pytest.fixture(scope="module")
def landing(spark, odd_dir, tmp_path_factory):
    """Each shard split in two files that land one after the other."""
    root = tmp_path_factory.mktemp("landing")
    parts = {}
    for name in LEDGER_SHARDS:
        df = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        first = df.where(F.abs(F.hash("DocumentKey", "PostingDate")) % 2 == 0)
        second = df.where(F.abs(F.hash("DocumentKey", "PostingDate")) % 2 == 1)
        parts[name] = (first, second)
    return str(root), parts


def _land(parts, root, index):
    for name, frames in parts.items():
        frames[index].coalesce(1).write.mode("append").parquet(os.path.join(root, name))


def test_ingest_and_consolidation_survive_restart(spark, odd_dir, landing, tmp_path):
    root, parts = landing
    _land(parts, root, 0)
    shards = {name: os.path.join(root, name) for name in LEDGER_SHARDS}
    out_i, out_c = str(tmp_path / "ingest"), str(tmp_path / "consolidate")
    ingest.run_invoice_ingest(spark, shards, out_i).awaitTermination()
    ingest.run_receivable_consolidation(spark, shards, out_c).awaitTermination()
    _land(parts, root, 1)
    # A second start with the same checkpoints resumes and reads only new files.
    ingest.run_invoice_ingest(spark, shards, out_i).awaitTermination()
    ingest.run_receivable_consolidation(spark, shards, out_c).awaitTermination()

    batch_raw = read_ledger_dir(spark, odd_dir)
    expected_inv = cleaning.clean_invoices(batch_raw)
    got_inv = ingest.read_ingested(spark, out_i)
    assert got_inv.count() == expected_inv.count()
    assert got_inv.exceptAll(expected_inv).count() == 0 and expected_inv.exceptAll(got_inv).count() == 0

    expected_rec = money_as_double(consolidate(expected_inv).select(*RECEIVABLE_COLUMNS))
    got_rec = ingest.read_current_receivables(spark, out_c)
    assert got_rec.count() == expected_rec.count()
    assert got_rec.exceptAll(expected_rec).count() == 0


@pytest.mark.parametrize("start,table", [(ingest.run_invoice_ingest, "invoices"), (ingest.run_receivable_consolidation, "receivables")])
def test_small_files_share_a_batch(spark, odd_dir, tmp_path, start, table):
    """A batch for every file would leave most of a cluster idle."""
    shards = {name: str(tmp_path / name) for name in LEDGER_SHARDS}
    for name, path in shards.items():
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).repartition(3).write.parquet(path)
    start(spark, shards, str(tmp_path / "out")).awaitTermination()
    assert [p.name for p in (tmp_path / "out" / table).iterdir()] == [f"{ingest.BATCH_COL}=0"]
