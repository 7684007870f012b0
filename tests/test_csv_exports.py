"""CSV exports with quotes, line breaks and broken records."""

from duesight.sources.csv_exports import load_csv_ledger

# Made-up records: two good ones, one unparsable date, one field short, one too many, one of another type.
LINES = ['Note,DocumentKey,TransactionType,CustomerKey,DocumentDate,DueDate,ClearingDate,InvoicedAmount',
         '"a ""quoted"",\nnote",C1|2020|0007,FI-InvoicedDocument,5,2020-01-01,2020-02-01,2020-02-09,1500.5',
         ',C1|2020|8,FI-InvoicedDocument,5,2020-01-01,2020-02-01,2020-02-09,1000',
         ',C1|2020|9,FI-InvoicedDocument,5,0000-00-00,2020-02-01,2020-02-09,1000',
         ',C1|2020|10,FI-InvoicedDocument,5,2020-01-01,2020-02-01,2020-02-09',
         ',,C1|2020|11,FI-InvoicedDocument,5,2020-01-01,2020-02-01,2020-02-09,1000',
         ',C1|2020|12,"FI-InvoicedDocument ",5,2020-01-01,2020-02-01,2020-02-09,1000']


def test_broken_records_are_set_aside_whole(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("DueDate,ClearingDate,InvoicedAmount,TransactionType,DocumentKey,CustomerKey,DocumentDate\n"
                                    "2020-02-01,2020-03-01,2000,FI-InvoicedDocument,C1|2020|20,6,2020-01-02\n", encoding="utf-8")
    out = str(tmp_path / "out")
    got = load_csv_ledger(spark, {"a": str(tmp_path / "a.csv"), "b": str(tmp_path / "b.csv")}, out)
    assert sorted((r["DocumentKey"], str(r["InvoicedAmount"])) for r in got.collect()) == [(7, "1500.50"), (8, "1000.00"), (20, "2000.00")]
    broken = spark.read.parquet(f"{out}/broken_records").collect()
    assert sorted(r["RawText"] for r in broken) == sorted(LINES[4:6])
    assert all(r["File"].endswith("a.csv") for r in broken)
    (unparsed,) = spark.read.parquet(f"{out}/quarantine").collect()
    assert unparsed["File"].endswith("a.csv") and unparsed["Reason"] == "DocumentDate" and unparsed["RawValue"] == "0000-00-00"
