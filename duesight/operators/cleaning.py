"""From raw ledger lines to typed, cleared invoices.

The rules, in order:

1. keep lines whose ``TransactionType`` is exactly the invoice type;
2. drop lines where any of the six invoice fields is null or empty;
3. parse the document number, account, three dates and the amount; a line
   that fails any parse is quarantined, not output;
4. keep ``DocumentDate < DueDate``, ``DocumentDate < ClearingDate`` and
   ``InvoicedAmount >= min_amount``.

Every surviving input line yields one output line: repeated lines and a
document present in several shards all stay. All steps are flags computed in
one projection, so the funnel, the quarantine and the clean table each come
from a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.functions.parsing import (
    account_number, blank, document_number, ledger_amount, ledger_day, reaches,
)

INVOICE_TYPE = "FI-InvoicedDocument"
MIN_AMOUNT = 1000

# The six invoice fields, in the order parse failures are reported.
INVOICE_FIELDS = ("DocumentKey", "CustomerKey", "DocumentDate", "DueDate",
                  "ClearingDate", "InvoicedAmount")

INVOICE_SCHEMA = ("DocumentKey bigint, CustomerKey bigint, DocumentDate date, DueDate date, "
                  "ClearingDate date, InvoicedAmount decimal(18,2)")


def tag_lines(raw: DataFrame, invoice_type: str = INVOICE_TYPE,
              min_amount: float = MIN_AMOUNT) -> DataFrame:
    """Add parsed values and one flag per cleaning step to raw ledger lines."""
    parsed = {
        "DocumentKey": document_number(F.col("DocumentKey")),
        "CustomerKey": account_number(F.col("CustomerKey")),
        "DocumentDate": ledger_day(F.col("DocumentDate")),
        "DueDate": ledger_day(F.col("DueDate")),
        "ClearingDate": ledger_day(F.col("ClearingDate")),
        "InvoicedAmount": ledger_amount(F.col("InvoicedAmount")),
    }
    complete = None
    for name in INVOICE_FIELDS:
        ok = ~blank(F.col(name))
        complete = ok if complete is None else complete & ok
    df = raw.select(
        "*",
        *[expr.alias(f"p_{name}") for name, expr in parsed.items()],
    )
    parsed_ok = None
    for name in INVOICE_FIELDS:
        ok = F.col(f"p_{name}").isNotNull()
        parsed_ok = ok if parsed_ok is None else parsed_ok & ok
    type_ok = F.coalesce(F.col("TransactionType") == F.lit(invoice_type), F.lit(False))
    final_ok = ((F.col("p_DocumentDate") < F.col("p_DueDate"))
                & (F.col("p_DocumentDate") < F.col("p_ClearingDate"))
                & reaches(F.col("InvoicedAmount"), min_amount))
    return (df.withColumn("is_type", type_ok)
              .withColumn("is_complete", F.col("is_type") & complete)
              .withColumn("is_parsed", F.col("is_complete") & parsed_ok)
              .withColumn("is_final", F.col("is_parsed") & F.coalesce(final_ok, F.lit(False))))


def clean_invoices(raw: DataFrame, invoice_type: str = INVOICE_TYPE,
                   min_amount: float = MIN_AMOUNT, keep_shard: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """The typed invoice table: one row per surviving ledger line.

    ``carry`` names further raw columns passed through unchanged.
    """
    tagged = tag_lines(raw, invoice_type, min_amount).where(F.col("is_final"))
    cols = [F.col(f"p_{name}").alias(name) for name in INVOICE_FIELDS]
    if keep_shard:
        cols = [F.col("Shard")] + cols
    return tagged.select(*cols, *carry)


def unpaid_invoices(raw: DataFrame, invoice_type: str = INVOICE_TYPE, min_amount: float = MIN_AMOUNT) -> DataFrame:
    """Invoice lines without a clearing date that pass all other rules.

    An empty clearing date is a defect of the export, not an unpaid invoice.
    """
    standing = raw.where(F.col("ClearingDate").isNull()).withColumn("ClearingDate", F.lit("9999-12-31"))
    return clean_invoices(standing, invoice_type, min_amount).drop("ClearingDate")


def cleaning_funnel(raw: DataFrame, invoice_type: str = INVOICE_TYPE,
                    min_amount: float = MIN_AMOUNT, total_label: str = "all", shards: Sequence[str] = ()) -> DataFrame:
    """Rows surviving each cleaning step per shard, plus a total row.

    One aggregation pass: ``rollup`` gives the per-shard rows and the grand
    total together, with partial aggregation before the shuffle. Each of ``shards``
    has a row even if it is empty, and so has the total.
    """
    tagged = tag_lines(raw, invoice_type, min_amount)
    out = (tagged.rollup("Shard")
           .agg(F.count(F.lit(1)).alias("RawRows"),
                F.count_if(F.col("is_type")).alias("TypeRows"),
                F.count_if(F.col("is_complete")).alias("CompleteRows"),
                F.count_if(F.col("is_parsed")).alias("ParsedRows"),
                F.count_if(F.col("is_final")).alias("FinalRows")))
    counts = ["RawRows", "TypeRows", "CompleteRows", "ParsedRows", "FinalRows"]
    out = out.select(F.coalesce(F.col("Shard"), F.lit(total_label)).alias("Shard"), *counts)
    none = raw.sparkSession.createDataFrame([(name,) for name in (*shards, total_label)], "Shard string")
    none = none.select("Shard", *[F.lit(0).cast("bigint").alias(c) for c in counts])
    return out.unionByName(none).groupBy("Shard").agg(*[F.max(c).alias(c) for c in counts])


def quarantined_lines(raw: DataFrame, invoice_type: str = INVOICE_TYPE) -> DataFrame:
    """Complete invoice lines that fail a parse, with the first failing field."""
    tagged = tag_lines(raw, invoice_type).where(F.col("is_complete") & ~F.col("is_parsed"))
    reason = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for name in reversed(INVOICE_FIELDS):
        failed = F.col(f"p_{name}").isNull()
        reason = F.when(failed, F.lit(name)).otherwise(reason)
        value = F.when(failed, F.col(name)).otherwise(value)
    return tagged.select("Shard", F.col("DocumentKey").alias("RawDocumentKey"),
                         reason.alias("Reason"), value.alias("RawValue"))


def repeated_documents(invoices_with_shard: DataFrame) -> DataFrame:
    """Document numbers on two or more cleaned lines, within or across shards.

    ``Variants`` counts distinct value combinations: 1 means exact repeats,
    more means re-postings with changed values.
    """
    variant = F.struct("CustomerKey", "DocumentDate", "DueDate", "ClearingDate", "InvoicedAmount")
    return (invoices_with_shard.groupBy("DocumentKey")
            .agg(F.count(F.lit(1)).alias("Lines"),
                 F.count_distinct("Shard").cast("int").alias("Shards"),
                 F.count_distinct(variant).cast("int").alias("Variants"),
                 F.sum("InvoicedAmount").cast("double").alias("TotalAmount"))
            .where(F.col("Lines") >= 2))
