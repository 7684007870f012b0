"""Exposure and payment-behaviour summaries over invoices and receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesight.functions.stats import safe_ratio
from duesight.operators.receivables import MONEY_SUM


def weekly_open_items(invoices: DataFrame) -> DataFrame:
    """Per customer and Monday, the invoice lines open that day and the overdue ones.

    A line is open on Monday ``M`` when ``DocumentDate < M < ClearingDate``.
    Each line is exploded to the Mondays it is open, then aggregated on
    ``(CustomerKey, WeekStart)``: the key spreads a large customer over its
    weeks, and partial aggregation runs before the shuffle.
    """
    first = F.next_day(F.col("DocumentDate"), "Mon")
    last = F.date_sub(F.col("ClearingDate"), 1)
    spans = (invoices.where(first <= last)
             .select("CustomerKey", "DueDate",
                     F.col("InvoicedAmount").cast(MONEY_SUM).alias("amt"),
                     F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("WeekStart")))
    overdue = F.col("DueDate") < F.col("WeekStart")
    return (spans.groupBy("CustomerKey", "WeekStart")
            .agg(F.count(F.lit(1)).alias("OpenInvoiceCount"),
                 F.sum("amt").cast("double").alias("OpenAmount"),
                 F.count_if(overdue).alias("OverdueInvoiceCount"),
                 F.coalesce(F.sum(F.when(overdue, F.col("amt"))), F.lit(0).cast(MONEY_SUM))
                  .cast("double").alias("OverdueAmount")))


def monthly_category_summary(labelled: DataFrame) -> DataFrame:
    """Per due month and payment category: counts, amounts and share of the month."""
    month = F.trunc(F.col("DueDate"), "month")
    agg = (labelled.groupBy(month.alias("DueMonth"), "PaymentCategory")
           .agg(F.count(F.lit(1)).alias("Receivables"),
                F.sum("InvoiceCount").alias("Invoices"),
                F.sum("InvoiceAmount").cast("double").alias("Amount")))
    # The aggregate has at most three rows per month, so this window is small.
    per_month = Window.partitionBy("DueMonth")
    return agg.select(
        "DueMonth", "PaymentCategory", "Receivables", "Invoices", "Amount",
        (F.col("Receivables").cast("double") / F.sum("Receivables").over(per_month)).alias("Share"))


def _per_customer(labelled: DataFrame) -> DataFrame:
    """Pre-aggregate receivables to one row per customer before any join."""
    return (labelled.groupBy("CustomerKey")
            .agg(F.count(F.lit(1)).alias("Receivables"),
                 F.sum("InvoiceCount").alias("Invoices"),
                 F.sum(F.col("InvoiceAmount").cast(MONEY_SUM)).alias("Amount"),
                 F.count_if(F.col("PaymentCategory") == 0).alias("OnTime"),
                 F.count_if(F.col("PaymentCategory") == 1).alias("Late"),
                 F.count_if(F.col("PaymentCategory") == 2).alias("LateAM"),
                 F.percentile(F.when(F.col("DaysLate") > 0, F.col("DaysLate")), F.lit(0.5))
                  .alias("MedianDaysLate"),
                 F.min("DueDate").alias("FirstDue"),
                 F.max("DueDate").alias("LastDue")))


def customer_payment_profile(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer: receivables by payment category, amounts and median delay.

    The median is exact over the customer's late receivables, which number at
    most one per due day.
    """
    prof = _per_customer(labelled)
    acc = accounts.select("CustomerKey", "Segment", "PartnerCustomer")
    return (prof.join(acc, "CustomerKey", "left")
            .select("CustomerKey", "Receivables", "Invoices",
                    F.col("Amount").cast("double").alias("Amount"), "OnTime", "Late", "LateAM",
                    ((F.col("Late") + F.col("LateAM")).cast("double") / F.col("Receivables"))
                    .alias("LateShare"),
                    F.col("MedianDaysLate").cast("double").alias("MedianDaysLate"),
                    "FirstDue", "LastDue", "Segment", "PartnerCustomer"))


def segment_payment_summary(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Late shares and amounts per segment, country and partner flag.

    Receivables are first reduced to one row per customer, so the join with
    the customer master moves one row per customer rather than per receivable.
    Customers without an account fall into the group with null attributes.
    """
    prof = _per_customer(labelled).select("CustomerKey", "Receivables", "Amount", "Late", "LateAM")
    acc = accounts.select("CustomerKey", "Segment", "Country", "PartnerCustomer")
    joined = prof.join(acc, "CustomerKey", "left")
    agg = (joined.groupBy("Segment", "Country", "PartnerCustomer")
           .agg(F.sum("Receivables").alias("Receivables"),
                F.sum("Amount").cast("double").alias("Amount"),
                F.sum("Late").alias("late"), F.sum("LateAM").alias("late_am")))
    return agg.select("Segment", "Country", "PartnerCustomer", "Receivables", "Amount",
                      (F.col("late").cast("double") / F.col("Receivables")).alias("LateShare"),
                      (F.col("late_am").cast("double") / F.col("Receivables")).alias("LateAMShare"))


# Aging buckets of open invoices by days overdue on the Monday: (label, low, high).
AGING_BUCKETS = (("current", None, 0), ("1-30", 1, 30), ("31-60", 31, 60),
                 ("61-90", 61, 90), ("90+", 91, None))


def exposure_aging(invoices: DataFrame) -> DataFrame:
    """Per customer and Monday, open amounts by days overdue.

    Uses the same weekly explode as ``weekly_open_items``; days overdue are
    ``Monday - DueDate`` (not yet due counts as current).
    """
    first = F.next_day(F.col("DocumentDate"), "Mon")
    last = F.date_sub(F.col("ClearingDate"), 1)
    spans = (invoices.where(first <= last)
             .select("CustomerKey", "DueDate",
                     F.col("InvoicedAmount").cast(MONEY_SUM).alias("amt"),
                     F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("WeekStart")))
    overdue = F.datediff(F.col("WeekStart"), F.col("DueDate"))
    aggs = []
    for label, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (overdue >= lo)
        if hi is not None:
            cond = cond & (overdue <= hi)
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("amt"))), F.lit(0).cast(MONEY_SUM))
                    .cast("double").alias(f"Amount_{label.replace('-', '_').replace('+', 'plus')}"))
    return (spans.groupBy("CustomerKey", "WeekStart")
            .agg(F.count(F.lit(1)).alias("OpenInvoiceCount"),
                 F.sum("amt").cast("double").alias("OpenAmount"), *aggs))


def dunning_effect(lines: DataFrame) -> DataFrame:
    """Lateness of cleaned invoice lines per dunning level (null: no level recorded).

    Shows whether lines that reached a higher reminder level were paid later.
    ``DaysLate`` is ``ClearingDate - DueDate`` floored at 0; the median is exact
    over the late lines of the level. The grouping key has a handful of values,
    so partial aggregation does nearly all the work before the shuffle; the
    exact median keeps one count per distinct ``DaysLate`` value, which the
    ledger's date span bounds.
    """
    days = F.greatest(F.datediff(F.col("ClearingDate"), F.col("DueDate")), F.lit(0))
    late = days > 0
    amt = F.col("InvoicedAmount").cast(MONEY_SUM)
    agg = (lines.groupBy("DunningLevel")
           .agg(F.count(F.lit(1)).alias("Lines"),
                F.count_if(late).alias("LateLines"),
                F.avg(days).alias("MeanDaysLate"),
                F.percentile(F.when(late, days), F.lit(0.5)).alias("MedianDaysLateOfLate"),
                F.sum(amt).alias("amt"),
                F.coalesce(F.sum(F.when(late, amt)), F.lit(0).cast(MONEY_SUM)).alias("late_amt")))
    return agg.select(
        F.col("DunningLevel").cast("int").alias("DunningLevel"), "Lines", "LateLines",
        (F.col("LateLines").cast("double") / F.col("Lines")).alias("LateShare"),
        F.col("MeanDaysLate").cast("double").alias("MeanDaysLate"),
        F.col("MedianDaysLateOfLate").cast("double").alias("MedianDaysLateOfLate"),
        F.col("amt").cast("double").alias("Amount"),
        F.col("late_amt").cast("double").alias("LateAmount"),
        safe_ratio(F.col("late_amt"), F.col("amt")).alias("LateAmountShare"))
