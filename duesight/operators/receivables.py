"""Receivables: all invoices of one customer sharing a due date.

A single aggregate computes every column in one shuffle on
``(CustomerKey, DueDate)``; partial aggregation before the exchange keeps a
customer who holds a large share of the lines from landing in one task with
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.functions.calendar import (
    days_late, days_late_after_month_end, days_to_month_end, payment_category, week_monday,
)
from duesight.functions.stats import safe_ratio

RECEIVABLE_KEY = ("CustomerKey", "DueDate")

RECEIVABLE_COLUMNS = (
    "CustomerKey", "DocumentDate", "DueDate", "ClearingDate", "InvoiceCount",
    "OSInvoiceCount", "R_OSInvoiceCount", "InvoiceAmount", "OSInvoiceAmount",
    "R_OSInvoiceAmount",
)

LABEL_COLUMNS = (
    "DaysToDueDate", "DaysToEndMonth", "WeekdayEndMonth", "DaysLate", "DaysLateAM",
    "PaidLate", "PaidLateAM", "PaymentCategory",
)

# Money stays decimal inside plans (exact sums in any order) and is cast to
# double only in query output.
MONEY_SUM = "decimal(28,2)"


def consolidate(invoices: DataFrame) -> DataFrame:
    """One row per ``(CustomerKey, DueDate)``.

    ``DocumentDate`` is the earliest issue date and ``ClearingDate`` the latest
    clearing date, so one late invoice makes the receivable late. An invoice is
    open when it clears after the due week's Monday (clearing on that Monday is
    not open). Amounts are exact decimals.
    """
    monday = week_monday(F.col("DueDate"))
    is_open = F.col("ClearingDate") > monday
    amount = F.col("InvoicedAmount").cast(MONEY_SUM)
    agg = (invoices.groupBy(*RECEIVABLE_KEY)
           .agg(F.min("DocumentDate").alias("DocumentDate"),
                F.max("ClearingDate").alias("ClearingDate"),
                F.count(F.lit(1)).alias("InvoiceCount"),
                F.count_if(is_open).alias("OSInvoiceCount"),
                F.sum(amount).cast(MONEY_SUM).alias("InvoiceAmount"),
                F.coalesce(F.sum(F.when(is_open, amount)), F.lit(0).cast(MONEY_SUM))
                 .cast(MONEY_SUM).alias("OSInvoiceAmount")))
    return agg.select(
        "CustomerKey", "DocumentDate", "DueDate", "ClearingDate", "InvoiceCount",
        "OSInvoiceCount",
        safe_ratio(F.col("OSInvoiceCount"), F.col("InvoiceCount")).alias("R_OSInvoiceCount"),
        "InvoiceAmount", "OSInvoiceAmount",
        safe_ratio(F.col("OSInvoiceAmount"), F.col("InvoiceAmount")).alias("R_OSInvoiceAmount"),
    )


def add_labels(receivables: DataFrame) -> DataFrame:
    """Calendar features and lateness labels of each receivable."""
    to_end = days_to_month_end(F.col("DueDate"))
    late = days_late(F.col("ClearingDate"), F.col("DueDate"))
    return (receivables
            .withColumn("DaysToDueDate", F.datediff("DueDate", "DocumentDate"))
            .withColumn("DaysToEndMonth", to_end)
            .withColumn("WeekdayEndMonth", F.weekday(F.last_day("DueDate")))
            .withColumn("DaysLate", late)
            .withColumn("DaysLateAM", days_late_after_month_end(F.col("DaysLate"), F.col("DaysToEndMonth")))
            .withColumn("PaidLate", (F.col("DaysLate") > 0).cast("int"))
            .withColumn("PaidLateAM", (F.col("DaysLateAM") > 0).cast("int"))
            .withColumn("PaymentCategory", payment_category(F.col("DaysLate"), F.col("DaysLateAM"))))


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for output."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "decimal":
            cols.append(F.col(field.name).cast("double").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
