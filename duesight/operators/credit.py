"""Credit control over paid and unpaid invoice lines: limit overruns and time to payment.

Both take lines whose ``ClearingDate`` is null while they are unpaid. Lines are
first summed per customer and day, so what a window orders is bounded by the
calendar and not by a customer's number of invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXPOSURE = "decimal(28,2)"


def credit_limit_overruns(invoices: DataFrame, accounts: DataFrame, last_day: str) -> DataFrame:
    """Every unbroken run of days on which a customer owed more than its credit limit.

    A line is owed from the day after its document date to the day before its
    clearing date. Days after ``last_day`` don't count. Exposure only changes on those
    days, so it is followed from change to change and no line is spread over its days.
    Customers without a limit have no rows.
    """
    changes = F.array(
        F.struct(F.date_add("DocumentDate", 1).alias("FirstDay"), F.col("InvoicedAmount").alias("amount"), F.lit(1).alias("lines")),
        F.struct(F.col("ClearingDate").alias("FirstDay"), (-F.col("InvoicedAmount")).alias("amount"), F.lit(-1).alias("lines")))
    limits = accounts.where("CreditLimit is not null").select("CustomerKey", F.col("CreditLimit").cast("decimal(18,2)").alias("CreditLimit"))
    daily = (invoices.select("CustomerKey", F.inline(changes))
             .where(F.col("FirstDay") <= F.lit(last_day).cast("date"))
             .groupBy("CustomerKey", "FirstDay")
             .agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
             .join(limits, "CustomerKey"))
    in_order = Window.partitionBy("CustomerKey").orderBy("FirstDay")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.date_sub(F.lead("FirstDay").over(in_order), 1)
    levels = daily.select(
        "CustomerKey", "CreditLimit", "FirstDay",
        F.coalesce(following, F.lit(last_day).cast("date")).alias("LastDay"),
        F.sum("amount").over(so_far).cast(EXPOSURE).alias("exposure"),
        F.sum("lines").over(so_far).alias("open_lines"))
    over = (F.col("open_lines") > 0) & (F.col("exposure") > F.col("CreditLimit"))
    return (levels.withColumn("over", over)
            .withColumn("run", F.count_if(~F.col("over")).over(so_far))
            .where("over").groupBy("CustomerKey", "run")
            .agg(F.min("FirstDay").alias("FirstDay"), F.max("LastDay").alias("LastDay"),
                 F.max("exposure").alias("PeakExposure"), F.first("CreditLimit").alias("CreditLimit"))
            .drop("run"))


def time_to_payment_curve(invoices: DataFrame, accounts: DataFrame, last_day: str) -> DataFrame:
    """Per customer segment, the share of invoice lines still unpaid after each number of days.

    The Kaplan-Meier estimate: lines unpaid on ``last_day`` count as unpaid for as long
    as they were watched, instead of being left out. There is a row for each age at
    which a line was paid. Customers without an account form the null segment.
    """
    paid = F.col("ClearingDate").isNotNull()
    ended = F.coalesce("ClearingDate", F.lit(last_day).cast("date"))
    per_customer = (invoices.groupBy("CustomerKey", F.datediff(ended, "DocumentDate").alias("Days"))
                    .agg(F.count(F.lit(1)).alias("lines"), F.count_if(paid).alias("paid")))
    ages = (per_customer.join(accounts.select("CustomerKey", "Segment"), "CustomerKey", "left")
            .groupBy("Segment", "Days").agg(F.sum("lines").alias("lines"), F.sum("paid").alias("Paid")))
    by_age = Window.partitionBy("Segment").orderBy("Days")
    at_risk = F.sum("lines").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("Paid") / F.col("AtRisk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ages.withColumn("AtRisk", at_risk).withColumn("UnpaidShare", left)
            .where("Paid > 0").select("Segment", "Days", "AtRisk", "Paid", "UnpaidShare"))
