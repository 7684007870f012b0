"""Credit-control reports over all invoices of the exports, paid or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.operators import cleaning, credit
from duesight.plans.forecast import EXPORT_DATE
from duesight.plans.preprocessing import raw_ledger
from duesight.plans.preprocessing_sql import CLEANED_LINES_CTE
from duesight.sources.tables import read_customer_accounts


def paid_and_unpaid_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned invoice lines and those still unpaid, which have no ``ClearingDate``."""
    raw = raw_ledger(spark, base_dir)
    unpaid = cleaning.unpaid_invoices(raw).withColumn("ClearingDate", F.lit(None).cast("date"))
    return cleaning.clean_invoices(raw).unionByName(unpaid)


def credit_limit_overruns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which customers owed more than their credit limit, up to the export."""
    return credit.credit_limit_overruns(paid_and_unpaid_invoices(spark, base_dir), read_customer_accounts(spark, base_dir), EXPORT_DATE)


def time_to_payment_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of invoices still unpaid by age and customer segment, as of the export."""
    return credit.time_to_payment_curve(paid_and_unpaid_invoices(spark, base_dir), read_customer_accounts(spark, base_dir), EXPORT_DATE)


# Reference SQL (DuckDB dialect), which the tests compare the jobs with.

_ALL_INVOICES_CTE = CLEANED_LINES_CTE + """,
owed AS (
  SELECT CustomerKey, DocumentDate, ClearingDate, InvoicedAmount FROM invoices
  UNION ALL
  SELECT p_cust, p_doc, NULL, p_amt FROM parsed
  WHERE is_type AND ClearingDate IS NULL AND p_key IS NOT NULL AND p_cust IS NOT NULL
    AND p_doc < p_due AND p_amt >= 1000
)"""

CREDIT_LIMIT_OVERRUNS_SQL = "WITH " + _ALL_INVOICES_CTE + f""",
days AS (
  SELECT CustomerKey, InvoicedAmount, CAST(unnest(generate_series(
      CAST(DocumentDate + 1 AS TIMESTAMP),
      CAST(least(coalesce(ClearingDate - 1, DATE '{EXPORT_DATE}'), DATE '{EXPORT_DATE}') AS TIMESTAMP),
      INTERVAL 1 DAY)) AS DATE) AS D
  FROM owed
),
over AS (
  SELECT d.CustomerKey, D, sum(InvoicedAmount) AS exposure, any_value(a.CreditLimit) AS CreditLimit
  FROM days d JOIN customer_accounts a ON a.CustomerKey = d.CustomerKey
  GROUP BY d.CustomerKey, D HAVING sum(InvoicedAmount) > any_value(a.CreditLimit)
),
runs AS (
  SELECT *, D - CAST(row_number() OVER (PARTITION BY CustomerKey ORDER BY D) AS INTEGER) AS run FROM over
)
SELECT CustomerKey, min(D) AS FirstDay, max(D) AS LastDay, CAST(max(exposure) AS DECIMAL(28,2)) AS PeakExposure,
  CAST(any_value(CreditLimit) AS DECIMAL(18,2)) AS CreditLimit
FROM runs GROUP BY CustomerKey, run"""

TIME_TO_PAYMENT_CURVE_SQL = "WITH " + _ALL_INVOICES_CTE + f""",
ages AS (
  SELECT a.Segment, ClearingDate IS NOT NULL AS paid,
    date_diff('day', DocumentDate, coalesce(ClearingDate, DATE '{EXPORT_DATE}')) AS age
  FROM owed o LEFT JOIN customer_accounts a ON a.CustomerKey = o.CustomerKey
),
steps AS (SELECT Segment, age AS Days, count(*) AS Paid FROM ages WHERE paid GROUP BY Segment, age),
risk AS (
  SELECT s.Segment, s.Days, s.Paid, count(*) AS AtRisk
  FROM steps s JOIN ages a ON a.Segment IS NOT DISTINCT FROM s.Segment AND a.age >= s.Days
  GROUP BY s.Segment, s.Days, s.Paid
)
SELECT Segment, CAST(Days AS INT) AS Days, AtRisk, Paid,
  product(1 - CAST(Paid AS DOUBLE) / AtRisk) OVER (PARTITION BY Segment ORDER BY Days) AS UnpaidShare
FROM risk"""
