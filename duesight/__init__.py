"""duesight: receivables analytics on Spark.

Cleans raw ledger exports, consolidates invoices into receivables per customer
and due date, derives each customer's payment history and open exposure, and
trains and evaluates tree ensembles that estimate whether a bill will be paid
late, whether it will slip past month end, and by how many days.

Every job is a ``DataFrame -> DataFrame`` function or a ``pyspark.ml`` stage;
paths and dates are arguments.
"""

__all__ = ["session"]
