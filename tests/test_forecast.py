"""The forecast of unpaid receivables: whose, when, and what it may know."""

from datetime import date

from pyspark.sql import functions as F

from duesight.functions.calendar import week_monday
from duesight.operators.history import add_history
from duesight.operators.receivables import add_labels, consolidate


def test_features_stop_at_the_latest_week(spark):
    rows = [(1, 7, date(2021, 5, 3), date(2021, 5, 20), date(2021, 5, 25), 2000),
            (2, 7, date(2021, 5, 3), date(2021, 7, 20), date(2021, 7, 21), 2000),
            (3, 7, date(2021, 6, 29), date(2021, 9, 14), date(2021, 9, 15), 2000)]
    lines = spark.createDataFrame(rows, "DocumentKey bigint, CustomerKey bigint, DocumentDate date, DueDate date, ClearingDate date, InvoicedAmount int")
    history = add_history(add_labels(consolidate(lines)), point_in_time=True, latest_week=week_monday(F.lit("2021-06-30").cast("date")))
    last = history.where("DueDate = '2021-09-14'").first()
    # On 28 June one receivable was paid, late; one was open and not yet due; the last wasn't issued.
    assert (last["PaidCount"], last["PaidLateCount"], last["OSCount"], last["OSLateCount"]) == (1, 1, 1, 0)
