"""Prediction tasks on the model table and their features.

Task 1: will the receivable be paid late? All rows, label ``PaidLate``.
Task 2: if late, will it slip past the due month? Rows with ``PaidLate = 1``,
label ``PaidLateAM``.
Task 3: if late, by how many days past month end? Rows with ``PaidLate = 1``,
label ``DaysLateAM`` capped at 30.

Tasks 2 and 3 select on the true ``PaidLate``, never on a prediction. Training
rows are due before the split date; test rows in the month from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SPLIT_DATE = "2021-02-01"
TARGET_CAP = 30
TASKS = (1, 2, 3)

# The 37 model features: the model table minus keys, dates and targets.
MODEL_FEATURES = (
    "InvoiceCount", "OSInvoiceCount", "R_OSInvoiceCount", "InvoiceAmount", "OSInvoiceAmount",
    "R_OSInvoiceAmount", "MAD_DaysLate", "MED_DaysLate", "MAD_DaysLateAM", "MED_DaysLateAM",
    "MAD_OSDaysLate", "MED_OSDaysLate", "MAD_OSDaysLateAM", "MED_OSDaysLateAM", "PaidCount",
    "PaidLateCount", "PaidLateAMCount", "R_PaidLateCount", "R_PaidLateAMCount", "PaidAmount",
    "PaidLateAmount", "PaidLateAMAmount", "R_PaidLateAmount", "R_PaidLateAMAmount", "OSCount",
    "OSLateCount", "OSLateAMCount", "R_OSLateCount", "R_OSLateAMCount", "OSAmount", "OSLateAmount",
    "OSLateAMAmount", "R_OSLateAmount", "R_OSLateAMAmount", "DaysToDueDate", "DaysToEndMonth",
    "WeekdayEndMonth",
)

# Features each task leaves out of the 37, as chosen by feature selection.
TASK_DROPPED_FEATURES = {
    1: ("InvoiceCount", "MAD_OSDaysLateAM", "OSLateAMCount"),
    2: ("InvoiceCount", "OSInvoiceCount", "R_OSInvoiceCount", "R_OSInvoiceAmount"),
    3: ("OSInvoiceCount", "R_OSInvoiceCount", "R_OSInvoiceAmount", "WeekdayEndMonth", "PaidCount",
        "PaidLateAMCount", "PaidLateAMAmount", "OSLateCount", "OSLateAmount", "OSLateAMAmount"),
}


def task_features(task: int) -> list[str]:
    dropped = set(TASK_DROPPED_FEATURES.get(task, ()))
    return [c for c in MODEL_FEATURES if c not in dropped]


def is_classification(task: int) -> bool:
    return task in (1, 2)


def split_column(split_date: str = DEFAULT_SPLIT_DATE):
    """'train' before the split date, 'test' in the following month, else null."""
    start = F.lit(split_date).cast("date")
    end = F.add_months(start, 1)
    due = F.col("DueDate")
    return F.when(due < start, F.lit("train")).when((due >= start) & (due < end), F.lit("test"))


def task_rows(model_table: DataFrame, split_date: str = DEFAULT_SPLIT_DATE,
              tasks=TASKS, extra_cols=(), cap: int = TARGET_CAP) -> DataFrame:
    """One row per task and member receivable, with ``Split`` and a double ``Label``.

    All tasks come from one scan: each receivable is exploded into the tasks it
    belongs to.
    """
    late = F.col("PaidLate") == 1
    members = {
        1: F.struct(F.lit(1).alias("Task"), F.col("PaidLate").cast("double").alias("Label")),
        2: F.when(late, F.struct(F.lit(2).alias("Task"), F.col("PaidLateAM").cast("double").alias("Label"))),
        3: F.when(late, F.struct(F.lit(3).alias("Task"),
                                 F.least(F.col("DaysLateAM"), F.lit(cap)).cast("double").alias("Label"))),
    }
    df = (model_table.withColumn("Split", split_column(split_date))
          .where(F.col("Split").isNotNull())
          .withColumn("_t", F.explode(F.array(*[members[t] for t in tasks])))
          .where(F.col("_t").isNotNull()))
    return df.select(F.col("_t.Task").alias("Task"), "Split", "CustomerKey", "DueDate",
                     F.col("_t.Label").alias("Label"), *extra_cols)


def task_frame(model_table: DataFrame, task: int, split: str | None = None,
               split_date: str = DEFAULT_SPLIT_DATE, features=None) -> DataFrame:
    """Rows of one task (optionally one split) with its label and features."""
    feats = list(features) if features is not None else list(MODEL_FEATURES)
    df = task_rows(model_table, split_date, tasks=(task,),
                   extra_cols=[F.col(c).cast("double").alias(c) for c in feats])
    if split is not None:
        df = df.where(F.col("Split") == split)
    return df


def split_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Task", "Split", "Label").agg(F.count(F.lit(1)).alias("Rows"))
