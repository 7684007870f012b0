"""Evaluation aggregates over tables of labels and predictions.

Every function takes a DataFrame with ``Label`` and ``Prediction`` and a list of
grouping columns (for example task, estimator and split), so one pass scores
any number of model runs. Rows are first reduced to counts per group, label
and prediction with partial aggregation, so a run with billions of rows
shuffles a handful of rows per group; everything after that is tiny.

Conventions: a class is any value present among a group's labels or
predictions; precision, recall and F1 of 0/0 count as 1; macro averages are
unweighted over those classes and weighted averages use the class support.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOLERANCES = (0, 1, 2, 3)


def _one_if_empty(num: Column, den: Column) -> Column:
    """``num / den`` with 0/0 counted as 1."""
    return F.when(den == 0, F.lit(1.0)).otherwise(num.cast("double") / den.cast("double"))


def pair_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group, label and prediction."""
    return df.groupBy(*keys, "Label", "Prediction").agg(F.count(F.lit(1)).alias("n"))


def class_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and class: ``TP``, ``FP``, ``FN`` and ``Support``.

    Classes present only among predictions get support 0.
    """
    pairs = pair_counts(df, keys)
    actual = (pairs.groupBy(*keys, F.col("Label").alias("Class"))
              .agg(F.sum("n").alias("Support"),
                   F.sum(F.when(F.col("Label") == F.col("Prediction"), F.col("n")).otherwise(0))
                   .alias("TP")))
    predicted = (pairs.groupBy(*keys, F.col("Prediction").alias("Class"))
                 .agg(F.sum("n").alias("Predicted")))
    both = actual.join(predicted, [*keys, "Class"], "full_outer")
    support = F.coalesce(F.col("Support"), F.lit(0)).cast("bigint")
    tp = F.coalesce(F.col("TP"), F.lit(0)).cast("bigint")
    pred = F.coalesce(F.col("Predicted"), F.lit(0)).cast("bigint")
    return both.select(*keys, "Class", tp.alias("TP"), (pred - tp).alias("FP"),
                       (support - tp).alias("FN"), support.alias("Support"))


def class_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 per group and class."""
    c = class_counts(df, keys)
    tp, fp, fn = F.col("TP"), F.col("FP"), F.col("FN")
    return c.select(*keys, "Class", "Support", "TP",
                    _one_if_empty(tp, tp + fp).alias("Precision"),
                    _one_if_empty(tp, tp + fn).alias("Recall"),
                    _one_if_empty(2 * tp, 2 * tp + fp + fn).alias("F1"))


def classification_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: one row per class, plus accuracy, macro avg and weighted avg."""
    per_class = class_scores(df, keys)
    summary = (per_class.groupBy(*keys)
               .agg(F.sum("Support").alias("n"), F.sum("TP").alias("hits"),
                    F.avg("Precision").alias("mp"), F.avg("Recall").alias("mr"),
                    F.avg("F1").alias("mf"),
                    F.sum(F.col("Precision") * F.col("Support")).alias("wp"),
                    F.sum(F.col("Recall") * F.col("Support")).alias("wr"),
                    F.sum(F.col("F1") * F.col("Support")).alias("wf")))
    n = F.col("n").cast("double")
    acc = F.col("hits").cast("double") / n
    rows = F.array(
        F.struct(F.lit("accuracy").alias("Report"), acc.alias("Precision"), acc.alias("Recall"),
                 acc.alias("F1"), F.col("n").alias("Support")),
        F.struct(F.lit("macro avg").alias("Report"), F.col("mp").alias("Precision"),
                 F.col("mr").alias("Recall"), F.col("mf").alias("F1"), F.col("n").alias("Support")),
        F.struct(F.lit("weighted avg").alias("Report"), (F.col("wp") / n).alias("Precision"),
                 (F.col("wr") / n).alias("Recall"), (F.col("wf") / n).alias("F1"),
                 F.col("n").alias("Support")),
    )
    tail = summary.select(*keys, F.inline(rows))
    head = per_class.select(*keys, F.col("Class").cast("string").alias("Report"),
                            "Precision", "Recall", "F1", "Support")
    return head.unionByName(tail)


def headline_classification(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accuracy and macro F1 per group."""
    rep = classification_report(df, keys).where(F.col("Report").isin("accuracy", "macro avg"))
    return rep.groupBy(*keys).agg(
        F.max(F.when(F.col("Report") == "accuracy", F.col("F1"))).alias("accuracy"),
        F.max(F.when(F.col("Report") == "macro avg", F.col("F1"))).alias("macro_f1"))


def confusion_matrix(df: DataFrame, keys: Sequence[str], classes=(0.0, 1.0)) -> DataFrame:
    """Rows per group and (label, prediction) cell of ``classes``, zero cells included."""
    cells = []
    for actual in classes:
        for predicted in classes:
            hit = (F.col("Label") == F.lit(actual)) & (F.col("Prediction") == F.lit(predicted))
            cells.append(F.struct(F.lit(float(actual)).alias("Label"),
                                  F.lit(float(predicted)).alias("Prediction"),
                                  F.count_if(hit).alias("Rows")))
    return df.groupBy(*keys).agg(F.array(*cells).alias("_cells")).select(*keys, F.inline("_cells"))


def class_metrics_by_day(df: DataFrame, keys: Sequence[str], positive: float = 1.0) -> DataFrame:
    """Per group and day of month: macro F1 and the positive class's precision
    and recall, in percent; a positive class absent that day scores 100."""
    day_keys = [*keys, "Day"]
    scores = class_scores(df.withColumn("Day", F.dayofmonth("DueDate")), day_keys)
    is_pos = F.col("Class") == F.lit(positive)
    agg = scores.groupBy(*day_keys).agg(
        F.avg("F1").alias("macro"),
        F.max(F.when(is_pos, F.col("Precision"))).alias("p1"),
        F.max(F.when(is_pos, F.col("Recall"))).alias("r1"))
    return agg.select(*keys, F.col("Day").cast("int").alias("Day"),
                      (F.col("macro") * 100).alias("MacroF1"),
                      (F.coalesce(F.col("p1"), F.lit(1.0)) * 100).alias("Precision1"),
                      (F.coalesce(F.col("r1"), F.lit(1.0)) * 100).alias("Recall1"))


def regression_error(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, RMSE and negative MSE of raw predictions per group."""
    sq = F.pow(F.col("Prediction") - F.col("Label"), 2)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("Rows"), F.avg(sq).alias("_mse"))
            .select(*keys, "Rows", F.sqrt("_mse").alias("Rmse"), (-F.col("_mse")).alias("NegMse")))


def truncated(c: Column) -> Column:
    """Drop the fraction toward zero: -0.9 gives 0, 2.9 gives 2."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def tolerance_accuracy(df: DataFrame, keys: Sequence[str],
                       tolerances: Sequence[int] = TOLERANCES) -> DataFrame:
    """Percent of rows with ``|trunc(prediction) - label| <= t`` per group and t."""
    err = F.abs(truncated(F.col("Prediction")) - F.col("Label"))
    cells = [F.struct(F.lit(int(t)).alias("Tolerance"),
                      (F.avg((err <= F.lit(t)).cast("double")) * 100).alias("Accuracy"))
             for t in tolerances]
    return (df.groupBy(*keys).agg(F.array(*cells).alias("_t"))
            .select(*keys, F.inline("_t")))


def tolerance_accuracy_by_day(df: DataFrame, keys: Sequence[str],
                              tolerances: Sequence[int] = TOLERANCES) -> DataFrame:
    out = tolerance_accuracy(df.withColumn("Day", F.dayofmonth("DueDate")), [*keys, "Day"],
                             tolerances)
    return out.select(*keys, F.col("Day").cast("int").alias("Day"), "Tolerance", "Accuracy")


def best_candidate(scores: DataFrame, keys: Sequence[str] = ("Task", "Estimator")) -> DataFrame:
    """The highest-scoring candidate per group; ties go to the smallest index.

    ``max_by`` is a plain aggregate with partial aggregation, so a group with
    many candidates never needs a sort of all of them in one task.
    """
    pick = F.max_by(F.struct("Candidate", "Score", "Params"),
                    F.struct(F.col("Score"), -F.col("Candidate")))
    return (scores.where(F.col("Score").isNotNull())
            .groupBy(*keys).agg(pick.alias("_b"))
            .select(*keys, F.col("_b.Candidate").alias("Candidate"), F.col("_b.Score").alias("Score"),
                    F.col("_b.Params").alias("Params")))


def rank_by_score(df: DataFrame, keys: Sequence[str], higher_is_better: Column) -> DataFrame:
    """Rank = 1 + number of rows of the same group with a strictly better score.

    The ranked table holds one row per model run, so the window is small.
    """
    signed = F.when(higher_is_better, -F.col("Score")).otherwise(F.col("Score"))
    w = Window.partitionBy(*keys).orderBy(signed)
    return df.withColumn("Rank", F.rank().over(w).cast("int"))
