"""Scores of predicted probabilities, and the choice of a decision threshold.

Every function takes ``Label`` and ``Probability`` with grouping columns, which
are never null. Rows with a label other than 0 or 1 or a probability outside 0
to 1 are left out. Rows are first counted per distinct probability, so ties
cost nothing, and a run's probabilities are ordered in ranges over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.operators.ordering import totals_below

#: Least probability that log loss counts, so a certain but wrong row stays finite.
LEAST_PROBABILITY = 1e-15
#: Thresholds whose scores are this close count as equally good.
SCORE_TIE = 1e-9


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("Label").isin(0.0, 1.0) & F.col("Probability").between(0.0, 1.0))


def probability_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and distinct probability: rows ``n``, those with label 1 ``ones``,
    and both counts over lower probabilities."""
    counts = (valid_rows(df).groupBy(*keys, "Probability")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Label") == 1).alias("ones")))
    return totals_below(counts, keys, "Probability", ["n", "ones"])


def probability_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Area under the ROC curve, log loss and Brier score per group.

    The area is null where a group has one label only.
    """
    n, ones, p = F.col("n"), F.col("ones"), F.col("Probability")
    zeros, zeros_below = n - ones, F.col("n_below") - F.col("ones_below")
    won = ones.cast("double") * (zeros_below + zeros / 2)
    loss = -(ones * F.log(F.greatest(p, F.lit(LEAST_PROBABILITY))) + zeros * F.log(F.greatest(1 - p, F.lit(LEAST_PROBABILITY))))
    sums = probability_counts(df, keys).groupBy(*keys).agg(
        F.sum(n).alias("Rows"), F.sum(ones).alias("Positives"), F.sum(won).alias("won"), F.sum(loss).alias("loss"),
        F.sum(ones * (1 - p) * (1 - p) + zeros * p * p).alias("squares"))
    pairs = F.col("Positives").cast("double") * (F.col("Rows") - F.col("Positives"))
    return sums.select(*keys, "Rows", "Positives", F.when(pairs > 0, F.col("won") / pairs).alias("AUC"),
                       (F.col("loss") / F.col("Rows")).alias("LogLoss"), (F.col("squares") / F.col("Rows")).alias("BrierScore"))


def calibration_by_decile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean probability and observed share of label 1 per tenth of a group's rows.

    Equal probabilities share a decile, so deciles differ in size and may be missing.
    """
    counts = probability_counts(df, keys)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    return (counts.join(totals, list(keys))
            .withColumn("Decile", F.expr("cast(1 + (10 * n_below) div total as int)"))
            .groupBy(*keys, "Decile")
            .agg(F.sum("n").alias("Rows"), F.min("Probability").alias("MinProbability"), F.max("Probability").alias("MaxProbability"),
                 (F.sum(F.col("Probability") * F.col("n")) / F.sum("n")).alias("MeanProbability"),
                 (F.sum("ones") / F.sum("n")).alias("ObservedShare")))


def macro_f1(hits: Column, predicted: Column, actual: Column, rows: Column) -> Column:
    """Mean F1 of both classes from the counts of class 1: rows predicted as it
    and ``hits`` among them, rows that are it, and all rows. A class that is
    neither a label nor a prediction doesn't count."""
    late, on_time = predicted + actual, 2 * rows - predicted - actual
    late_f1 = F.when(late > 0, 2 * hits / late)
    on_time_f1 = F.when(on_time > 0, 2 * (rows - predicted - actual + hits) / on_time)
    return F.when(late_f1.isNull(), on_time_f1).when(on_time_f1.isNull(), late_f1).otherwise((late_f1 + on_time_f1) / 2)


def _f1_at(threshold: Column) -> Column:
    """Macro F1 over a group's rows if those from ``threshold`` up are predicted late."""
    above, late = F.col("Probability") >= threshold, F.col("Label") == 1
    return macro_f1(F.count_if(above & late), F.count_if(above), F.count_if(late), F.count(F.lit(1)))


def decision_threshold(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The probability from which to predict label 1, chosen on ``validation`` rows.

    The lowest of the best-scoring thresholds wins. ``test`` rows then show its
    score beside that of one half; both are null for a group without them.
    """
    counts = probability_counts(df.where(F.col("Split") == "validation"), keys)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("rows"), F.sum("ones").alias("actual"))
    scored = counts.join(totals, list(keys)).select(*keys, "Probability", macro_f1(
        F.col("actual") - F.col("ones_below"), F.col("rows") - F.col("n_below"), F.col("actual"), F.col("rows")).alias("score"))
    best = scored.groupBy(*keys).agg(F.max("score").alias("best"))
    chosen = (scored.join(best, list(keys)).where(F.col("score") >= F.col("best") - SCORE_TIE)
              .groupBy(*keys).agg(F.min("Probability").alias("Threshold"), F.min_by("score", "Probability").alias("ValidationMacroF1")))
    tested = (valid_rows(df).where(F.col("Split") == "test").join(chosen, list(keys))
              .groupBy(*keys).agg(_f1_at(F.col("Threshold")).alias("TestMacroF1"), _f1_at(F.lit(0.5)).alias("DefaultTestMacroF1")))
    return chosen.join(tested, list(keys), "left").select(*keys, "Threshold", "ValidationMacroF1", "TestMacroF1", "DefaultTestMacroF1")
