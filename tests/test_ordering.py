"""Running sums and exact quantiles spread over many tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duesight.operators import ordering, probabilities


def test_totals_below_match_a_plain_running_sum(spark):
    rows = [(g, x, (7 * x) % 5) for g in range(3) for x in range(0, 400 * (g + 1), 3)]
    got = ordering.totals_below(spark.createDataFrame(rows, "g int, x int, n int").repartition(5), ["g"], "x", ["n"])
    want, sums = {}, {}
    for g, x, n in rows:
        want[g, x] = sums.get(g, 0)
        sums[g] = want[g, x] + n
    assert {(r["g"], r["x"]): r["n_below"] for r in got.collect()} == want


@pytest.mark.parametrize("size", [1, 2, 3, 10, 997, 60_000])
def test_quantiles_equal_numpy(spark, size):
    random = np.random.default_rng(size)
    columns = {"even": random.random(size), "ties": np.floor(random.exponential(2, size)),
               "mostly_zero": np.where(random.random(size) < 0.9, 0.0, random.normal(0, 50, size)), "negative": -random.pareto(1, size)}
    df = spark.createDataFrame(pd.DataFrame(columns)).withColumn("empty", F.lit(None).cast("double"))
    got = ordering.exact_quantiles(df, [*columns, "empty"], (0.25, 0.5, 0.75))
    assert got.pop("empty") is None
    for name, values in columns.items():
        assert got[name] == pytest.approx(np.quantile(values, (0.25, 0.5, 0.75)), rel=1e-12, abs=1e-12), name


def test_few_rows_are_put_in_order(spark):
    """Tasks count values themselves: one row per gap and the few values near a quantile."""
    df = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("x"), F.when(F.col("id") % 3 > 0, 0.0).alias("y"),
                                     F.when(F.col("id") < 60_000, F.lit("NaN")).otherwise("1").cast("double").alias("nan"))
    counts = ordering._counted_values(df, {"x": [(10.0, 20.0), (500.0, 500.0)], "y": [(0.0, 0.0)], "nan": [(1.0, float("nan"))]})
    assert counts.count() < 20 * df.rdd.getNumPartitions()
    got = {}
    for r in counts.collect():
        got[r["name"], str(r["value"])] = got.get((r["name"], str(r["value"])), 0) + r["n"]
    values = [k * 7919 % 100_003 for k in range(100_000)]
    assert got["x", "500.0"] == sum(v >= 500 for v in values)
    assert got["x", "20.0"] == sum(20 <= v < 500 for v in values)
    assert got["x", "10.0"] == sum(v <= 10 for v in values)
    assert (got["y", "0.0"], got["nan", "1.0"], got["nan", "nan"]) == (66_666, 40_000, 60_000)


def _runs(spark, rows):
    return spark.createDataFrame(rows, "Task int, Split string, Label double, Probability double")


def test_probability_scores_by_hand(spark):
    df = _runs(spark, [(1, "test", 1.0, 0.9), (1, "test", 0.0, 0.9), (1, "test", 1.0, 0.4), (1, "test", 0.0, 0.1),
                       (1, "test", 0.0, float("nan")), (1, "test", 2.0, 0.5), (1, "test", None, 0.5),
                       (2, "test", 1.0, 0.0), (2, "test", 1.0, 1.0)])
    got = {r["Task"]: r for r in probabilities.probability_metrics(df, ["Task"]).collect()}
    # Of four pairs two are won and one is tied.
    assert (got[1]["Rows"], got[1]["Positives"], got[1]["AUC"]) == (4, 2, 0.625)
    assert got[2]["AUC"] is None
    assert got[2]["LogLoss"] == pytest.approx(-np.log(1e-15) / 2)
    assert got[2]["BrierScore"] == 0.5


def test_lowest_of_equal_thresholds_wins(spark):
    validation = [(1, "validation", 0.0, 0.2), (1, "validation", 1.0, 0.3), (1, "validation", 1.0, 0.8)]
    row, = probabilities.decision_threshold(_runs(spark, validation + [(1, "test", 1.0, 0.35), (1, "test", 0.0, 0.1)]), ["Task"]).collect()
    assert (row["Threshold"], row["ValidationMacroF1"], row["TestMacroF1"]) == (0.3, 1.0, 1.0)
    assert row["DefaultTestMacroF1"] == pytest.approx(1 / 3)
    row, = probabilities.decision_threshold(_runs(spark, validation), ["Task"]).collect()
    assert row["TestMacroF1"] is None and row["DefaultTestMacroF1"] is None
