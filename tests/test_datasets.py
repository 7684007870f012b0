"""Task datasets, scaling and sampling: reference SQL and exact-size invariants."""

import os

import pytest
from pyspark.sql import functions as F

from duesight.operators import sampling
from duesight.plans import datasets_sql as sql


def test_scaler_small_cases(spark):
    from duesight.ml.scaling import RobustScaler
    df = spark.createDataFrame([(float(x), float(y)) for x, y in
                                zip([1, 2, 3, 4, 5, 20], [0, 0, 0, 0, 0, 7])], "a double, b double")
    model = RobustScaler(inputCols=["a", "b"]).fit(df)
    assert model.statistics()["a"] == (3.5, 2.5)
    assert model.statistics()["b"] == (0.0, 1.0)
    out = model.transform(df).collect()
    assert out[-1]["a"] == pytest.approx(6.6)
    assert out[-1]["b"] == 7.0


def _keyed(spark, n, positives):
    rows = [(i, f"2020-01-{1 + i % 28:02d}", 1.0 if i < positives else 0.0) for i in range(n)]
    return spark.createDataFrame(rows, "CustomerKey long, DueDate string, Label double")


def test_stratified_holdout_sizes_and_partition_independence(spark):
    df = _keyed(spark, 1003, 301)
    a = sampling.stratified_holdout(df, ["CustomerKey", "DueDate"])
    b = sampling.stratified_holdout(df.repartition(7), ["CustomerKey", "DueDate"])
    held = a.where("Holdout")
    assert held.count() == 1003 - int(0.9 * 1003)
    per = {r["Label"]: r["count"] for r in held.groupBy("Label").count().collect()}
    assert abs(per[1.0] - 30.1) <= 1 and abs(per[0.0] - 70.2) <= 1
    ka = {tuple(r) for r in a.where("Holdout").select("CustomerKey").collect()}
    kb = {tuple(r) for r in b.where("Holdout").select("CustomerKey").collect()}
    assert ka == kb


def test_kfold_balanced_and_complete(spark):
    df = _keyed(spark, 517, 123)
    folds = sampling.repeated_kfold(df, ["CustomerKey", "DueDate"], label_col="Label")
    assert folds.count() == 3 * 517
    assert folds.groupBy("Repeat", "CustomerKey").count().where("count > 1").count() == 0
    sizes = folds.groupBy("Repeat", "Label", "Fold").count().groupBy("Repeat", "Label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
    r0 = {r["CustomerKey"]: r["Fold"] for r in folds.where("Repeat = 0").collect()}
    r1 = {r["CustomerKey"]: r["Fold"] for r in folds.where("Repeat = 1").collect()}
    assert r0 != r1


def test_undersample_sizes(spark):
    df = _keyed(spark, 130, 30)
    kept = sampling.random_undersample(df, ["CustomerKey", "DueDate"], ratio=0.75)
    per = {r["Label"]: r["count"] for r in kept.groupBy("Label").count().collect()}
    assert per == {1.0: 30, 0.0: 40}


def test_class_weights_small_case(spark):
    df = _keyed(spark, 10, 2)
    w = {r["Label"]: r["Weight"] for r in sampling.balanced_class_weights(df).collect()}
    assert w == {0.0: 0.625, 1.0: 2.5}
