"""Backtests that later payments can't change, nested forests, exponential loss and tuned parameters."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from duesight.ml import estimators
from duesight.ml.forests import part_predictions
from duesight.operators import cleaning
from duesight.plans import training

INVOICES = "DocumentKey bigint, CustomerKey bigint, DocumentDate date, DueDate date, ClearingDate date, InvoicedAmount decimal(18,2)"


def made_up_invoices(spark, later):
    """Invoices of three customers; ``later`` gives the payment of those paid on or after 1 June 2020."""
    rows = []
    for k in range(120):
        issued = date(2020, 1, 1) + timedelta(days=2 * k)
        paid = issued + timedelta(days=15 + 7 * (k % 9))
        rows.append((k, k % 3, issued, issued + timedelta(days=30), paid if paid < date(2020, 6, 1) else later(paid), Decimal(1000 + k)))
    return spark.createDataFrame(rows, INVOICES)


@pytest.fixture(scope="module")
def learnable(spark):
    """Made-up rows whose label mostly follows the first of two features."""
    df = spark.range(500).select(*[(F.xxhash64("id", F.lit(k)) % 1000 / 1000).alias(f"x{k}") for k in (0, 1)])
    df = df.withColumn("Label", ((F.col("x0") + 0.3 * F.col("x1")) > 0.1).cast("double")).withColumn("weight", F.lit(1.0))
    return VectorAssembler(inputCols=["x0", "x1"], outputCol="features").transform(df).persist()


@pytest.mark.parametrize("name", ["random_forest_classifier", "random_forest_regressor"])
def test_first_trees_score_as_a_forest_of_their_own(spark, learnable, name):
    model = estimators.make(name, members=6, depth=3).fit(learnable)
    got = part_predictions(model, learnable, [1, 4, 6])
    whole = {tuple(r["features"]): r["prediction"] for r in model.transform(learnable).collect()}
    trees = [{tuple(r["features"]): (r["probability"][1] if "probability" in r else r["prediction"]) for r in t.transform(learnable).collect()}
             for t in model.trees]
    for r in got.collect():
        key = tuple(r["features"])
        assert r["predictions"][2] == pytest.approx(whole[key])
        for size, prediction in zip((1, 4), r["predictions"]):
            mean = sum(t[key] for t in trees[:size]) / size
            if "classifier" not in name:
                assert prediction == pytest.approx(mean)
            elif abs(mean - 0.5) > 1e-9:
                assert prediction == float(mean > 0.5)


def test_one_round_of_exponential_loss_matches_hand_calculation(spark):
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (1.0, 0.0), (1.0, 1.0)], "x double, Label double"))
    model = estimators.make("gradient_boosting_classifier", {"lossType": "exponential", "numMembers": "1", "maxDepth": "1"}, rate=0.5).fit(rows)
    start = 0.5 * math.log(0.4 / 0.6)
    up, down = math.exp(-start), math.exp(start)  # loss of a late and of a punctual row
    leaves = dict(enumerate(json.loads(model.getOrDefault(model.leafValues))[0]))
    assert model.getOrDefault(model.baseScore) == pytest.approx(start)
    assert leaves[0.0] == pytest.approx(-0.5)
    assert leaves[1.0] == pytest.approx(0.5 * (2 * up - down) / (2 * up + down))
    with pytest.raises(ValueError, match="lossType"):
        estimators.make("gradient_boosting_classifier", {"lossType": "squared"}).fit(rows)


def test_amounts_are_compared_before_rounding_and_empty_shards_counted(spark):
    line = ("a", "FI-InvoicedDocument", "C|2020|7", "1", "2020-01-01", "2020-02-01", "2020-02-03")
    raw = spark.createDataFrame([(*line, amount) for amount in ("999.995", "1000", "1000.004")], "Shard string, TransactionType string, "
                                "DocumentKey string, CustomerKey string, DocumentDate string, DueDate string, ClearingDate string, InvoicedAmount string")
    assert cleaning.clean_invoices(raw).count() == 2
    funnel = {r["Shard"]: tuple(r)[1:] for r in cleaning.cleaning_funnel(raw, shards=("a", "b")).collect()}
    assert funnel == {"a": (3, 3, 3, 3, 2), "b": (0,) * 5, "all": (3, 3, 3, 3, 2)}
    assert [tuple(r) for r in cleaning.cleaning_funnel(raw.limit(0)).collect()] == [("all", 0, 0, 0, 0, 0)]
