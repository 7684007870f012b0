"""Model invariants: learnable fixtures, save and load, one hand-checked round."""

import json
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from duesight.ml import ensembles, estimators
from duesight.ml.forests import forest_of
from duesight.ml.scaling import RobustScaler


@pytest.fixture(scope="module")
def learnable(spark):
    # Made-up rows: the label depends on x1 only; x2 is noise.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        x1, x2 = rnd.random(), rnd.random()
        label = 1.0 if (x1 > 0.6) != (rnd.random() < 0.05) else 0.0
        rows.append((i, x1 * 100, x2, label, 3.0 * x1 + 0.1 * x2))
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, Label double, y double")
    return VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df).persist()


CLASSIFIERS = ["balanced_bagging_classifier", "balanced_random_forest_classifier", "adaboost_classifier",
               "rusboost_classifier", "newton_boost_classifier", "gradient_boosting_classifier",
               "bagging_classifier"]
REGRESSORS = ["adaboost_regressor", "newton_boost_regressor", "gradient_boosting_regressor",
              "random_forest_regressor"]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_beats_constant_and_is_deterministic(spark, learnable, name):
    est = estimators.make(name, members=4, depth=3)
    model = est.fit(learnable)
    out = model.transform(learnable)
    assert out.count() == learnable.count()
    acc = out.agg(F.avg((F.col("prediction") == F.col("Label")).cast("double"))).collect()[0][0]
    base = learnable.agg(F.avg("Label")).collect()[0][0]
    assert acc > max(base, 1 - base) + 0.1
    again = estimators.make(name, members=4, depth=3).fit(learnable).transform(learnable)
    a = {r["id"]: r["prediction"] for r in out.select("id", "prediction").collect()}
    b = {r["id"]: r["prediction"] for r in again.select("id", "prediction").collect()}
    assert a == b


@pytest.mark.parametrize("name", REGRESSORS)
def test_regressor_beats_mean(spark, learnable, name):
    df = learnable.withColumn("Label", F.col("y"))
    out = estimators.make(name, members=4, depth=3).fit(df).transform(df)
    mse = out.agg(F.avg(F.pow(F.col("prediction") - F.col("Label"), 2))).collect()[0][0]
    var = df.agg(F.var_pop("Label")).collect()[0][0]
    assert mse < 0.5 * var


@pytest.mark.parametrize("cls", [ensembles.AdaBoostClassifier, ensembles.NewtonBoostClassifier,
                                 ensembles.BalancedBaggingClassifier])
def test_ensemble_save_and_load_in_pipeline(spark, learnable, cls, tmp_path):
    scaler = RobustScaler(inputCols=["x1", "x2"]).fit(learnable)
    assembler = VectorAssembler(inputCols=["x1", "x2"], outputCol="features")
    raw = learnable.drop("features")
    prepared = assembler.transform(scaler.transform(raw))
    est = cls(featuresCol="features", labelCol="Label", numMembers=3, maxDepth=3)
    model = PipelineModel(stages=[scaler, assembler, est.fit(prepared)])
    first = {r["id"]: r["prediction"] for r in model.transform(raw).collect()}
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    second = {r["id"]: r["prediction"] for r in loaded.transform(raw).collect()}
    assert first == second


def test_newton_regressor_one_leaf_round_matches_hand_calculation(spark):
    df = spark.createDataFrame([(float(i), float(v)) for i, v in enumerate([1, 2, 3, 10])],
                               "x double, Label double")
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = ensembles.NewtonBoostRegressor(featuresCol="features", labelCol="Label", numMembers=1,
                                           maxDepth=0, learningRate=0.5, regLambda=1.0).fit(df)
    pred = model.transform(df).select("prediction").first()[0]
    # base 0.5, g = 0.5 - y, h = 1: leaf = 0.5 * sum(y - 0.5) / (4 + 1) = 0.5 * 14 / 5
    assert pred == pytest.approx(0.5 + 0.5 * 14 / 5)


def test_adaboost_regressor_weighted_median(spark):
    # Sorted by value the cumulative weights are 0.2, 0.5, 1.0: half is reached at 3.
    # With weights 0.2, 0.2, 0.6 on 1, 3, 5 it is reached only at 5.
    pairs = spark.createDataFrame([([1.0, 5.0, 3.0], [0.2, 0.5, 0.3]), ([1.0, 5.0, 3.0], [0.2, 0.6, 0.2])],
                                  "v array<double>, w array<double>")
    arr = F.arrays_zip(F.col("v").alias("v"), F.col("w").alias("w"))
    got = [r["m"] for r in pairs.select(ensembles._weighted_median(arr, 1.0).alias("m")).collect()]
    assert got == [3.0, 5.0]


@pytest.mark.parametrize("name, combine", [
    ("balanced_bagging_classifier", "vote"), ("adaboost_classifier", "sign"), ("newton_boost_regressor", "sum")])
def test_large_ensembles_score_as_their_trees_do_alone(learnable, name, combine):
    small = estimators.make(name, members=4, depth=3).fit(learnable)
    tables = json.loads(small.getOrDefault(small.leafValues))
    large = small.copy()
    large._forest = forest_of(small.members * 128)
    large._set(leafValues=json.dumps(tables * 128), memberWeights=[1.0] * 512)
    expected = {r["id"]: 0.0 for r in learnable.select("id").collect()}
    for k, tree in enumerate(small.members):
        for r in ensembles._placed(tree, learnable).select("id", "_leaf", "_p").collect():
            expected[r["id"]] += (r["_p"] - 0.5 if combine == "vote" else tables[k][int(r["_leaf"])]) * 128
    scored = large.transform(learnable)
    got = {r["id"]: r["prediction"] for r in scored.select("id", "prediction").collect()}
    base = small.getOrDefault(small.baseScore)
    for row, total in expected.items():
        assert got[row] == pytest.approx(total + base if combine == "sum" else float(total > 0))

    def steps(df):
        return df._jdf.queryExecution().optimizedPlan().treeString().count("UDF(")

    assert len(large.members) == 512 and steps(scored) == steps(small.transform(learnable))
