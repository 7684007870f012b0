"""Training jobs on the smallest ledger: keys, stored parameters and folds."""

import math

import pytest
from pyspark.sql import functions as F

from duesight.ml import estimators
from duesight.operators import datasets as ds
from duesight.operators.sampling import holdout_sizes
from duesight.plans import training
from duesight.sources.sinks import write_partitioned_results


def test_holdout_sizes_meet_both_rules():
    for a in range(0, 1200, 7):
        for b in (0, 1, 9, 10, 104, 939):
            sizes = holdout_sizes({0.0: a, 1.0: b})
            assert sum(sizes.values()) == a + b - math.floor(round(0.9 * (a + b), 6))
            assert abs(sizes[0.0] - 0.1 * a) <= 1 and abs(sizes[1.0] - 0.1 * b) <= 1


def test_unknown_parameters_are_errors(spark):
    with pytest.raises(TypeError):
        estimators.make("random_forest_classifier", leaves=3)
    with pytest.raises(ValueError):
        estimators.make("random_forest_classifier", {"leaves": "3"})


def test_boosted_trees_have_depth_three(spark):
    for name in ("gradient_boosting_classifier", "gradient_boosting_regressor"):
        assert estimators.make(name).getMaxDepth() == 3


def test_training_applies_stored_parameters(spark, tiny_dir, tmp_path):
    from pyspark.ml import PipelineModel
    tuned, model = str(tmp_path / "tuned"), str(tmp_path / "model")
    row = [(1, "random_forest_classifier", 0, [("maxDepth", "2"), ("numTrees", "3")], 0.5)]
    write_partitioned_results(spark.createDataFrame(
        row, "Task int, Estimator string, Candidate int, Params array<struct<name:string,value:string>>, Score double"), tuned, ("Task", "Estimator"))
    held = training.train_task(spark, tiny_dir, 1, "random_forest_classifier", model, tuned_dir=tuned)
    fitted = PipelineModel.load(model).stages[-1]
    assert fitted.getNumTrees == 3 and max(t.depth for t in fitted.trees) <= 2
    assert {r[0] for r in held.select("Prediction").distinct().collect()} <= {0.0, 1.0}


def test_every_row_is_predicted_once_per_repeat(spark, tiny_dir):
    got = training.cross_validate_task(spark, tiny_dir, 3, "random_forest_regressor", n_splits=3, n_repeats=2, members=2, depth=2)
    train = training.task_data(spark, tiny_dir, 3).where(F.col("Split") == "train").count()
    assert got.count() == 2 * train == got.select("Repeat", *training.KEY).distinct().count()


def test_estimator_job_predicts_the_test_month(spark, tiny_dir):
    got = training.gradient_boosting_regressor(spark, tiny_dir)
    test = ds.task_frame(training.model_table(spark, tiny_dir), 3, "test").select(*training.KEY)
    assert got.count() == test.count() and got.select(*training.KEY).exceptAll(test).isEmpty()


def test_search_stores_only_what_beats_the_defaults(spark, tmp_path, monkeypatch):
    features = ds.task_features(3)
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("CustomerKey"), F.lit("2020-01-06").cast("date").alias("DueDate"), F.lit("train").alias("Split"),
        (F.col("id") % 20).cast("double").alias("Label"), *[(F.col("id") % (20 + k)).cast("double").alias(f) for k, f in enumerate(features)])
    monkeypatch.setattr(training, "task_data", lambda *_: rows)
    tuned = str(tmp_path / "tuned")
    got = training.grid_search_task(spark, "", 3, "random_forest_regressor", {"numTrees": [1], "maxDepth": [1]}, tuned).collect()
    assert [len(r["Params"]) for r in got] == [0, 2] and got[0]["Score"] > got[1]["Score"]
    assert training.tuned_parameters(spark, tuned, 3, "random_forest_regressor") == {}


def test_search_covers_the_default_forest_and_larger_ones(spark):
    for name in set(training.DEFAULT_ESTIMATOR.values()):
        default = estimators.make(name)
        assert default.getNumTrees() in training.FOREST_GRID["numTrees"] and default.getMaxDepth() in training.FOREST_GRID["maxDepth"]
        assert max(training.FOREST_GRID["numTrees"]) > default.getNumTrees()


def test_training_leaves_no_table_cached(spark, tiny_dir):
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for name in ("random_forest_classifier", "newton_boost_classifier"):
        assert training.fit_and_predict_test(spark, tiny_dir, 1, name, members=2, depth=2).count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before
