"""Stored feature lists that training uses, and samples that don't depend on partitions."""

import pytest
from pyspark.sql import functions as F

from duesight.ml import ensembles
from duesight.operators import datasets as ds
from duesight.operators import sampling
from duesight.plans import training


def selection_table(spark, task, kept):
    return spark.createDataFrame([(task, f, f in kept, 1) for f in ds.MODEL_FEATURES], "Task int, Feature string, Kept boolean, Rank int")


def test_a_selection_replaces_only_its_own_task(spark, tmp_path):
    folder, some = str(tmp_path / "selected"), sorted(ds.MODEL_FEATURES)
    assert training.selected_features(spark, folder, 1) is None
    for task, kept in ((1, some[:3]), (2, some[:5]), (1, some[4:6])):
        training.store_selected_features(selection_table(spark, task, kept), folder)
    assert training.selected_features(spark, folder, 1) == some[4:6]
    assert training.selected_features(spark, folder, 2) == some[:5]
    assert training.selected_features(spark, folder, 3) is None


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3000).select((F.col("id") % 10 == 0).cast("double").alias("label"), F.xxhash64("id").alias(ensembles.ROW))


def drawn(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()))


def test_samples_stay_the_same_after_repartitioning(rows):
    for draw in (lambda d: ensembles.bootstrap(d, 5), lambda d: ensembles.undersample(d, 0.75, 5),
                 lambda d: ensembles.undersample(ensembles.bootstrap(d, 5), 0.75, 6)):
        assert drawn(draw(rows)) == drawn(draw(rows.repartition(7)))
    assert drawn(ensembles.bootstrap(rows, 5)) != drawn(ensembles.bootstrap(rows, 6))


def test_sizes_of_samples(rows):
    boot = ensembles.bootstrap(rows, 5)
    assert abs(boot.count() - 3000) < 250  # over four standard deviations
    assert abs(boot.where("_copy = 1").count() - 3000 * (1 - 0.3679)) < 120
    for df in (rows, boot):
        before, after = ({r["label"]: r["count"] for r in d.groupBy("label").count().collect()} for d in (df, ensembles.undersample(df, 0.75, 5)))
        assert after == {1.0: before[1.0], 0.0: int(before[1.0] / 0.75)}


def test_samples_are_drawn_without_repeated_hashing_or_a_sort_of_the_table(spark):
    rows = spark.range(3000).selectExpr("id % 2500 as _row", "cast(id % 5 = 0 as double) as label")
    drawn = ensembles.bootstrap(rows, 1)
    assert drawn._jdf.queryExecution().optimizedPlan().toString().count("md5(") <= 2
    kept = sampling.random_undersample(rows, ["_row"], 0.75, "label")
    assert {r["label"]: r["count"] for r in kept.groupBy("label").count().collect()} == {1.0: 600, 0.0: 800}
    assert "Union" in kept._jdf.queryExecution().optimizedPlan().toString()  # whole buckets stay beside the ordered one
