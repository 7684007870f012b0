"""Forests made of fitted trees, and scores of a forest's first trees."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def forest_of(trees: Sequence):
    """One forest of fitted decision trees of a kind, which evaluates all of them in one step."""
    context, first = SparkSession.active().sparkContext, trees[0]
    classify = isinstance(first, DecisionTreeClassificationModel)
    models = context._jvm.org.apache.spark.ml.classification if classify else context._jvm.org.apache.spark.ml.regression
    own = context._gateway.new_array(models.DecisionTreeClassificationModel if classify else models.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        own[i] = tree._java_obj
    if classify:
        forest = RandomForestClassificationModel(models.RandomForestClassificationModel(f"{first.uid}_all", own, first.numFeatures, first.numClasses))
    else:
        forest = RandomForestRegressionModel(models.RandomForestRegressionModel(f"{first.uid}_all", own, first.numFeatures))
    return forest._set(numTrees=len(trees))


def part_predictions(model, rows: DataFrame, sizes: Sequence[int], out: str = "predictions") -> DataFrame:
    """Add an array with the prediction of the forest's first ``n`` trees for each of ``sizes``.

    ``sizes`` ascend. Votes are summed tree by tree, so every tree is evaluated once.
    """
    session, java = rows.sparkSession, model._java_obj
    jvm, gateway = session.sparkContext._jvm, session.sparkContext._gateway
    trees, classify = java.trees(), isinstance(model, RandomForestClassificationModel)
    models = jvm.org.apache.spark.ml.classification if classify else jvm.org.apache.spark.ml.regression
    kind = models.DecisionTreeClassificationModel if classify else models.DecisionTreeRegressionModel
    df, total, predictions = rows, F.lit(0.0), []
    for k, (begin, end) in enumerate(pairwise([0, *sizes])):
        own = gateway.new_array(kind, end - begin)
        for i in range(begin, end):
            own[i - begin] = trees[i]
        if classify:
            part = models.RandomForestClassificationModel(f"{model.uid}_{k}", own, java.numFeatures(), java.numClasses())
            part.setRawPredictionCol(f"_votes{k}").setProbabilityCol("").setPredictionCol("")
            votes = vector_to_array(F.col(f"_votes{k}"))
            total = total + votes[1] - votes[0]
            predictions.append((total > 0).cast("double"))
        else:
            part = models.RandomForestRegressionModel(f"{model.uid}_{k}", own, java.numFeatures())
            part.setPredictionCol(f"_votes{k}")
            # The mean is taken over the size that the part reports, not over its trees.
            total = total + F.col(f"_votes{k}") * part.getNumTrees()
            predictions.append(total / end)
        part.setFeaturesCol(model.getFeaturesCol())
        df = DataFrame(part.transform(df._jdf), session)
    return df.select(*rows.columns, F.array(*predictions).alias(out))
