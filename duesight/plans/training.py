"""Train, score, cross-validate, search and select features for the three tasks.

A task model is a ``PipelineModel`` of three stages: the robust scaler fitted
on the task's training rows, a ``VectorAssembler`` of the task's features, and
the fitted estimator. It saves and loads as one unit, so a later scoring job
applies exactly the scaling the model was trained with.

Rows never leave the executors: folds and holdouts are columns computed by
seeded hashing, each fit is a distributed MLlib job, and only trees and a
few summary numbers reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.ml import estimators
from duesight.ml.forests import part_predictions
from duesight.ml.scaling import RobustScaler
from duesight.operators import datasets as ds
from duesight.operators import metrics, sampling
from duesight.plans.evaluation import evaluation_metrics
from duesight.plans.preprocessing import shared_model_table as model_table
from duesight.session import work_path
from duesight.sources.sinks import path_exists, write_partitioned_results

KEY = ("CustomerKey", "DueDate")
SEED = 42
DEFAULT_ESTIMATOR = {1: "random_forest_classifier", 2: "random_forest_classifier",
                     3: "random_forest_regressor"}
#: Forests that a search compares: the default size, smaller and much larger ones.
FOREST_GRID = {"numTrees": [4, 8, 16, 32, 64, 128, 256, 512], "maxDepth": [4, 6, 8]}
#: Models fitted at the same time in cross-validation and searches.
PARALLEL_FITS = 4
#: Memory for split statistics in a search; more lets large forests grow in fewer passes.
SEARCH_MEMORY_MB = 1024


def task_data(spark: SparkSession, base_dir: str, task: int, features=None) -> DataFrame:
    """Train and test rows of a task with its label and features."""
    feats = features if features is not None else ds.task_features(task)
    return ds.task_frame(model_table(spark, base_dir), task, features=feats)


def _with_weights(df: DataFrame, spec) -> DataFrame:
    if spec.balanced_weights:
        return sampling.with_class_weights(df, "Label", estimators.WEIGHT)
    return df


def fit_pipeline(train: DataFrame, task: int, estimator_name: str, features: Sequence[str],
                 fit_rows: DataFrame | None = None, relative_error: float = 0.0,
                 tuned: dict[str, str] | None = None, **params) -> PipelineModel:
    """Scaler fitted on ``train``; estimator fitted on ``fit_rows`` (default ``train``)."""
    spec = estimators.CATALOGUE[estimator_name]
    scaler = RobustScaler(inputCols=list(features), relativeError=relative_error).fit(train)
    assembler = VectorAssembler(inputCols=list(features), outputCol=estimators.FEATURES)
    rows = fit_rows if fit_rows is not None else train
    prepared = _with_weights(assembler.transform(scaler.transform(rows)), spec)
    estimator = estimators.make(estimator_name, tuned, **params)
    if spec.keeps_rows:
        return PipelineModel(stages=[scaler, assembler, estimator.fit(prepared)])
    needed = [c for c in (estimators.LABEL, estimators.WEIGHT, estimators.FEATURES) if c in prepared.columns]
    prepared = prepared.select(needed).persist()
    model = estimator.fit(prepared)
    prepared.unpersist()
    return PipelineModel(stages=[scaler, assembler, model])


def model_features(model: PipelineModel) -> list[str]:
    """The features that a task model was fitted on, in its own order."""
    return list(model.stages[1].getInputCols())


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a task model; returns the input columns plus ``Prediction``."""
    out = model.transform(rows)
    return out.select(*rows.columns, F.col("prediction").cast("double").alias("Prediction"))


def _prediction_rows(df: DataFrame, with_task: bool = False) -> DataFrame:
    cols = (["Task"] if with_task else []) + [*KEY, "Label", "Prediction"]
    return df.select(*cols)


def fit_and_predict_test(spark: SparkSession, base_dir: str, task: int, estimator_name: str,
                         **params) -> DataFrame:
    """Fit on every training row of the task and predict its test month."""
    data = task_data(spark, base_dir, task)
    train = data.where(F.col("Split") == "train")
    test = data.where(F.col("Split") == "test")
    model = fit_pipeline(train, task, estimator_name, ds.task_features(task), **params)
    return predict(model, test)


def estimator_job(name: str, task: int | None = None, **params):
    """A query function of (spark, base_dir) training ``name`` and scoring the test month."""
    spec = estimators.CATALOGUE[name]
    chosen = task if task is not None else (1 if spec.classifier else 3)

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        out = fit_and_predict_test(spark, base_dir, chosen, name, **params)
        return _prediction_rows(out, with_task=spec.classifier)
    run.__name__ = name
    run.__doc__ = (f"Train {name.replace('_', ' ')} on task {chosen}'s training rows "
                   "and predict its test month.")
    return run


def tuned_folder(spark: SparkSession, base_dir: str) -> str:
    """Where the search over ``base_dir`` stores its winners and training finds them."""
    return work_path(spark, "tuned", hashlib.sha256(base_dir.encode()).hexdigest()[:16])


def tuned_parameters(spark: SparkSession, tuned_dir: str, task: int, estimator_name: str) -> dict[str, str] | None:
    """Stored parameters of a task and estimator, as text by name; None if there are none."""
    if not path_exists(spark, f"{tuned_dir}/Task={task}/Estimator={estimator_name}"):
        return None
    stored = spark.read.parquet(f"{tuned_dir}/Task={task}/Estimator={estimator_name}").select("Params").first()
    return {p["name"]: p["value"] for p in stored["Params"]} if stored else None


def selection_folder(spark: SparkSession, base_dir: str) -> str:
    """Where feature selection over ``base_dir`` keeps its lists."""
    return work_path(spark, "selected_features", hashlib.sha256(base_dir.encode()).hexdigest()[:16])


def store_selected_features(table: DataFrame, selected_dir: str) -> None:
    """Store the kept features of a selection's tasks; lists of other tasks stay as they are."""
    kept = table.where("Kept").groupBy("Task").agg(F.sort_array(F.collect_list("Feature")).alias("Features"))
    write_partitioned_results(kept, selected_dir, ("Task",))


def selected_features(spark: SparkSession, selected_dir: str, task: int) -> list[str] | None:
    """The stored feature list of a task in ascending order; None if there is none."""
    if not path_exists(spark, f"{selected_dir}/Task={task}"):
        return None
    return list(spark.read.parquet(f"{selected_dir}/Task={task}").first()["Features"])


def with_folds(train: DataFrame, task: int, n_splits: int = 10, n_repeats: int = 3,
               seed: int = SEED) -> DataFrame:
    label = "Label" if ds.is_classification(task) else None
    return sampling.repeated_kfold(train, KEY, n_splits, n_repeats, label_col=label, seed=seed)


def train_task(spark: SparkSession, base_dir: str, task: int, estimator_name: str,
               model_dir: str, results_dir: str | None = None, tuned_dir: str | None = None,
               selected_dir: str | None = None, **params) -> DataFrame:
    """Fit on nine folds (all but fold 0 of repeat 0), report on the held-out
    fold, save the model with its scaler; returns the held-out predictions.

    Parameters that a search stored in ``tuned_dir`` for the task and estimator
    replace the defaults and ``params``. Features that a selection stored in
    ``selected_dir`` for the task replace its usual ones.
    """
    tuned = tuned_parameters(spark, tuned_dir, task, estimator_name) if tuned_dir else None
    features = (selected_features(spark, selected_dir, task) if selected_dir else None) or ds.task_features(task)
    data = task_data(spark, base_dir, task, features)
    train = data.where(F.col("Split") == "train")
    folds = with_folds(train, task).where(F.col("Repeat") == 0).persist()
    fit_rows = folds.where(F.col("Fold") != 0).drop("Repeat", "Fold")
    held = folds.where(F.col("Fold") == 0).drop("Repeat", "Fold")
    model = fit_pipeline(train, task, estimator_name, features, fit_rows=fit_rows,
                         tuned=tuned, **params)
    model.write().overwrite().save(model_dir)
    out = _prediction_rows(predict(model, held))
    if results_dir is not None:
        report(out, task, estimator_name, "validation", results_dir)
    return out


def score_task(spark: SparkSession, base_dir: str, task: int, model_dir: str,
               estimator_name: str = "model", results_dir: str | None = None,
               predictions_dir: str | None = None) -> DataFrame:
    """Load a saved task model, predict the test month and report."""
    model = PipelineModel.load(model_dir)
    test = task_data(spark, base_dir, task, model_features(model)).where(F.col("Split") == "test")
    out = _prediction_rows(predict(model, test))
    if results_dir is not None:
        report(out, task, estimator_name, "test", results_dir)
    if predictions_dir is not None:
        (out.select(F.lit(task).alias("Task"), F.lit(estimator_name).alias("Estimator"),
                    F.lit("test").alias("Split"), *out.columns)
         .write.mode("append").parquet(predictions_dir))
    return out


def report(out: DataFrame, task: int, estimator: str, split: str, results_dir: str) -> None:
    tagged = out.select(F.lit(task).alias("Task"), F.lit(estimator).alias("Estimator"),
                        F.lit(split).alias("Split"), *out.columns)
    write_partitioned_results(evaluation_metrics(tagged), results_dir, ("Task", "Estimator", "Split"))


def _train_job(task: int):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        root = work_path(spark, f"task{task}", fresh=True)
        return train_task(spark, base_dir, task, DEFAULT_ESTIMATOR[task], f"{root}/model", f"{root}/results",
                          tuned_dir=tuned_folder(spark, base_dir))
    return run


def _score_job(task: int):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        root = work_path(spark, f"task{task}", fresh=True)
        name = DEFAULT_ESTIMATOR[task]
        train_task(spark, base_dir, task, name, f"{root}/model", f"{root}/results",
                   tuned_dir=tuned_folder(spark, base_dir))
        return score_task(spark, base_dir, task, f"{root}/model", name, f"{root}/results",
                          f"{root}/predictions")
    return run


train_late_payment_classifier = _train_job(1)
train_late_after_month_end_classifier = _train_job(2)
train_days_past_month_end_regressor = _train_job(3)
score_late_payment_test_month = _score_job(1)
score_late_after_month_end_test_month = _score_job(2)
score_days_past_month_end_test_month = _score_job(3)


def refit_on_full_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each task's model refitted on all its training rows, scoring the test month."""
    parts = []
    for task in ds.TASKS:
        root = work_path(spark, f"refit{task}", fresh=True)
        data = task_data(spark, base_dir, task)
        train = data.where(F.col("Split") == "train")
        tuned = tuned_parameters(spark, tuned_folder(spark, base_dir), task, DEFAULT_ESTIMATOR[task])
        model = fit_pipeline(train, task, DEFAULT_ESTIMATOR[task], ds.task_features(task), tuned=tuned)
        model.write().overwrite().save(f"{root}/model")
        out = predict(model, data.where(F.col("Split") == "test"))
        parts.append(out.select(F.lit(task).alias("Task"), *KEY, "Label", "Prediction"))
    return reduce(DataFrame.unionByName, parts)


def model_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """A task 1 model predicts in memory, is saved, reloaded and applied again."""
    root = work_path(spark, "roundtrip", fresh=True)
    data = task_data(spark, base_dir, 1)
    train = data.where(F.col("Split") == "train")
    test = data.where(F.col("Split") == "test")
    model = fit_pipeline(train, 1, DEFAULT_ESTIMATOR[1], ds.task_features(1))
    first = predict(model, test).select(*KEY, "Prediction")
    model.write().overwrite().save(f"{root}/model")
    again = predict(PipelineModel.load(f"{root}/model"), test).select(
        *KEY, F.col("Prediction").alias("ReloadedPrediction"))
    return first.join(again, list(KEY))


def cross_validate_task(spark: SparkSession, base_dir: str, task: int, estimator_name: str,
                        max_folds: int | None = None, n_splits: int = 10, n_repeats: int = 3,
                        **params) -> DataFrame:
    """Out-of-fold predictions: a fresh model per repeat and fold.

    Rows are scaled and assembled once. Each fold's predictions are written as
    they are made, so the result's plan is a single scan.
    """
    out = work_path(spark, f"cross_validate{task}", fresh=True)
    spec, feats = estimators.CATALOGUE[estimator_name], ds.task_features(task)
    train = task_data(spark, base_dir, task).where(F.col("Split") == "train")
    scaled = RobustScaler(inputCols=list(feats)).fit(train).transform(with_folds(train, task, n_splits, n_repeats))
    rows = (VectorAssembler(inputCols=list(feats), outputCol=estimators.FEATURES).transform(scaled)
            .select("Repeat", "Fold", *KEY, "Label", estimators.FEATURES).persist())

    def fit_fold(place: tuple[int, int]) -> None:
        repeat, fold = place
        own = rows.where(F.col("Repeat") == repeat)
        model = estimators.make(estimator_name, **params).fit(_with_weights(own.where(F.col("Fold") != fold), spec))
        (model.transform(own.where(F.col("Fold") == fold))
         .select(F.lit(task).alias("Task"), "Repeat", "Fold", *KEY, "Label", F.col("prediction").cast("double").alias("Prediction"))
         .write.parquet(f"{out}/part={repeat}-{fold}"))

    places = [(repeat, fold) for repeat in range(n_repeats) for fold in range(n_splits)][:max_folds]
    with ThreadPool(PARALLEL_FITS) as pool:
        pool.map(inheritable_thread_target(spark)(fit_fold), places)
    rows.unpersist()
    return spark.read.parquet(out).drop("part")


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold predictions for every task over 10 folds x 3 repeats."""
    parts = [cross_validate_task(spark, base_dir, task, DEFAULT_ESTIMATOR[task]) for task in ds.TASKS]
    return reduce(DataFrame.unionByName, parts)


def _holdout(train: DataFrame, task: int) -> DataFrame:
    if ds.is_classification(task):
        return sampling.stratified_holdout(train, KEY)
    return sampling.shuffle_holdout(train, KEY)


def holdout_scores(task: int, scored: DataFrame) -> dict[int, float]:
    """Macro F1 for classification, negative MSE for regression, of each ``Candidate``."""
    if ds.is_classification(task):
        return {r["Candidate"]: float(r["macro_f1"]) for r in metrics.headline_classification(scored, ["Candidate"]).collect()}
    return {r["Candidate"]: float(r["NegMse"]) for r in metrics.regression_error(scored, ["Candidate"]).collect()}


def parameter_maps(estimator, grid: dict | None) -> list[dict]:
    """All combinations of a grid of parameter names and values, the estimator's defaults first.

    A name that the estimator lacks is an error.
    """
    unknown = [name for name in grid or {} if not estimator.hasParam(name)]
    if unknown:
        raise ValueError(f"{type(estimator).__name__} has no parameter {', '.join(map(repr, unknown))}")
    builder = ParamGridBuilder()
    for name, values in (grid or {}).items():
        builder = builder.addGrid(estimator.getParam(name), values)
    maps = builder.build() if grid else [{}]
    defaults = [m for m in maps if all(estimator.getOrDefault(p) == v for p, v in m.items())] or [{}]
    return defaults + [m for m in maps if m not in defaults]


def _candidate_scores(task: int, estimator, maps: list[dict], fit_rows: DataFrame, held: DataFrame) -> dict[int, float]:
    """The holdout score of every parameter map, by its place in ``maps``.

    Maps that differ in a forest's size only share one forest of the largest size,
    whose first trees stand for the smaller ones.
    """
    forest = isinstance(estimator, (RandomForestClassifier, RandomForestRegressor))
    groups: dict[tuple, dict[int, int]] = {}
    for index, chosen in enumerate(maps):
        rest = tuple(sorted((p.name, v) for p, v in chosen.items() if not (forest and p.name == "numTrees")))
        size = chosen.get(estimator.numTrees, estimator.getNumTrees()) if forest else index
        groups.setdefault(rest, {})[index] = size

    def score(group: dict[int, int]) -> dict[int, float]:
        if not forest:
            (index,) = group
            scored = estimator.copy(maps[index]).fit(fit_rows).transform(held)
            return holdout_scores(task, scored.select(F.lit(index).alias("Candidate"), "Label", F.col("prediction").alias("Prediction")))
        sizes = sorted(set(group.values()))
        largest = {**maps[next(iter(group))], estimator.numTrees: sizes[-1], estimator.maxMemoryInMB: SEARCH_MEMORY_MB}
        scored = part_predictions(estimator.copy(largest).fit(fit_rows), held.select("Label", estimators.FEATURES), sizes)
        found = holdout_scores(task, scored.select("Label", F.posexplode("predictions").alias("Candidate", "Prediction")))
        return {index: found[sizes.index(size)] for index, size in group.items()}

    # Without a size to share, equal settings must still be separate candidates.
    parts = list(groups.values()) if forest else [{i: i} for i in range(len(maps))]
    with ThreadPool(PARALLEL_FITS) as pool:
        found = pool.map(inheritable_thread_target(fit_rows.sparkSession)(score), parts)
    return {index: value for part in found for index, value in part.items()}


def grid_search_task(spark: SparkSession, base_dir: str, task: int, estimator_name: str,
                     grid: dict | None = None, results_dir: str | None = None) -> DataFrame:
    """Score every combination of ``grid`` on the 90/10 holdout of the training rows.

    The estimator's defaults are always the first candidate, also if the grid lacks
    them. Ties go to the first, so only parameters that beat the defaults replace them.
    All candidates are fitted over one cached, scaled and assembled training frame.
    """
    est = estimators.make(estimator_name)
    maps = parameter_maps(est, grid)
    train = task_data(spark, base_dir, task).where(F.col("Split") == "train")
    feats = ds.task_features(task)
    split = _holdout(train, task).persist()
    fit_rows = split.where(~F.col("Holdout")).drop("Holdout")
    held = split.where(F.col("Holdout")).drop("Holdout")
    spec = estimators.CATALOGUE[estimator_name]
    scaler = RobustScaler(inputCols=feats).fit(fit_rows)
    assembler = VectorAssembler(inputCols=feats, outputCol=estimators.FEATURES)
    prep = _with_weights(assembler.transform(scaler.transform(fit_rows)), spec).persist()
    held_prep = assembler.transform(scaler.transform(held)).persist()
    scores = _candidate_scores(task, est, maps, prep, held_prep)
    for frame in (prep, held_prep, split):
        frame.unpersist()
    rows = [(task, estimator_name, index, [(p.name, str(v)) for p, v in sorted(chosen.items(), key=lambda kv: kv[0].name)], scores[index])
            for index, chosen in enumerate(maps)]
    out = spark.createDataFrame(
        rows, "Task int, Estimator string, Candidate int, "
              "Params array<struct<name:string,value:string>>, Score double")
    if results_dir is not None:
        write_partitioned_results(metrics.best_candidate(out), results_dir, ("Task", "Estimator"))
    return out


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """A forest grid per task; the best parameters are stored for later training."""
    parts = [grid_search_task(spark, base_dir, t, DEFAULT_ESTIMATOR[t], FOREST_GRID, tuned_folder(spark, base_dir))
             for t in ds.TASKS]
    return reduce(DataFrame.unionByName, parts)


def recursive_feature_elimination_task(spark: SparkSession, base_dir: str, task: int,
                                       features: Sequence[str] = ds.MODEL_FEATURES,
                                       depth: int = 5) -> tuple[DataFrame, list]:
    """Drop the least important feature one at a time (a default decision tree
    decides), score each feature count on the holdout (accuracy, or R squared
    for regression) and keep the best count.

    Returns the per-feature table and the score curve ``[(count, score)]``.
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.regression import DecisionTreeRegressor
    feats = list(features)
    train = ds.task_frame(model_table(spark, base_dir), task, "train", features=feats)
    split = _holdout(train, task)
    scaler = RobustScaler(inputCols=feats).fit(split.where(~F.col("Holdout")))
    # All features are assembled once; each fit takes a slice, so its plan never changes.
    scaled = VectorAssembler(inputCols=feats, outputCol="all").transform(scaler.transform(split)).select("Holdout", "Label", "all").persist()
    remaining, dropped, curve = list(feats), [], []
    classify = ds.is_classification(task)
    while remaining:
        assembled = VectorSlicer(inputCol="all", outputCol="features", indices=[feats.index(f) for f in remaining]).transform(scaled)
        fit_rows = assembled.where(~F.col("Holdout"))
        held = assembled.where(F.col("Holdout"))
        tree = (DecisionTreeClassifier if classify else DecisionTreeRegressor)(
            featuresCol="features", labelCol="Label", maxDepth=depth, seed=SEED).fit(fit_rows)
        scored = tree.transform(held)
        if classify:
            score = scored.agg(F.avg((F.col("prediction") == F.col("Label")).cast("double"))).collect()[0][0]
        else:
            r = scored.agg(F.sum(F.pow(F.col("Label") - F.col("prediction"), 2)).alias("sse"),
                           F.var_pop("Label").alias("v"), F.count(F.lit(1)).alias("n")).collect()[0]
            score = 1.0 - r["sse"] / (r["v"] * r["n"]) if r["v"] else 0.0
        curve.append((len(remaining), float(score)))
        if len(remaining) == 1:
            break
        imp = tree.featureImportances.toArray()
        worst = min(range(len(remaining)), key=lambda i: (imp[i], -i))
        dropped.append(remaining.pop(worst))
    best_count = max(curve, key=lambda cs: (cs[1], -cs[0]))[0]
    order = list(feats)
    elimination = dropped + remaining
    kept = set(elimination[len(feats) - best_count:])
    dropped_order = [f for f in elimination if f not in kept]
    rows = []
    for f in order:
        if f in kept:
            rank = 1
        else:
            rank = 1 + (len(dropped_order) - dropped_order.index(f))
        rows.append((task, f, f in kept, rank))
    scaled.unpersist()
    out = spark.createDataFrame(rows, "Task int, Feature string, Kept boolean, Rank int")
    return out, curve


def feature_selections(spark: SparkSession, base_dir: str) -> dict[int, tuple[DataFrame, list]]:
    """The feature table and score curve of every task, whose many short fits run side by side."""
    model_table(spark, base_dir)  # written before the tasks share it

    def select(task: int) -> tuple[DataFrame, list]:
        return recursive_feature_elimination_task(spark, base_dir, task)

    with ThreadPool(PARALLEL_FITS) as pool:
        return dict(zip(ds.TASKS, pool.map(inheritable_thread_target(spark)(select), ds.TASKS)))


def recursive_feature_elimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature subsets of all three tasks; stores the kept lists for training and writes the score curves."""
    root = work_path(spark, "feature_selection", fresh=True)
    parts = []
    for task, (table, curve) in feature_selections(spark, base_dir).items():
        store_selected_features(table, selection_folder(spark, base_dir))
        spark.createDataFrame([(task, c, s) for c, s in curve], "Task int, Features int, Score double"
                              ).write.mode("overwrite").parquet(f"{root}/curve{task}")
        parts.append(table)
    return reduce(DataFrame.unionByName, parts)


# One query function per estimator: train on the task's training rows and
# predict its test month (task 1 for classifiers, task 3 for regressors).
random_forest_classifier = estimator_job("random_forest_classifier")
bagging_classifier = estimator_job("bagging_classifier")
gradient_boosting_classifier = estimator_job("gradient_boosting_classifier")
balanced_bagging_classifier = estimator_job("balanced_bagging_classifier")
balanced_random_forest_classifier = estimator_job("balanced_random_forest_classifier")
adaboost_classifier = estimator_job("adaboost_classifier")
rusboost_classifier = estimator_job("rusboost_classifier")
newton_boost_classifier = estimator_job("newton_boost_classifier")
random_forest_regressor = estimator_job("random_forest_regressor")
bagging_regressor = estimator_job("bagging_regressor")
gradient_boosting_regressor = estimator_job("gradient_boosting_regressor")
adaboost_regressor = estimator_job("adaboost_regressor")
newton_boost_regressor = estimator_job("newton_boost_regressor")
