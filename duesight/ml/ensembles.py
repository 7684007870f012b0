"""Tree ensembles that MLlib lacks, built as rounds of distributed tree fits.

Every member is an MLlib decision tree (or one-tree forest) fitted on the
whole distributed training DataFrame; the loops below only resample rows,
update a weight column and keep a few numbers per round on the driver. The
training frame is cached, and the weight column is checkpointed to the
shared checkpoint folder every few rounds so lineage stays short.

Samples are drawn by a hash of each row, the seed and the round, so they don't
depend on how rows are partitioned.

* ``BalancedBaggingClassifier`` - each member on its own bootstrap sample
  whose majority class is randomly undersampled; mean member probability.
* ``BalancedRandomForestClassifier`` - as above with a class-balanced
  undersample and a square-root feature subset at each split.
* ``AdaBoostClassifier`` - real AdaBoost: a member scores
  ``f = 1/2 ln(p / (1 - p))`` from its leaf probability and weights become
  ``w * exp(-rate * y * f)`` with ``y`` in {-1, 1}; the sign of the sum decides.
* ``RUSBoostClassifier`` - AdaBoost whose every round fits on a random
  undersample while weights are updated on all rows.
* ``NewtonBoostClassifier`` / ``NewtonBoostRegressor`` - second-order
  boosting: a tree is fitted to ``-g/h`` with weight ``h``, and each leaf
  gets ``rate * clip(-sum g / (sum h + lambda), max_delta_step)``, computed
  with one ``groupBy`` over the leaf index.
* ``GradientBoostingClassifier`` - trees fitted to the negative gradient of the
  logistic or exponential loss, with a Newton step per leaf.
* ``AdaBoostRegressor`` - AdaBoost.R2 with linear loss; predicts the
  weighted median of the members.

A fitted ensemble keeps its members as one forest, which finds a row's leaf in every
tree in one step. Leaf values lie in one array for all members, so the scoring plan
has the same size for eight members as for 512.
"""

from __future__ import annotations

import json
import math
import os
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressionModel
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.ml.forests import forest_of
from duesight.operators import sampling
from duesight.session import checkpoint_root

EPS = 1e-6
CHECKPOINT_EVERY = 4
#: Hash of a training row's columns, by which it is sampled. Equal rows are drawn alike.
ROW = "_row"
#: Chances that a row is drawn at most 0, 1, 2, ... times in a bootstrap sample of a large table.
BOOTSTRAP_CHANCES = [sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(12)]

_FORESTS = {c.__name__: c for c in (RandomForestClassificationModel, RandomForestRegressionModel)}


class _EnsembleParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    numMembers = Param(Params._dummy(), "numMembers", "number of members or rounds",
                       typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of each member tree",
                     typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "shrinkage of each member",
                         typeConverter=TypeConverters.toFloat)
    samplingRatio = Param(Params._dummy(), "samplingRatio",
                          "minority / majority ratio after undersampling",
                          typeConverter=TypeConverters.toFloat)
    regLambda = Param(Params._dummy(), "regLambda", "L2 penalty on leaf values",
                      typeConverter=TypeConverters.toFloat)
    maxDeltaStep = Param(Params._dummy(), "maxDeltaStep", "bound on leaf values, 0 for none",
                         typeConverter=TypeConverters.toFloat)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "minimum rows per leaf",
                                typeConverter=TypeConverters.toInt)
    minWeightFractionPerNode = Param(Params._dummy(), "minWeightFractionPerNode", "minimum share of the weight per leaf",
                                     typeConverter=TypeConverters.toFloat)
    impurity = Param(Params._dummy(), "impurity", "split criterion of member trees",
                     typeConverter=TypeConverters.toString)
    lossType = Param(Params._dummy(), "lossType", "loss of boosted classifiers: logistic or exponential",
                     typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numMembers=8, maxDepth=5, learningRate=1.0, samplingRatio=1.0,
                         regLambda=1.0, maxDeltaStep=0.0, minInstancesPerNode=1,
                         minWeightFractionPerNode=0.0, lossType="logistic", impurity="gini", seed=42, featuresCol="features", labelCol="label",
                         predictionCol="prediction")

    def _p(self, name):
        return self.getOrDefault(getattr(self, name))

    def getMaxDepth(self) -> int:
        return self._p("maxDepth")


class EnsembleEstimator(Estimator, _EnsembleParams):
    """Base of the estimators here. They cache features, label and row hash of the training rows."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _train_frame(self, dataset: DataFrame) -> DataFrame:
        df = dataset.select(F.col(self.getFeaturesCol()).alias("features"),
                            F.col(self.getLabelCol()).cast("double").alias("label"),
                            F.xxhash64(*dataset.columns).alias(ROW))
        return df.persist()

    def _tree(self, classifier: bool, weighted: bool = False, seed_offset: int = 0, sqrt: bool = False):
        common = dict(featuresCol="features", labelCol="label", maxDepth=self._p("maxDepth"),
                      minInstancesPerNode=self._p("minInstancesPerNode"), seed=self._p("seed") + seed_offset,
                      minWeightFractionPerNode=self._p("minWeightFractionPerNode"))
        if weighted:
            common["weightCol"] = "w"
        if sqrt:
            return RandomForestClassifier(numTrees=1, featureSubsetStrategy="sqrt", bootstrap=False,
                                          impurity=self._p("impurity"), **common)
        if classifier:
            return DecisionTreeClassifier(impurity=self._p("impurity"), **common)
        return DecisionTreeRegressor(impurity="variance", **common)

    def _model(self, kind: str, members, weights=None, leaf_values=None, base: float = 0.0):
        """``leaf_values`` holds one dictionary per member, of values by leaf number."""
        sizes = [(tree.numNodes + 1) // 2 for tree in members]
        tables = [[values.get(leaf, 0.0) for leaf in range(size)] for values, size in zip(leaf_values or [], sizes)]
        m = TreeEnsembleModel(kind=kind, memberWeights=[float(x) for x in (weights or [1.0] * len(members))],
                              leafValues=json.dumps(tables), baseScore=float(base))
        m._forest = forest_of(members)
        return self._copyValues(m)


def bootstrap(df: DataFrame, seed: int) -> DataFrame:
    """Rows drawn with replacement: each stays 0, 1, 2, ... times; ``_copy`` numbers its copies."""
    chance = sampling.hash_rank(seed, 0, [ROW]) / F.lit(float(1 << sampling.HASH_BITS))
    # Within the array the hash is computed once, not for every number of copies.
    copies = F.transform(F.array(chance), lambda drawn: F.sequence(F.lit(1), sum((drawn >= p).cast("int") for p in BOOTSTRAP_CHANCES)))
    return df.where(chance >= BOOTSTRAP_CHANCES[0]).select(*df.columns, F.explode(copies[0]).alias("_copy"))


def undersample(df: DataFrame, ratio: float, seed: int) -> DataFrame:
    """All minority rows and exactly ``floor(minority / ratio)`` majority rows, if there are as many."""
    keys = [c for c in (ROW, "_copy") if c in df.columns]
    return sampling.random_undersample(df, keys, ratio, "label", seed=seed)


def _checkpointed(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def _fitted(tree, rows: DataFrame):
    """The tree's model. Its fit reads the rows several times, so they are made once."""
    rows = rows.select(*(c for c in ("features", "label", "w") if c in rows.columns)).persist()
    model = tree.fit(rows)
    rows.unpersist()
    return model


def _placed(tree, df: DataFrame) -> DataFrame:
    """Add each row's leaf, ``_leaf``, and the tree's value for it, ``_p``: the chance of label 1, or the prediction."""
    m = tree.copy()
    if not isinstance(tree, DecisionTreeClassificationModel):
        return m._set(predictionCol="_p", leafCol="_leaf").transform(df)
    m._set(predictionCol="", rawPredictionCol="", probabilityCol="_v", leafCol="_leaf")
    return m.transform(df).withColumn("_p", vector_to_array(F.col("_v"))[1]).drop("_v")


class BalancedBaggingClassifier(EnsembleEstimator):
    def _fit(self, dataset):
        df = self._train_frame(dataset)
        members = []
        for i in range(self._p("numMembers")):
            boot = bootstrap(df, self._p("seed") + i)
            sample = undersample(boot, self._p("samplingRatio"), self._p("seed") + 1000 + i)
            members.append(_fitted(self._tree(True, seed_offset=i), sample))
        df.unpersist()
        return self._model("mean_proba", members)


class BalancedRandomForestClassifier(EnsembleEstimator):
    def _fit(self, dataset):
        df = self._train_frame(dataset)
        members = []
        for i in range(self._p("numMembers")):
            sample = undersample(df, self._p("samplingRatio"), self._p("seed") + 1000 + i)
            boot = bootstrap(sample, self._p("seed") + i)
            members.append(_fitted(self._tree(True, seed_offset=i, sqrt=True), boot).trees[0])
        df.unpersist()
        return self._model("mean_proba", members)


def _score_expr(p: Column) -> Column:
    clipped = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return F.lit(0.5) * F.log(clipped / (F.lit(1.0) - clipped))


class AdaBoostClassifier(EnsembleEstimator):
    undersample = False

    def _fit(self, dataset):
        df = self._train_frame(dataset)
        n = df.count()
        rate = self._p("learningRate")
        cur = df.withColumn("w", F.lit(1.0 / max(n, 1)))
        members, leaves = [], []
        for i in range(self._p("numMembers")):
            fit_on = cur
            if self.undersample:
                fit_on = undersample(cur, self._p("samplingRatio"), self._p("seed") + 1000 + i)
            tree = _fitted(self._tree(True, weighted=True, seed_offset=i), fit_on)
            y = F.when(F.col("label") > 0.5, F.lit(1.0)).otherwise(F.lit(-1.0))
            scored = _placed(tree, cur).withColumn("_f", F.lit(rate) * _score_expr(F.col("_p")))
            scored = scored.withColumn("w", F.col("w") * F.exp(-y * F.col("_f")))
            # One row per leaf: at most 2^depth rows reach the driver.
            found = scored.groupBy("_leaf").agg(F.first("_f").alias("f"), F.sum("w").alias("w")).collect()
            total = math.fsum(r["w"] for r in found) or 1.0
            cur = _checkpointed(scored.select(*df.columns, (F.col("w") / F.lit(total)).alias("w")), i)
            members.append(tree)
            leaves.append({int(r["_leaf"]): r["f"] for r in found})
        df.unpersist()
        return self._model("sign_of_sum", members, leaf_values=leaves)


class RUSBoostClassifier(AdaBoostClassifier):
    undersample = True


class _NewtonBoost(EnsembleEstimator):
    classifier = True

    def _grad(self, margin: Column):
        y = F.col("label")
        if self.classifier:
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
            return p - y, F.greatest(p * (F.lit(1.0) - p), F.lit(EPS))
        return margin - y, F.lit(1.0)

    def _base(self, df: DataFrame) -> float:
        return 0.0 if self.classifier else 0.5

    def _target(self, step: DataFrame) -> DataFrame:
        """Add what a tree is fitted to, ``_z``, and the rows' weights, ``w``."""
        return step.withColumn("w", F.col("_h")).withColumn("_z", -F.col("_g") / F.col("_h"))

    def _fit(self, dataset):
        df = self._train_frame(dataset)
        base = self._base(df)
        rate, lam, mds = self._p("learningRate"), self._p("regLambda"), self._p("maxDeltaStep")
        cur = df.withColumn("_m", F.lit(base))
        members, leaves = [], []
        for i in range(self._p("numMembers")):
            g, h = self._grad(F.col("_m"))
            step = self._target(cur.withColumn("_g", g).withColumn("_h", h))
            tree = DecisionTreeRegressor(featuresCol="features", labelCol="_z", weightCol="w",
                                         maxDepth=self._p("maxDepth"),
                                         minInstancesPerNode=self._p("minInstancesPerNode"),
                                         minWeightFractionPerNode=self._p("minWeightFractionPerNode"),
                                         seed=self._p("seed") + i, leafCol="_leaf").fit(step)
            placed = tree.setPredictionCol("").transform(step)
            # One row per leaf: at most 2^depth rows reach the driver.
            sums = placed.groupBy("_leaf").agg(F.sum("_g").alias("g"), F.sum("_h").alias("h")).collect()
            values = {}
            for r in sums:
                v = -r["g"] / (r["h"] + lam)
                if mds > 0:
                    v = max(-mds, min(mds, v))
                values[int(r["_leaf"])] = rate * v
            lookup = F.create_map(*[x for k, v in values.items() for x in (F.lit(float(k)), F.lit(v))])
            nxt = placed.withColumn("_m", F.col("_m") + F.coalesce(lookup[F.col("_leaf")], F.lit(0.0)))
            cur = _checkpointed(nxt.select("features", "label", "_m"), i)
            members.append(tree)
            leaves.append(values)
        df.unpersist()
        return self._model("sign_of_sum" if self.classifier else "sum", members, leaf_values=leaves, base=base)


class NewtonBoostClassifier(_NewtonBoost):
    classifier = True


class NewtonBoostRegressor(_NewtonBoost):
    classifier = False


class GradientBoostingClassifier(_NewtonBoost):
    """Gradient boosting with logistic or exponential loss.

    A tree is fitted to the loss's negative gradient and each leaf takes one Newton
    step, ``rate * -sum g / sum h``. Boosting starts from the constant of least loss.
    """

    classifier = True

    def _base(self, df: DataFrame) -> float:
        late = df.agg(F.avg("label")).first()[0] or 0.0
        late = min(max(late, EPS), 1 - EPS)
        return math.log(late / (1 - late)) * (0.5 if self._exponential() else 1.0)

    def _exponential(self) -> bool:
        loss = self._p("lossType")
        if loss not in ("logistic", "exponential"):
            raise ValueError(f"lossType must be logistic or exponential, not {loss!r}")
        return loss == "exponential"

    def _grad(self, margin: Column):
        if not self._exponential():
            return super()._grad(margin)
        sign = 2 * F.col("label") - 1
        loss = F.exp(-sign * margin)
        return -sign * loss, loss

    def _target(self, step: DataFrame) -> DataFrame:
        return step.withColumn("w", F.lit(1.0)).withColumn("_z", -F.col("_g"))


class AdaBoostRegressor(EnsembleEstimator):
    def _fit(self, dataset):
        df = self._train_frame(dataset)
        n = df.count()
        rate = self._p("learningRate")
        cur = df.withColumn("w", F.lit(1.0 / max(n, 1)))
        members, weights, leaves = [], [], []
        for i in range(self._p("numMembers")):
            tree = self._tree(False, weighted=True, seed_offset=i).fit(cur)
            err = F.abs(F.col("_p") - F.col("label"))
            scored = _placed(tree, cur).withColumn("_e", err)
            # One row per leaf: at most 2^depth rows reach the driver.
            found = scored.groupBy("_leaf").agg(F.first("_p").alias("p"), F.max("_e").alias("max"), F.sum("w").alias("w"),
                                                F.sum(F.col("w") * F.col("_e")).alias("we")).collect()
            max_err = max((r["max"] for r in found), default=0.0)
            mean_loss = math.fsum(r["we"] for r in found) / max_err / math.fsum(r["w"] for r in found) if max_err > 0 else 0.0
            if mean_loss >= 0.5 and members:
                break
            members.append(tree)
            leaves.append({int(r["_leaf"]): r["p"] for r in found})
            if max_err <= 0 or mean_loss >= 0.5:
                weights.append(1.0)
                break
            beta = max(mean_loss / (1 - mean_loss), 1e-12)
            weights.append(rate * math.log(1.0 / beta))
            upd = scored.withColumn("w", F.col("w") * F.pow(F.lit(beta), F.lit(rate) * (F.lit(1.0) - F.col("_e") / F.lit(max_err))))
            total = upd.agg(F.sum("w")).collect()[0][0] or 1.0
            cur = _checkpointed(upd.withColumn("w", F.col("w") / F.lit(total)).select("features", "label", "w"), i)
        df.unpersist()
        return self._model("weighted_median", members, weights, leaves)


class TreeEnsembleModel(Model, _EnsembleParams, MLWritable, MLReadable):
    """A forest of all members and the rule that combines them."""

    kind = Param(Params._dummy(), "kind", "combination rule", typeConverter=TypeConverters.toString)
    memberWeights = Param(Params._dummy(), "memberWeights", "member weights",
                          typeConverter=TypeConverters.toListFloat)
    leafValues = Param(Params._dummy(), "leafValues", "values of every member's leaves as JSON",
                       typeConverter=TypeConverters.toString)
    baseScore = Param(Params._dummy(), "baseScore", "initial margin", typeConverter=TypeConverters.toFloat)

    def __init__(self, kind=None, memberWeights=None, leafValues=None, baseScore=None):
        super().__init__()
        self._forest = None
        self._set(**{k: v for k, v in dict(kind=kind, memberWeights=memberWeights,
                                           leafValues=leafValues, baseScore=baseScore).items()
                     if v is not None})

    @property
    def members(self):
        return self._forest.trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kind, forest, out = self.getOrDefault(self.kind), self._forest.copy(), self.getPredictionCol()
        forest._set(featuresCol=self.getFeaturesCol(), predictionCol="")
        if isinstance(forest, RandomForestClassificationModel):
            forest._set(rawPredictionCol="", probabilityCol="")
        if kind == "mean_proba":
            df = forest._set(probabilityCol="_found").transform(dataset)
            return df.withColumn(out, (vector_to_array(F.col("_found"))[1] > 0.5).cast("double")).drop("_found")
        df = forest._set(leafCol="_found").transform(dataset)
        tables = json.loads(self.getOrDefault(self.leafValues))
        starts = [0, *accumulate(map(len, tables))][:-1]
        values = _constant([v for table in tables for v in table])
        own = F.zip_with(vector_to_array(F.col("_found")), _constant(starts), lambda leaf, start: values[(leaf + start).cast("int")])
        if kind == "weighted_median":
            weights = self.getOrDefault(self.memberWeights)
            pred = _weighted_median(F.arrays_zip(own.alias("v"), _constant(weights).alias("w")), sum(weights))
        else:
            pred = F.aggregate(own, F.lit(self.getOrDefault(self.baseScore)), lambda total, value: total + value)
            if kind == "sign_of_sum":
                pred = (pred > 0).cast("double")
        return df.withColumn(out, pred).drop("_found")

    def write(self):
        return _EnsembleWriter(self)

    @classmethod
    def read(cls):
        return _EnsembleReader()


def _constant(values: list[float]) -> Column:
    """An array of doubles that Spark folds into one constant."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def _weighted_median(pairs: Column, total: float) -> Column:
    """The smallest member prediction, ``v``, whose cumulative weight, ``w``, reaches half the total."""
    ordered = F.sort_array(pairs)
    init = F.struct(F.lit(0.0).alias("cum"), F.lit(None).cast("double").alias("med"))

    def step(acc, x):
        cum = acc["cum"] + x["w"]
        med = F.when(acc["med"].isNull() & (cum >= F.lit(0.5 * total)), x["v"]).otherwise(acc["med"])
        return F.struct(cum.alias("cum"), med.alias("med"))
    return F.aggregate(ordered, init, step, lambda acc: acc["med"])


class _EnsembleWriter(MLWriter):
    def __init__(self, instance: TreeEnsembleModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        inst = self.instance
        params = {p.name: inst.getOrDefault(p) for p in inst.params if inst.isDefined(p)}
        meta = {"class": f"{type(inst).__module__}.{type(inst).__name__}", "params": params,
                "forest": type(inst._forest).__name__}
        spark = self.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(os.path.join(path, "metadata"))
        inst._forest.write().overwrite().save(os.path.join(path, "forest"))


class _EnsembleReader(MLReader):
    def load(self, path: str) -> TreeEnsembleModel:
        spark = self.sparkSession
        meta = json.loads(spark.read.text(os.path.join(path, "metadata")).collect()[0][0])
        model = TreeEnsembleModel()
        model._set(**meta["params"])
        model._forest = _FORESTS[meta["forest"]].load(os.path.join(path, "forest"))
        return model
