"""The estimator catalogue: each name maps to a configured Spark estimator.

MLlib grows every tree. Forests, bagging and boosted regression are MLlib's
own estimators; the resampling and boosting variants MLlib lacks are the
loops in ``duesight.ml.ensembles``. All take the member count, depth,
learning rate and seed as parameters.
"""

from __future__ import annotations

import ast
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from duesight.ml import ensembles

LABEL = "Label"
FEATURES = "features"
WEIGHT = "weight"


@dataclass
class Spec:
    """How to build one estimator and whether it wants balanced row weights."""
    build: object
    classifier: bool
    balanced_weights: bool = False
    defaults: dict = field(default_factory=dict)

    @property
    def keeps_rows(self) -> bool:
        """Whether the estimator caches what it needs of its training rows itself."""
        return isinstance(self.build(), ensembles.EnsembleEstimator)


def _rf_classifier(members=16, depth=8, seed=42):
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT,
                                  numTrees=members, maxDepth=depth, featureSubsetStrategy="sqrt",
                                  bootstrap=True, subsamplingRate=1.0, seed=seed)


def _bagging_classifier(members=16, depth=8, seed=42):
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, numTrees=members,
                                  maxDepth=depth, featureSubsetStrategy="all", bootstrap=True,
                                  subsamplingRate=1.0, seed=seed)


def _gbt_classifier(members=16, depth=3, rate=0.1, seed=42):
    return ensembles.GradientBoostingClassifier(featuresCol=FEATURES, labelCol=LABEL, numMembers=members, maxDepth=depth,
                                                learningRate=rate, regLambda=0.0, seed=seed)


def _rf_regressor(members=16, depth=8, seed=42):
    return RandomForestRegressor(featuresCol=FEATURES, labelCol=LABEL, numTrees=members,
                                 maxDepth=depth, featureSubsetStrategy="all", bootstrap=True,
                                 subsamplingRate=1.0, seed=seed)


def _gbt_regressor(members=16, depth=3, rate=0.1, seed=42):
    return GBTRegressor(featuresCol=FEATURES, labelCol=LABEL, maxIter=members, maxDepth=depth,
                        stepSize=rate, lossType="squared", seed=seed)


def _loop(cls, ratio=None):
    def build(members=8, depth=5, rate=1.0, seed=42, ratio_=ratio, max_delta_step=0.0):
        kw = dict(featuresCol=FEATURES, labelCol=LABEL, numMembers=members, maxDepth=depth,
                  learningRate=rate, seed=seed, maxDeltaStep=max_delta_step)
        if ratio_ is not None:
            kw["samplingRatio"] = ratio_
        return cls(**kw)
    return build


CATALOGUE = {
    "random_forest_classifier": Spec(_rf_classifier, True, balanced_weights=True),
    "bagging_classifier": Spec(_bagging_classifier, True),
    "gradient_boosting_classifier": Spec(_gbt_classifier, True),
    "balanced_bagging_classifier": Spec(_loop(ensembles.BalancedBaggingClassifier, 0.75), True),
    "balanced_random_forest_classifier": Spec(_loop(ensembles.BalancedRandomForestClassifier, 1.0), True),
    "adaboost_classifier": Spec(_loop(ensembles.AdaBoostClassifier), True, defaults={"rate": 0.5}),
    "rusboost_classifier": Spec(_loop(ensembles.RUSBoostClassifier, 0.75), True, defaults={"rate": 0.5}),
    "newton_boost_classifier": Spec(_loop(ensembles.NewtonBoostClassifier), True,
                                    defaults={"rate": 0.3, "depth": 4}),
    "random_forest_regressor": Spec(_rf_regressor, False),
    "bagging_regressor": Spec(_rf_regressor, False),
    "gradient_boosting_regressor": Spec(_gbt_regressor, False),
    "adaboost_regressor": Spec(_loop(ensembles.AdaBoostRegressor), False, defaults={"rate": 0.5}),
    "newton_boost_regressor": Spec(_loop(ensembles.NewtonBoostRegressor), False,
                                   defaults={"rate": 0.3, "depth": 4}),
}


def make(name: str, tuned: dict[str, str] | None = None, **params):
    """Build the named estimator; ``params`` override its defaults.

    ``tuned`` holds stored search results: Spark parameter names and their values
    as text. They override both. A name that the estimator lacks is an error.
    """
    spec = CATALOGUE[name]
    estimator = spec.build(**{**spec.defaults, **params})
    for key, text in (tuned or {}).items():
        if not estimator.hasParam(key):
            raise ValueError(f"{name} has no parameter {key!r}")
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            value = text
        estimator.set(estimator.getParam(key), value)
    return estimator


def reported_parameters(model, names: list[str]) -> list[tuple[str, str]]:
    """The values that a fitted model itself reports for parameter names, as text."""
    def value(name: str):
        if name in ("numTrees", "numMembers", "maxIter"):
            return len(model.members if name == "numMembers" else model.trees)
        return model.getOrDefault(model.getParam(name))
    return [(name, str(value(name))) for name in names]
