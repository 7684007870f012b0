"""Robust feature scaling as a ``pyspark.ml`` stage.

``(x - median) / (q75 - q25)`` per feature, where a zero range divides by 1
(MLlib's own RobustScaler neither centres by default nor keeps zero-range
features, and its quantiles do not interpolate). Quantiles interpolate
linearly between order statistics at position ``(n - 1) * q``.

With ``relativeError = 0`` the quantiles are exact, found in three passes that
spread each feature's values over many tasks. A small positive
``relativeError`` takes one pass with the ``percentile_approx`` sketch instead.
The fitted statistics are stored as parameters, so the stage saves and loads
with a pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.operators.ordering import exact_quantiles

QUANTILES = (0.25, 0.5, 0.75)


class _ScalerParams(HasInputCols):
    relativeError = Param(Params._dummy(), "relativeError",
                          "0 for exact quantiles, else the rank error of the approximate ones",
                          typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(relativeError=0.0)


class RobustScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits medians and inter-quartile ranges of ``inputCols``."""

    @keyword_only
    def __init__(self, *, inputCols=None, relativeError=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RobustScalerModel":
        cols = self.getInputCols()
        err = self.getOrDefault(self.relativeError)
        if err > 0:
            accuracy = int(max(1.0 / err, 1))
            row = dataset.agg(*[F.percentile_approx(F.col(c).cast("double"), list(QUANTILES), accuracy).alias(c) for c in cols]).first()
        else:
            row = exact_quantiles(dataset, cols, QUANTILES)
        medians, ranges = [], []
        for c in cols:
            q = row[c] or [0.0, 0.0, 0.0]
            lo, mid, hi = (float(v) for v in q)
            span = hi - lo
            medians.append(mid)
            ranges.append(span if span != 0 else 1.0)
        model = RobustScalerModel(inputCols=cols, medians=medians, ranges=ranges)
        return self._copyValues(model)


class RobustScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column by its scaled double value."""

    medians = Param(Params._dummy(), "medians", "fitted medians", typeConverter=TypeConverters.toListFloat)
    ranges = Param(Params._dummy(), "ranges", "fitted ranges (1 where zero)",
                   typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, medians=None, ranges=None, relativeError=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def statistics(self) -> dict[str, tuple[float, float]]:
        return dict(zip(self.getInputCols(), zip(self.getOrDefault(self.medians),
                                                 self.getOrDefault(self.ranges))))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = self.statistics()
        cols = []
        for name in dataset.columns:
            if name in stats:
                med, rng = stats[name]
                cols.append(((F.col(name).cast("double") - F.lit(med)) / F.lit(rng)).alias(name))
            else:
                cols.append(F.col(name))
        return dataset.select(*cols)
