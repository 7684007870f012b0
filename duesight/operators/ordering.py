"""Running sums and exact quantiles over groups too large for one task.

A window that orders a whole group sorts it in a single task. Here the rows are
dealt out by ranges of the order instead, so each task sums one range and the
few totals of the ranges before it are added afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesight.session import work_path

#: Rank error of the sketch that brackets exact quantiles is one part in this many.
SKETCH_ACCURACY = 10_000


def totals_below(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_below``: the sum of ``value`` over the group's rows of lower ``order``.

    ``df`` has one row per ``keys`` and ``order``, none of them null, so equal
    orders are counted together beforehand. The dealt-out rows are written once
    to the shared work folder, which fixes the ranges for the steps after it.
    """
    path = work_path(df.sparkSession, "ordered_groups", fresh=True)
    df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = df.sparkSession.read.parquet(path)
    ranges = dealt.groupBy(*keys, "_range").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    # One row per group and range, so this window stays small.
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*keys, "_range", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"{v}_below") for v in values])
    return (summed.join(starts, [*keys, "_range"])
            .select(*df.columns, *[(F.col(f"{v}_below") + F.col(f"_{v}")).alias(f"{v}_below") for v in values]))


def _brackets(sketched: Sequence[float]) -> list[tuple[float, float]]:
    """Pairs of low and high values, ascending, overlapping ones merged."""
    merged: list[tuple[float, float]] = []
    for low, high in sorted(zip(sketched[::2], sketched[1::2])):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


def _counted_values(df: DataFrame, brackets: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """How often each value occurs, as ``name``, ``value`` and ``n``; other columns and nulls are left out.

    A value outside its column's brackets counts as the nearest bracket end below it,
    or as the lowest end. The order of values is kept, so a quantile inside a bracket
    doesn't move. Tasks count before rows are shuffled, so a value may have several rows.
    """
    ends = {c: np.array(pairs, np.float64).ravel() for c, pairs in brackets.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outside = {c: np.zeros(len(e) + 1, np.int64) for c, e in ends.items()}
        for batch in batches:
            for k, (c, e) in enumerate(ends.items()):
                values = batch.column(k).drop_null().to_numpy(zero_copy_only=False)
                place = np.searchsorted(e, values, side="right")  # odd inside a bracket
                outside[c] += np.bincount(place, minlength=len(e) + 1)
                inside, n = np.unique(values[place % 2 == 1], return_counts=True)
                if len(n):
                    yield rows(c, inside, n)
        for c, e in ends.items():
            yield rows(c, np.append(e[0], e[1::2]), outside[c][::2])

    def rows(name: str, values: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(values), pa.array(n)], ["name", "value", "n"])

    return (df.select(*[F.col(c).cast("double").alias(c) for c in ends])
            .mapInArrow(count, "name string, value double, n bigint").where("n > 0"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float] | None]:
    """Quantiles of numeric columns, interpolated at position ``(n - 1) * p``.

    A bounded sketch brackets each quantile. All values outside the brackets are
    then counted as one per gap, and only the values inside, well under one in a
    hundred, are put in order, spread over ranges. Nulls don't count; a column
    without values gives None.
    """
    values = {c: F.col(c).cast("double") for c in columns}
    counted = df.agg(*[F.count(v).alias(c) for c, v in values.items()]).first()
    sizes = {c: counted[c] for c in columns if counted[c]}
    if not sizes:
        return dict.fromkeys(columns)
    sketches = []
    for c, n in sizes.items():
        slack = 2 / SKETCH_ACCURACY + 4 / n
        ends = [min(1.0, max(0.0, p + side)) for p in probabilities for side in (-slack, slack)]
        sketches.append(F.percentile_approx(values[c], ends, SKETCH_ACCURACY).alias(c))
    sketched = df.agg(*sketches).first()
    counts = _counted_values(df, {c: _brackets(sketched[c]) for c in sizes}).groupBy("name", "value").agg(F.sum("n").alias("n"))
    positions = {(c, p): (n - 1) * p for c, n in sizes.items() for p in probabilities}
    ranks = sorted({(c, rank) for (c, _), at in positions.items() for rank in (math.floor(at), math.ceil(at))})
    wanted = df.sparkSession.createDataFrame(ranks, "name string, rank bigint")
    placed = totals_below(counts, ["name"], "value", ["n"])
    found = {(r["name"], r["rank"]): r["value"] for r in
             placed.join(F.broadcast(wanted), "name")  # two ranks per column and quantile
             .where("rank >= n_below and rank < n_below + n").select("name", "rank", "value").collect()}

    def interpolated(c: str, p: float) -> float:
        at = positions[c, p]
        low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
        return low + (high - low) * (at - math.floor(at))

    return {c: [interpolated(c, p) for p in probabilities] if c in sizes else None for c in columns}
