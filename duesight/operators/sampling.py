"""Seeded, partition-independent sampling: holdouts, k-folds, undersampling
and class weights.

Every row gets a **hash rank**: a 60-bit integer from the MD5 of the seed, the
repeat number and the row key. Orders by it are the same however the data is
partitioned. Exact split sizes need each row's position in that order within
its label. A window over a whole label would put half the data in one task,
so rows are spread over hash buckets: positions are numbered within
``(label, bucket)`` and shifted by the counts of the earlier buckets. The
bucket-count table has ``labels x buckets`` rows, a size known in advance, and
is the only thing that reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
# Few enough for a small table of counts, many enough that a bucket of 10^11
# rows has some three million. The order of rows doesn't depend on the number.
DEFAULT_BUCKETS = 1 << 15
HASH_BITS = 60


def hash_rank(seed: int, repeat: Column | int, key_cols: Sequence[str]) -> Column:
    """A uniform 60-bit integer from the seed, the repeat and the row key."""
    rep = repeat if isinstance(repeat, Column) else F.lit(int(repeat))
    text = F.concat_ws("|", F.lit(str(seed)), rep.cast("string"),
                       *[F.col(c).cast("string") for c in key_cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def rank_within(df: DataFrame, group_cols: Sequence[str], seed: int, key_cols: Sequence[str],
                repeat: Column | int = 0, rank_col: str = "_rank",
                buckets: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within ``group_cols`` in hash order,
    plus ``_group_rows`` (the size of its group)."""
    df = df.withColumn("_h", hash_rank(seed, repeat, key_cols))
    if buckets is None:
        buckets = DEFAULT_BUCKETS
    shift = HASH_BITS - int(math.log2(buckets))
    df = df.withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = df.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    # labels x buckets rows at most: a bounded table, broadcast back.
    w_cum = Window.partitionBy(*group_cols).orderBy("_b")
    offsets = counts.select(
        *group_cols, "_b",
        (F.sum("_bn").over(w_cum) - F.col("_bn")).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*group_cols)).alias("_group_rows"))
    w_in = Window.partitionBy(*group_cols, "_b").orderBy("_h", *key_cols)
    ranked = df.withColumn("_rn", F.row_number().over(w_in) - 1)
    joined = ranked.join(F.broadcast(offsets), [*group_cols, "_b"])
    return (joined.withColumn(rank_col, F.col("_off") + F.col("_rn"))
            .drop("_h", "_b", "_rn", "_off"))


def holdout_sizes(class_rows: dict, train_size: float = 0.9) -> dict:
    """Held-out rows per class: ``n - floor(train_size * n)`` in total.

    Each class gets its own share rounded down, and the largest remainders are
    rounded up until the total is met, so no class is off by more than one row.
    """
    n = sum(class_rows.values())
    total = n - int(math.floor(round(train_size * n, 6)))
    exact = {c: round(k - train_size * k, 6) for c, k in class_rows.items()}
    base = {c: int(math.floor(v)) for c, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - base[c]), -class_rows[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_holdout(df: DataFrame, key_cols: Sequence[str], label_col: str = "Label",
                       group_cols: Sequence[str] = (), train_size: float = 0.9,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Add boolean ``Holdout``: a seeded split keeping each class's share."""
    groups = [*group_cols, label_col]
    class_rows = {tuple(r[:-1]): r[-1] for r in
                  df.groupBy(*groups).count().collect()}
    sizes = {}
    for g in {k[:-1] for k in class_rows}:
        per = {k[-1]: v for k, v in class_rows.items() if k[:-1] == g}
        for label, h in holdout_sizes(per, train_size).items():
            sizes[(*g, label)] = h
    spark = df.sparkSession
    size_df = spark.createDataFrame([(*k, v) for k, v in sizes.items()],
                                    [*groups, "_hold"]) if sizes else None
    ranked = rank_within(df, groups, seed, key_cols)
    if size_df is None:
        return ranked.withColumn("Holdout", F.lit(False)).drop("_rank", "_group_rows")
    size_df = _align_types(size_df, df, groups)
    out = ranked.join(F.broadcast(size_df), groups).withColumn("Holdout", F.col("_rank") < F.col("_hold"))
    return out.drop("_rank", "_group_rows", "_hold")


def shuffle_holdout(df: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str] = (),
                    train_size: float = 0.9, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add boolean ``Holdout`` for exactly ``n - floor(train_size * n)`` rows."""
    ranked = rank_within(df.withColumn("_all", F.lit(0)), [*group_cols, "_all"], seed, key_cols)
    hold = F.col("_group_rows") - F.floor(F.lit(train_size) * F.col("_group_rows"))
    return (ranked.withColumn("Holdout", F.col("_rank") < hold)
            .drop("_rank", "_group_rows", "_all"))


def repeated_kfold(df: DataFrame, key_cols: Sequence[str], n_splits: int = 10,
                   n_repeats: int = 3, label_col: str | None = None,
                   group_cols: Sequence[str] = (), seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per (row, ``Repeat``) with ``Fold`` in 0..n_splits-1.

    Within a repeat (and label, when ``label_col`` is given) rows are dealt to
    folds in hash order, so fold sizes differ by at most one.
    """
    rep = df.withColumn("Repeat", F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))))
    groups = [*group_cols, "Repeat"] + ([label_col] if label_col else [])
    ranked = rank_within(rep, groups, seed, key_cols, repeat=F.col("Repeat"))
    return (ranked.withColumn("Fold", (F.col("_rank") % n_splits).cast("int"))
            .drop("_rank", "_group_rows"))


def balanced_class_weights(df: DataFrame, label_col: str = "Label",
                           group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and class: ``Rows`` and ``Weight = n / (k * Rows)``."""
    counts = df.groupBy(*group_cols, label_col).agg(F.count(F.lit(1)).alias("Rows"))
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    return counts.select(
        *group_cols, label_col, "Rows",
        (F.sum("Rows").over(w).cast("double") / (F.count(F.lit(1)).over(w) * F.col("Rows")))
        .alias("Weight"))


def with_class_weights(df: DataFrame, label_col: str = "Label", weight_col: str = "weight") -> DataFrame:
    """Attach balanced class weights; the weight table has one row per class."""
    weights = balanced_class_weights(df, label_col).select(label_col, F.col("Weight").alias(weight_col))
    return df.join(F.broadcast(weights), label_col)


def undersample_sizes(class_rows: dict, ratio: float) -> dict:
    """Keep the minority class (label 1 on a tie) and ``floor(m / ratio)``
    majority rows, never more than the majority has."""
    if len(class_rows) < 2:
        return dict(class_rows)
    minority = min(class_rows, key=lambda c: (class_rows[c], -c))
    m = class_rows[minority]
    return {c: (k if c == minority else min(int(math.floor(m / ratio)), k))
            for c, k in class_rows.items()}


def random_undersample(df: DataFrame, key_cols: Sequence[str], ratio: float = 0.75,
                       label_col: str = "Label", group_cols: Sequence[str] = (),
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows kept by undersampling the majority class to ``minority / ratio``.

    A row's hash alone tells whether it stays, but for the last bucket of each
    class, so the table is neither shuffled nor sorted.
    """
    groups = [*group_cols, label_col]
    shift = HASH_BITS - int(math.log2(DEFAULT_BUCKETS))
    ranked = df.withColumn("_h", hash_rank(seed, 0, key_cols)).withColumn("_b", F.shiftright("_h", shift))
    counts = ranked.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_bn")).persist()
    class_rows = {tuple(r[:-1]): r[-1] for r in counts.groupBy(*groups).agg(F.sum("_bn")).collect()}
    keep = {}
    for g in {k[:-1] for k in class_rows}:
        per = {k[-1]: v for k, v in class_rows.items() if k[:-1] == g}
        for label, v in undersample_sizes(per, ratio).items():
            keep[(*g, label)] = v
    if not keep:
        counts.unpersist()
        return df
    size_df = _align_types(df.sparkSession.createDataFrame(
        [(*k, v) for k, v in keep.items()], [*groups, "_keep"]), df, groups)
    # Buckets before the last one stay whole; only that one's rows need an order.
    before = F.sum("_bn").over(Window.partitionBy(*groups).orderBy("_b")) - F.col("_bn")
    last = (counts.withColumn("_off", before).join(F.broadcast(size_df), groups).where("_off < _keep")
            .groupBy(*groups).agg(F.max("_b").alias("_last"), F.max_by(F.col("_keep") - F.col("_off"), "_b").alias("_left")).collect())
    counts.unpersist()
    if not last:
        return df.limit(0)
    edges = _align_types(df.sparkSession.createDataFrame(last, [*groups, "_last", "_left"]), df, groups)
    placed = ranked.join(F.broadcast(edges), groups)
    order = Window.partitionBy(*groups).orderBy("_h", *key_cols)
    cut = placed.where("_b = _last").withColumn("_rn", F.row_number().over(order)).where("_rn <= _left")
    columns = [*groups, *(c for c in df.columns if c not in groups)]
    return placed.where("_b < _last").select(*columns).unionByName(cut.select(*columns))


def _align_types(small: DataFrame, like: DataFrame, cols: Sequence[str]) -> DataFrame:
    return small.select(*[F.col(c).cast(like.schema[c].dataType).alias(c) if c in cols else F.col(c)
                          for c in small.columns])
