"""Connected components of a link table, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.stages import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link.

    ``links`` holds pairs of bigint nodes in any order, repeats and self-links
    allowed; rows with a null are ignored. Returns ``node`` and ``component``,
    the smallest node that can be reached; without links the result is empty.

    Each round renames all nodes with a one-to-one hash and merges every node
    into the smallest of itself and its neighbours. Under random names the number
    of nodes falls by a constant factor a round, whatever the links' shape, and
    no step gathers a component in one task. Tables of nodes are joined by merging:
    their files are small for their rows, so Spark would send them through the driver.
    """
    edges = written(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                    .where("a is not null and b is not null"), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = written(labels.withColumn("label", F.col("node")), "labels")
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        both = both.select(F.xxhash64("e.a").alias("a"), F.xxhash64("e.b").alias("b"))
        merged = written(both.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "merged")
        labels = written(labels.select("node", F.xxhash64("label").alias("old")).join(merged.hint("merge"), "old", "left")
                         .select("node", F.coalesce("new", "old").alias("label")), "labels")
        to_a, to_b = (merged.select(F.col("old").alias(c), F.col("new").alias(f"{c}_new")).hint("merge") for c in "ab")
        edges = written(both.where("a < b").join(to_a, "a").join(to_b, "b").where("a_new <> b_new")
                        .select(F.least("a_new", "b_new").alias("a"), F.greatest("a_new", "b_new").alias("b"))
                        .distinct(), "links")
    smallest = written(labels.groupBy("label").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest.hint("merge"), "label").select("node", "component")
