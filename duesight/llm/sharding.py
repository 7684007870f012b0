"""Shards of near-equal size over fixed virtual slots.

Records are hashed into thousands of slots. A small versioned table maps slots to
shards; balancing edits that table and moves whole slots, never single records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duesight.llm.stages import written

SLOTS = 8192


def first_slot_map(slots: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: slots dealt out by number, whatever they hold."""
    return slots.select("virtual_slot", F.pmod("virtual_slot", F.lit(shards)).cast("int").alias("shard"), F.lit(1).alias("version"))


def rebalanced(slot_map: DataFrame, slots: DataFrame, shards: int) -> DataFrame:
    """The map's next version, with near-equal bytes in each shard.

    ``slots`` holds ``virtual_slot`` and ``bytes``. A shard keeps its largest slots
    up to the mean load. The others move, largest first, each to the shard with
    the least load. Slots new to the map move too. The work is bounded by the
    fixed number of slots.
    """
    mean = F.sum("bytes").over(Window.partitionBy()) / shards
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    placed = (slots.join(slot_map, "virtual_slot", "left")
              .withColumn("mean", mean).withColumn("load", F.sum("bytes").over(by_size))
              .withColumn("stays", F.coalesce((F.col("load") <= F.col("mean")) & (F.col("shard") < shards), F.lit(False))))
    loads = F.array(*(F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == k), F.col("bytes"))), F.lit(0)) for k in range(shards)))
    moving = F.array_sort(F.collect_list(F.when(~F.col("stays"), F.struct((-F.col("bytes")).alias("minus"), "virtual_slot"))))
    gathered = placed.agg(loads.alias("loads"), moving.alias("moving"), (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("next"))
    moved = gathered.selectExpr("next", """explode(aggregate(moving,
        named_struct('loads', loads, 'done', cast(array() as array<struct<virtual_slot: bigint, shard: int>>)),
        (s, x) -> transform(array(cast(array_position(s.loads, array_min(s.loads)) - 1 as int)), k -> named_struct(
            'loads', transform(s.loads, (load, i) -> if(i = k, load - x.minus, load)),
            'done', concat(s.done, array(named_struct('virtual_slot', x.virtual_slot, 'shard', k)))))[0],
        s -> s.done)) as put""").select("put.virtual_slot", "put.shard", F.col("next").alias("version"))
    versions = gathered.select("next")
    stayed = placed.where("stays").select("virtual_slot", "shard").crossJoin(F.broadcast(versions)).select("virtual_slot", "shard", F.col("next").alias("version"))
    return stayed.unionByName(moved)


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    Returns the id column, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``place``, the row's position in its shard,
    without gaps from 0. A null text counts as empty. Repeated rows get places of
    their own. An empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    sized = docs.select(id_column, (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    sized = written(sized.withColumn("virtual_slot", F.pmod(F.xxhash64(id_column, "text_crc32"), F.lit(SLOTS))), "sized")
    slots = written(sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "slots")
    first = written(first_slot_map(slots, shards), "slot_map")
    current = written(rebalanced(first, slots, shards), "slot_map")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.join(current, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy(id_column, "text_crc32")
    return (sized.withColumn("in_slot", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # at most one row per virtual slot
            .select(id_column, "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("in_slot")).alias("place")))
