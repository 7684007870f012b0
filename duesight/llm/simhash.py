"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; texts whose fingerprints differ in a few bits count
as near copies. Fingerprints are embedded as the numbers of set bits in 16
segments of 4 bits. The Manhattan distance of two such vectors never exceeds
the number of differing bits, so a range join on the grid of vectors finds every
pair, and the exact distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.llm.components import connected_components
from duesight.llm.stages import written

SEGMENTS = 16
_LOWEST_BITS = 0x1111111111111111


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    Words are split at ASCII white space and A-Z lower-cased. A bit is set if it
    is set in over half the shingles' XXH64 values (seed 42), repeats included. A
    text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs)), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` (bigint) of every row of ``docs``."""
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id_column, "fingerprint"])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, fingerprint bigint")


def _segment_counts(value: Column) -> Column:
    """Set bits of each 4-bit segment, in that segment's own 4 bits."""
    bits = [F.shiftrightunsigned(value, k).bitwiseAND(F.lit(_LOWEST_BITS)) for k in range(4)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of different fingerprints at most ``max_bits`` (1 or 2) bits apart.

    ``distinct`` has one row per ``fingerprint`` with a bigint ``node``. Returns
    ``a`` and ``b``, the nodes of each pair, once per pair.

    Vectors at distance 2 or less share a grid cell within distance 1 of both.
    So each fingerprint enters its own cell and the up to 32 next to it. Pairs
    with the same vector meet in their own cell only.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    own = _segment_counts(F.col("fingerprint"))
    cells = [F.col("own")]
    for k in range(SEGMENTS):
        count = F.shiftright("own", 4 * k).bitwiseAND(F.lit(7))
        cells += [F.when(count > 0, F.col("own") - F.lit(1 << 4 * k)), F.when(count < 4, F.col("own") + F.lit(1 << 4 * k))]
    spread = (distinct.select("fingerprint", "node", own.alias("own"))
              .select("fingerprint", "node", F.explode(F.array(*cells)).alias("cell")).where("cell is not null"))
    x, y = spread.alias("x"), spread.alias("y")
    x_own, y_own = _segment_counts(F.col("x.fingerprint")), _segment_counts(F.col("y.fingerprint"))
    return (x.join(y.hint("merge"), (F.col("x.cell") == F.col("y.cell")) & (F.col("x.fingerprint") < F.col("y.fingerprint"))
                   & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits)
                   & ((x_own != y_own) | (F.col("x.cell") == x_own)))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def _smallest_keys(marked: DataFrame, key: str, max_bits: int) -> DataFrame:
    """For every ``fingerprint``, the smallest non-null ``key`` of its group, as ``first``.

    Joins of fingerprints merge, as these tables grow with the texts and must not pass through the driver.
    """
    distinct = written(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct_fingerprints")
    merging = distinct.hint("merge")
    links = linked_fingerprints(distinct.withColumn("node", F.col("fingerprint")), max_bits)
    linked = written(connected_components(links).withColumnRenamed("node", "fingerprint").join(merging, "fingerprint"), "linked_fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first").alias("shared"))
    shared = linked.join(smallest.hint("merge"), "component").select("fingerprint", "shared")
    return merging.join(shared, "fingerprint", "left").select("fingerprint", F.coalesce("shared", "first").alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has a bigint ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` linked to it over any number of
    steps. Texts without words share fingerprint 0 and so one group. Every row,
    repeated or without an id, has a result row; a group without any id has a
    null ``component_id``. An empty table gives an empty table.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = written(_smallest_keys(marked, "doc_id", max_bits), "groups")
    return marked.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest ``doc_id``.

    Rows without an id come last. If an id repeats in a group, the text's hash
    decides, and any one of rows with equal id and text stays.
    """
    key = f"{max(docs.columns, key=len)}_key"  # no column's name
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("unknown"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                                          F.xxhash64("text").alias("text")))
    marked = written(fingerprints(keyed, shingle_words, key), "fingerprints")
    kept = written(_smallest_keys(marked, key, max_bits).select(F.col("first").alias(key)).distinct(), "kept_documents")
    # The join has already brought rows of a key together in order.
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    number = f"{key}_copy"
    return keyed.join(kept.hint("merge"), key, "left_semi").withColumn(number, copy).where(F.col(number) == 1).select(*(F.col(f"`{c}`") for c in docs.columns))
