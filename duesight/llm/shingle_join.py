"""Similar texts by the Jaccard similarity of their word shingles.

Texts and shingles form a sparse incidence matrix. Its product with its own
transpose holds the number of shingles that each two texts share. Only products
that can reach the least similarity are computed:

* Equal sets of shingles are one row. The matrix is cut into blocks of columns,
  which count the rows of each shingle; a shingle of one row can't be shared, and
  a row with too few shared ones is dropped.
* Columns are ordered from rare to common. Two similar rows meet in the block of
  each row's rarest columns, which is multiplied first. The overlap so far, plus
  what the rows' sizes leave room for, must reach the overlap that their sizes
  demand. The remaining columns are counted for the pairs that pass.
* Many rows in one column may all be versions of one text. They are first compared
  with a single row per column, and pairs that are connected already are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.components import connected_components
from duesight.llm.stages import written
from duesight.llm.word_arrays import find_words, seeds, text_slices

#: Shingles whose columns one task counts.
BLOCK_ENTRIES = 2_000_000

#: Shingles packed together on their way to the column blocks.
PACK_ENTRIES = 1_000_000

#: Rows beyond which a column's exact size no longer matters for its place in the order.
COMMON = 1 << 15

#: Columns with more rows are reduced by comparisons with one row first.
LARGE_COLUMN = 64

_PACKED = "block int, signatures binary, sizes binary, counts binary, shingles binary"


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a null-free string array.

    Returns the 64-bit hashes of all sets one after another, each set's size, and
    its signature, a hash that depends on the set alone. A text of fewer than ``n``
    words is one shingle, and one without words has none. A-Z are lower-cased.
    """
    words = find_words(texts)
    hashes, counts = words.hashes(lower=True), np.diff(words.first)
    shingles, first = words.sequences(hashes, n)
    parts, owners = [shingles], [np.repeat(np.arange(len(counts)), np.diff(first))]
    for k, mark in zip(range(1, n), seeds(n, 5)):
        short = np.flatnonzero(counts == k)
        if len(short):
            runs, first = words.sequences(hashes, k)
            parts.append(runs[first[short]] * mark)
            owners.append(short)
    shingle, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (np.diff(owner) != 0) | (shingle[1:] != shingle[:-1])
    shingle, owner = shingle[new], owner[new]
    sizes = np.bincount(owner, minlength=len(counts))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingle)))
    ends = np.cumsum(sizes)
    return shingle, sizes, sums[ends] - sums[ends - sizes]


def text_signatures(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """The id column, ``n_shingles`` and ``signature`` of every row; null for no shingles."""
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text_column):
                _, sizes, signatures = shingle_sets(texts, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(id_column), pa.array(sizes, pa.int64()), pa.array(signatures.view(np.int64), mask=sizes == 0)],
                    [id_column, "n_shingles", "signature"])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_shingles bigint, signature bigint")


def shared_columns(docs: DataFrame, blocks: int, shingle_words: int, text_column: str) -> DataFrame:
    """Matrix entries in columns of two rows or more.

    Returns ``signature`` and ``n`` (size) of the row, ``shingle``, and ``rows``, the
    number of rows that hold it, at most ``COMMON``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, entries = [], 0
            for _, texts in text_slices(batch, text_column):
                held.append(shingle_sets(texts, shingle_words))
                entries += len(held[-1][0])
                if entries > PACK_ENTRIES:
                    yield packed(held)
                    held, entries = [], 0
            if entries:
                yield packed(held)

    def packed(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        shingle, size, signature = (np.concatenate(c) for c in zip(*held))
        once = np.zeros(len(size), bool)
        once[np.unique(signature, return_index=True)[1]] = True  # equal sets are one row
        owner = np.repeat(np.arange(len(size)), size)
        shingle, owner = shingle[once[owner]], owner[once[owner]]
        block = ((shingle >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(block * len(size) + owner, kind="stable")
        shingle, owner, block = shingle[order], owner[order], block[order]
        rows = []
        for part in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1):
            own, count = np.unique(owner[part], return_counts=True)
            rows.append((int(block[part[0]]), signature[own].tobytes(), size[own].astype(np.uint32).tobytes(),
                         count.astype(np.uint32).tobytes(), shingle[part].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
            ["block", "signatures", "sizes", "counts", "shingles"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.empty(0, np.uint64)
        held, entries, limit = [], 0, 2 * BLOCK_ENTRIES
        for batch in batches:
            for row in range(batch.num_rows):
                signature, size, counts, shingle = (np.frombuffer(batch.column(k)[row].as_buffer(), t) for k, t in
                                                    enumerate((np.uint64, np.uint32, np.uint32, np.uint64), 1))
                held.append((np.repeat(signature, counts), np.repeat(size, counts), shingle))
                entries += len(shingle)
                if entries > limit:
                    # Entries of common columns go out at once, so they never fill the memory.
                    common, out, rest = settled(held, common, False)
                    yield from out
                    held, entries = [rest], len(rest[0])
                    limit = max(limit, 2 * entries)
        if entries:
            yield from settled(held, common, True)[1]

    def settled(held: list, common: np.ndarray, last: bool) -> tuple[np.ndarray, list[pa.RecordBatch], tuple]:
        signature, size, shingle = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((signature, shingle))
        signature, size, shingle = signature[order], size[order], shingle[order]
        new = np.ones(len(shingle), bool)  # equal rows may come from several batches
        new[1:] = (shingle[1:] != shingle[:-1]) | (signature[1:] != signature[:-1])
        signature, size, shingle = signature[new], size[new], shingle[new]
        begin = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        rows = np.diff(np.append(begin, len(shingle)))
        known = np.isin(shingle[begin], common)
        common = np.concatenate((common, shingle[begin[~known & (rows >= COMMON)]]))
        rows = np.repeat(np.where(known, COMMON, np.minimum(rows, COMMON)), rows)
        ready = rows > 1 if last else rows >= COMMON
        columns = (signature[ready].view(np.int64), size[ready].astype(np.int32), shingle[ready].view(np.int64), rows[ready].astype(np.int32))
        out = [pa.RecordBatch.from_arrays([pa.array(c[k : k + 100_000]) for c in columns], ["signature", "n", "shingle", "rows"])
               for k in range(0, len(columns[0]), 100_000)]
        return common, out, (signature[~ready], size[~ready], shingle[~ready])

    return (docs.select(text_column).mapInArrow(pack, _PACKED).repartition(blocks, "block")
            .mapInArrow(count, "signature bigint, n int, shingle bigint, rows int"))


def _demanded(a: Column, b: Column, percent: int) -> Column:
    """Least overlap of similar rows of ``a`` and ``b`` shingles: ceil(p (a + b) / (100 + p))."""
    return F.ceil(percent * (a + b) / F.lit(100.0 + percent) - 1e-9)


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two rows that share a column may be similar if it is their first."""
    a, b = F.col(f"{x}.n"), F.col(f"{y}.n")
    return F.least(a - F.col(f"{x}.place"), b - F.col(f"{y}.place")) >= _demanded(a, b, percent)


def _confirmed(pairs: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose rows share enough of all their columns."""
    x, y = (matrix.select(F.col("signature").alias(c), F.col("n").alias(f"n_{c}"), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.select("a", "b").join(x, "a").join(y, "b")
            .where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b"))


def similar_rows(matrix: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every row linked to another.

    ``matrix`` has ``signature``, ``n`` and ``shingles``, its shared columns from rare
    to common. All others come first in the order, as they have one row each.
    """
    spark = matrix.sparkSession
    alone = F.col("n") - F.size("shingles")
    least = F.ceil(percent * F.col("n") / F.lit(100.0) - 1e-9).cast("int")
    cells = written(matrix.select("signature", "n", alone.alias("alone"), F.posexplode(
        F.slice("shingles", F.lit(1), F.col("n") - least + 1 - alone)).alias("k", "shingle"))
        .select(F.col("signature").alias("node"), "n", (F.col("alone") + F.col("k")).alias("place"), "shingle"), "rare_cells")
    links, labels = None, spark.createDataFrame([], "node bigint, component bigint")
    pivot_round = 0
    while True:
        # Versions of a text are closest to the one with the fewest shingles of its own. Every other round is random.
        typical = F.struct((F.col("place") * (1 - pivot_round % 2)).alias("place"), F.xxhash64("node", F.lit(pivot_round)).alias("chance"))
        named = written(cells.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component"), "named_cells")
        columns = written(named.groupBy("shingle").agg(
            F.count(F.lit(1)).alias("rows"), F.min("label").alias("low"), F.max("label").alias("high"),
            F.min_by(F.struct("node", "n", "place", "label", typical.alias("order")), typical).alias("pivot"))
            .where("low <> high"), "open_columns")
        large = columns.where(F.col("rows") > LARGE_COLUMN)
        # One comparison per row and round: with the first of its columns' pivots.
        proposed = (named.alias("x").join(large.select("shingle", "pivot.*").alias("y"), "shingle")
                    .where((F.col("x.label") != F.col("y.label")) & _possible("x", "y", percent))
                    .groupBy(F.col("x.node").alias("a"))
                    .agg(F.min_by("y.node", "y.order").alias("b")))
        proposed = written(proposed, "pivot_pairs")
        found = written(_confirmed(proposed, matrix, percent), "pivot_links")
        new, tried = found.count(), proposed.count()
        if new:
            links = found if links is None else links.unionByName(found)
            labels = connected_components(links)
        if 10 * new <= tried:  # most of what is left isn't similar: compare it pair by pair
            break
        pivot_round += 1
    if new:
        named = written(cells.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component"), "named_cells")
    found = written(_confirmed(_products(named, percent), matrix, percent), "links")
    return connected_components(found if links is None else links.unionByName(found))


def _products(named: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows with different labels that may be similar by their rare columns.

    A column's place bounds what two rows can share from it on. So the smaller row
    of a similar pair holds their first shared column as early as a pair of its own
    size needs it; other cells are only compared with smaller rows. In each column
    the rows of the most frequent label are never compared with each other.
    """
    usual = (named.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("shingle").agg(F.max_by("label", F.struct("rows", "label")).alias("usual"), F.count(F.lit(1)).alias("labels"))
             .where("labels > 1").select("shingle", "usual"))
    marked = written(named.join(usual, "shingle").withColumn("usual", F.col("label") == F.col("usual")), "mixed_cells")
    small = marked.where(F.col("n") - F.col("place") >= _demanded(F.col("n"), F.col("n"), percent))
    # Group 0 of the larger rows is all of them, group 1 those without the usual label.
    x = small.withColumn("part", F.when(F.col("usual"), 1).otherwise(0)).alias("x")
    y = marked.withColumn("part", F.explode(F.when(F.col("usual"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))).alias("y")
    a, b = F.col("x.node"), F.col("y.node")
    size_a, size_b = F.col("x.n"), F.col("y.n")
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.label") != F.col("y.label"))
                 & ((size_a < size_b) | ((size_a == size_b) & (a < b))) & _possible("x", "y", percent))
    left = F.least(size_a - F.col("x.place"), size_b - F.col("y.place"))
    # What the rows may share from their last column here on is bounded by the smaller remainder.
    return (met.select(a.alias("a"), b.alias("b"), left.alias("left"), _demanded(size_a, size_b, percent).alias("demanded"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.min("left").alias("left"), F.first("demanded").alias("demanded"))
            .where("shared - 1 + left >= demanded").select("a", "b"))


def similar_text_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """The group of similar texts of every row.

    Two texts are linked if the intersection of their sets of ``shingle_words``-word
    shingles has at least ``percent`` hundredths of the union's size. Returns one
    row per row of ``docs``: the id column, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id reachable over links. Texts are split at
    ASCII white space, and shingles are compared by 64-bit hashes.

    Null texts and texts without words have no shingles and are linked with
    nothing. Equal texts are always linked. Repeated rows are kept; rows without an
    id take part, but their id names no group. Other columns are ignored, and an
    empty table gives an empty table.
    """
    marked = written(text_signatures(docs, shingle_words, id_column, text_column), "text_signatures")
    entries = marked.agg(F.sum("n_shingles")).first()[0] or 0
    shared = written(shared_columns(docs, entries // BLOCK_ENTRIES + 8, shingle_words, text_column), "shared_columns")
    matrix = written(shared.groupBy("signature", "n").agg(F.sort_array(F.collect_list(F.struct("rows", "shingle"))).alias("columns"))
                     .where(100 * F.size("columns") >= percent * F.col("n"))
                     .select("signature", "n", F.col("columns.shingle").alias("shingles")), "matrix")
    groups = similar_rows(matrix, percent).withColumnRenamed("node", "signature")
    sets = (marked.where("signature is not null").groupBy("signature").agg(F.min(id_column).alias("id"))
            .join(groups, "signature", "left").withColumn("component", F.coalesce("component", "signature")))
    sets = written(sets, "text_sets")
    smallest = sets.groupBy("component").agg(F.min("id").alias("component_id"))
    named = written(sets.join(smallest, "component").select("signature", "component_id"), "text_groups")
    return marked.join(named, "signature", "left").select(
        id_column, "n_shingles", F.when(F.col("signature").isNull(), F.col(id_column)).otherwise(F.col("component_id")).alias("component_id"))
