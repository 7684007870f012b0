"""MinHash fingerprints of texts, and near copies found through them.

A text's shingles are its runs of five words. 64 universal hash functions order
the shingles, and the fingerprint keeps 8 bits of each function's smallest value.
Texts that share a part J of their shingles agree in about that part of the values.

Near copies meet where a band of their fingerprints agrees, and their shingles are
then compared. A text with many versions is compared with few of them: the rest
are near copies through the ones found. Of the pairs not yet connected, only those
with close longer fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.llm.components import connected_components
from duesight.llm.stages import written
from duesight.llm.word_arrays import find_words, seeds, text_slices

SHINGLE_WORDS = 5
FUNCTIONS = 64
#: Functions whose values must all agree for two texts to be compared.
BAND = 4
#: Texts whose shingles overlap by this much are near copies.
SIMILAR = 0.8
#: Values that the fingerprints of two near copies share at least; fewer have a chance of about 0.0002.
LEAST_EQUAL = 39
#: Texts of a band that all its others are compared with in a round.
PIVOTS = 4
#: Bound on the table that tells which texts may share a band before they are shuffled.
SLOTS = 1 << 22

#: Functions of the longer fingerprints, which tell close texts from near copies.
FINE_FUNCTIONS = 512
#: Values that the longer fingerprints of two near copies share at least; fewer have a chance of about 0.0002.
FINE_LEAST_EQUAL = 377

_FACTORS, _SHIFTS = seeds(FUNCTIONS, 20), seeds(FUNCTIONS, 21)
_FINE = seeds(FINE_FUNCTIONS, 22), seeds(FINE_FUNCTIONS, 23)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin; no text has none.

    A text of fewer words is one shingle.
    """
    words = find_words(texts)
    hashes = words.hashes()
    runs, offsets = words.sequences(hashes, SHINGLE_WORDS)
    short = np.flatnonzero(np.diff(offsets) == 0)
    if not len(short):
        return runs, offsets
    whole = [np.uint64(0)] * len(short)
    for k, text in enumerate(short.tolist()):
        for word in hashes[words.first[text] : words.first[text + 1]].tolist():
            whole[k] = np.uint64((int(whole[k]) * 0x9E3779B97F4A7C15 + word) & 0xFFFFFFFFFFFFFFFF)
    added = np.zeros(len(offsets), np.int64)
    added[short + 1] = 1
    return np.insert(runs, offsets[short], whole), offsets + np.cumsum(added)


def signatures(texts: pa.Array, factors: np.ndarray = _FACTORS, shifts: np.ndarray = _SHIFTS) -> np.ndarray:
    """The fingerprints of some null-free texts: a row of bytes a text, one byte for each function."""
    shingles, offsets = _shingles(texts)
    out = np.empty((len(texts), len(factors)), np.uint8)
    for k in range(len(factors) if len(texts) else 0):
        least = np.minimum.reduceat(shingles * factors[k] + shifts[k], offsets[:-1])
        # The top bits order the values; the ones below them tell shingles apart.
        out[:, k] = (least * _FACTORS[0]) >> np.uint64(56)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated shared part of the shingles, from 0 to 1, row by row."""
    equal = (a == b).mean(axis=-1)
    chance = 1 / 256
    return np.maximum(0.0, (equal - chance) / (1 - chance))


_COMPARED = ("doc_id bigint, node bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
             "near_edited double, near_next double")


def _compared(ids: list[int], nodes: list[int], texts: list[str], following: list[str]) -> list[list]:
    """Columns of ``_COMPARED`` for texts and the ones after them."""
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following)]
    own, changed, after = (signatures(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return [ids, nodes, [len(t) for t in texts], [sha256(e.encode()).digest() for e in edited], [s.tobytes() for s in own],
            [s.tobytes() for s in changed], likeness(own, changed).tolist(), likeness(own, after).tolist()]


def _node() -> Column:
    """A text's hash, which stands for all rows of that text."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("node")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Near copies by fingerprint, and how well fingerprints tell an edited text from an unrelated one.

    Each text is compared with the next one by ``doc_id`` (the last with the
    first), and with an edit of itself whose last quarter is replaced by the
    beginning of that next text. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited``, ``near_next`` and
    ``component_id``, the smallest id reachable over equal texts and near copies. Null
    texts count as empty; a single row is its own next one. Ids are integers.

    The rows are sorted in parts. The last text of a part needs the first of the
    next part; these few texts are written beside the results and matched after.
    """
    names = [c.split()[0] for c in _COMPARED.split(", ")]
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _node(), "text")
    parts = max(1, ordered.rdd.getNumPartitions())

    def rows(columns: list[list], part: int | None = None, edge: str | None = None, text: str | None = None) -> pa.RecordBatch:
        n = len(columns[0])
        kinds = [*[pa.int64()] * 3, *[pa.binary()] * 3, pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
        values = [*columns, *([None] * n for _ in range(len(names) - len(columns))), [part] * n, [edge] * n, [text] * n]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], [*names, "part", "edge", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            for piece, texts in text_slices(batch):
                ids, nodes, texts = piece.column(0).to_pylist(), piece.column(1).to_pylist(), texts.to_pylist()
                if last is None:
                    yield rows([[ids[0]]], part, "first", texts[0])
                else:
                    ids, nodes, texts = [last[0], *ids], [last[1], *nodes], [last[2], *texts]
                if len(ids) > 1:
                    yield rows(_compared(ids[:-1], nodes[:-1], texts[:-1], texts[1:]))
                last = ids[-1], nodes[-1], texts[-1]
        if last is not None:
            yield rows([[last[0]], [last[1]]], part, "last", last[2])

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield rows(_compared(*([batch.column(c)[k].as_py()] for c in range(4)))).select(names)

    found = written(ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
                    .mapInArrow(run, _COMPARED + ", part int, edge string, text string"), "fingerprints")
    # One row per part: the part whose first text follows its last one.
    nexts = found.where("edge = 'first'").selectExpr(
        "part", "coalesce(lead(part) over (order by part), min(part) over ()) as next_part")
    firsts = found.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    edges = (found.where("edge = 'last'").select("part", "doc_id", "node", "text").join(nexts, "part").join(firsts, "next_part")
             .select("doc_id", "node", "text", "following").mapInArrow(join_edges, _COMPARED))
    compared = found.where("edge is null").select(names).unionByName(edges)
    texts = written(compared.groupBy("node").agg(F.min("doc_id").alias("first"), F.first("fingerprint").alias("fingerprint")), "fingerprinted_texts")
    linked = near_copy_groups(texts, docs).hint("merge")
    named = written(texts.select("node", "first").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")), "named_texts")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest.hint("merge"), "component").select("node", "component_id")
    shown = [F.lower(F.hex(c)).alias(c) if c in ("edited_sha256", "fingerprint", "edited_fingerprint") else c for c in names if c != "node"]
    return compared.join(groups.hint("merge"), "node").select(*shown, "component_id")


def near_copy_groups(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every text that has a near copy.

    ``texts`` has one row per different text of ``docs``, with ``node`` and
    ``fingerprint``. Joins merge, as these tables grow with the texts.
    """
    starts = F.sequence(F.lit(0), F.lit(FUNCTIONS - 1), F.lit(BAND))
    keys = F.transform(starts, lambda k: F.xxhash64(k, F.substring(F.col("fingerprint"), k + 1, F.lit(BAND))))
    rows = F.count(F.lit(1)).over(Window.partitionBy("band"))
    cells = written(texts.select("node", F.posexplode(keys).alias("k", "band")).select("node", "k", "band", rows.alias("rows")).where("rows > 1")
                    .select("node", "k", "band", F.sum("rows").over(Window.partitionBy("node")).alias("met")), "shared_bands")
    slot = F.pmod("node", F.lit(SLOTS)).alias("slot")
    # Most texts share no band; a table of bounded size keeps them out of the shuffle.
    held = (docs.select(_node(), F.coalesce("text", F.lit("")).alias("text")).withColumn("slot", slot)
            .join(F.broadcast(cells.select(slot).distinct()), "slot", "left_semi").select("node", "text"))
    held = written(held.join(cells.select("node").distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"]), "shared_texts")
    labels, links, turn = docs.sparkSession.createDataFrame([], "node bigint, component bigint"), None, 0

    def named() -> DataFrame:
        return written(cells.join(labels.hint("merge"), "node", "left")
                       .select("node", "k", "band", "met", F.coalesce("component", "node").alias("label")), "named_bands")

    parts = F.transform(starts, lambda k: F.conv(F.hex(F.substring(F.col("fingerprint"), k + 1, F.lit(BAND))), 16, 10).cast("bigint"))
    whole = written(texts.join(cells.select("node").distinct().hint("merge"), "node", "left_semi").select("node", parts.alias("parts")), "whole_fingerprints")
    while True:
        current = named().join(whole.hint("merge"), "node")
        # The original of many versions shares bands with most of them. Every other round is random.
        chance = F.xxhash64("node", F.lit(turn))
        order = F.struct((F.col("met") * (turn % 2 - 1)).alias("met"), chance.alias("chance"))
        pivots = (current.groupBy("band", F.pmod(chance, F.lit(PIVOTS)).alias("share"))
                  .agg(F.min_by(F.struct("node", "label", "parts"), order).alias("pivot")).select("band", "pivot.*"))
        # One comparison per text and round, with the pivot whose fingerprint is closest.
        equal = _equal_values("x.parts", "y.parts")
        tried = written(current.alias("x").join(pivots.alias("y").hint("merge"), "band")
                        .where((F.col("x.label") != F.col("y.label")) & (equal >= LEAST_EQUAL))
                        .groupBy(F.col("x.node").alias("a")).agg(F.max_by("y.node", F.struct(equal, "y.node")).alias("b")), "pivot_pairs")
        found = written(_confirmed(tried, held).select("a", "b"), "pivot_links")
        new = found.count()
        links = found if links is None else links.unionByName(found)
        if new:
            labels = connected_components(links)
        if 10 * new <= tried.count():  # most of what is left isn't similar: compare it pair by pair
            break
        turn += 1
    current = named()
    usual = (current.groupBy("band", "label").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("band").agg(F.max_by("label", F.struct("rows", "label")).alias("usual"), F.count(F.lit(1)).alias("labels"))
             .where("labels > 1").select("band", "usual"))
    mixed = written(current.join(usual.hint("merge"), "band").select("node", "k", "band", "label", (F.col("label") == F.col("usual")).alias("usual")), "mixed_bands")
    fine = written(held.join(mixed.select("node").distinct().hint("merge"), "node", "left_semi")
                   .mapInArrow(_fine_fingerprints, "node bigint, fine array<bigint>"), "fine_fingerprints")
    sides = mixed.join(whole.hint("merge"), "node").join(fine.hint("merge"), "node")
    # Texts of a band's most frequent label are connected already and never meet each other.
    # Two texts are paired in the first band that they share, if both fingerprints are close.
    first = F.array_position(F.zip_with("x.parts", "y.parts", lambda own, other: own == other), True) - 1
    rest = (sides.where("not usual").alias("x").join(sides.alias("y").hint("merge"), "band")
            .where((F.col("x.label") != F.col("y.label")) & (F.col("y.usual") | (F.col("x.node") < F.col("y.node"))) & (first == F.col("x.k"))
                   & (_equal_values("x.parts", "y.parts") >= LEAST_EQUAL) & (_equal_values("x.fine", "y.fine", FINE_FUNCTIONS) >= FINE_LEAST_EQUAL))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    return connected_components(links.unionByName(_confirmed(rest, held).select("a", "b")))


def _fine_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and the longer fingerprint of texts, eight bytes a number."""
    for batch in batches:
        for piece, texts in text_slices(batch):
            numbers = signatures(texts, *_FINE).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("node"), pa.array(list(numbers), pa.list_(pa.int64()))], ["node", "fine"])


def _equal_values(a: str, b: str, values: int = FUNCTIONS) -> Column:
    """How many of ``values`` bytes agree in two arrays of up to eight bytes a number."""

    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (4, 2, 1):  # the lowest bit of each byte tells in the end whether any was set
            bits = bits.bitwiseOR(F.shiftright(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    return F.aggregate(F.zip_with(a, b, different), F.lit(values), lambda left, n: left - n)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes in ``texts`` whose shingles overlap by ``SIMILAR`` or more, and their ``similarity``."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _ in text_slices(batch, "text_a"):
                for pairs, texts_b in text_slices(piece, "text_b"):
                    both = []
                    for side in (pairs.column("text_a"), texts_b):
                        shingles, offsets = _shingles(side)
                        both.append([set(s.tolist()) for s in np.split(shingles, offsets[1:-1])])
                    share = [len(x & y) / len(x | y) for x, y in zip(*both)]
                    yield pa.RecordBatch.from_arrays([pairs.column(0), pairs.column(1), pa.array(share, pa.float64())], ["a", "b", "similarity"])

    first, second = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")).hint("merge") for c in "ab")
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(overlap, "a bigint, b bigint, similarity double").where(F.col("similarity") >= SIMILAR))


def near_copies(docs: DataFrame) -> DataFrame:
    """Pairs of different texts whose shingles overlap by ``SIMILAR`` or more.

    ``docs`` has a bigint ``doc_id`` and ``text``. Equal texts are represented by
    their smallest id. Returns ``a`` < ``b`` and ``similarity``, the exact overlap.
    Texts meet if a band of their fingerprints agrees, which 0.8 similar ones miss
    with a chance of about 0.0002. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    distinct = written(docs.groupBy(text.alias("text")).agg(F.min("doc_id").alias("doc_id")), "distinct_texts")

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_slices(batch):
                found = signatures(texts).reshape(len(texts), -1, BAND).astype(np.int64)
                keys = (found << np.arange(0, 8 * BAND, 8)).sum(axis=2) | np.arange(FUNCTIONS // BAND) << 8 * BAND
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(piece.column(0).to_numpy(), keys.shape[1])), pa.array(keys.ravel())], ["doc_id", "band"])

    keys = written(distinct.select("doc_id", "text").mapInArrow(bands, "doc_id bigint, band bigint"), "bands")
    pairs = (keys.withColumnRenamed("doc_id", "a").join(keys.withColumnRenamed("doc_id", "b"), "band")
             .where("a < b").select("a", "b").distinct())
    return _confirmed(pairs, distinct.withColumnRenamed("doc_id", "node"))
