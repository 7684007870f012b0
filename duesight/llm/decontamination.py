"""Benchmark passages inside training documents, exact or reworded.

Benchmark items and all passages of the documents are weighed by TF-IDF and
compared in a latent space, whose basis a distributed randomised SVD of the items
gives. Passages that point the same way as an item are candidates. Long items are
compared in pieces of a passage's size. Items too short to give a passage its
direction are sought by their rarest words, in passages of their own length. The
longest common subsequence with the whole item and a look for its answer then decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesight.llm.word_arrays import LETTERS_AND_DIGITS, Words, find_words, text_slices

FEATURE_BITS = 14
#: Passages have two steps of this many words and start at every step.
STEP = 16
#: Dimensions of a latent space, and the extra ones while it is sought. A space
#: holds no more items than dimensions: it then keeps each item's full length, and
#: an exact copy scores the same however large the benchmark is.
DIMENSIONS, EXTRA = 256, 16
#: Items with fewer words than a step are short; those with more than this are cut.
LONGEST_WHOLE = 4 * STEP
#: Pieces compared in one pass over the documents, in as many spaces as they need.
PIECES_TOGETHER = 2048
LEAST_COSINE = 0.35
#: A text that shares this part of an item, in order, contains it ...
SAME = 0.8
#: ... and one that shares this part does if it has the answer too.
REWORDED = 0.6
#: Any text may share that much of an item with fewer words than this.
LEAST_REWORDED = 6
#: What a text shares of a short item has this part of its words' weight, so that
#: common words alone don't count.
WEIGHTY = 0.5

_SLICE = 1 << 17


@dataclass
class LatentIndex:
    """As many pieces of benchmark items as one latent space can tell apart."""

    basis: np.ndarray       # features x dimensions, times the weights; only the items' features
    row: np.ndarray         # each feature's row in ``basis``, or -1
    pieces: np.ndarray      # pieces x dimensions, of length 1 in the full space
    item: np.ndarray        # number of each piece's item in the block


@dataclass
class ShortItems:
    """Words by which a block's short items are found: a text with an item has one of them."""

    hashes: np.ndarray      # sorted
    item: np.ndarray        # number of the word's item in the block
    place: np.ndarray       # the word's place in the item
    weights: dict[int, list[float]]     # part of each word in an item's weight, by item number


@dataclass
class Block:
    """Benchmark items that are compared in one pass over the documents."""

    weights: np.ndarray     # inverse document frequency of each feature
    spaces: list[LatentIndex]
    short: ShortItems
    ids: list[int]
    words: list[list[bytes]]


def _features(words: Words) -> np.ndarray:
    return _as_features(words.hashes(lower=True))


def _as_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _item_words(text: str) -> list[bytes]:
    words = find_words(pa.array([text]), LETTERS_AND_DIGITS)
    data = words.data.tobytes()
    return [data[a:b].lower() for a, b in zip(words.start.tolist(), words.end.tolist())]


def feature_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every hashed word, over all documents."""
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size, np.int64), 0
        for batch in batches:
            for _, texts in text_slices(batch):
                words = find_words(texts, LETTERS_AND_DIGITS)
                owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
                present = np.zeros((len(texts), size), bool) if len(texts) < 64 else None
                if present is not None:
                    present[owner, _features(words)] = True
                    total += present.sum(axis=0)
                else:
                    total += np.bincount(np.unique(owner << FEATURE_BITS | _features(words)) & (size - 1), minlength=size)
                rows += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size), pa.int32()), pa.array([rows, *total], pa.int64())], ["feature", "texts"])

    # One row per feature comes back, whatever the number of documents.
    counts = docs.select("text").mapInArrow(count, "feature int, texts bigint").groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    found = np.zeros(size + 1)
    for feature, texts in counts:
        found[feature + 1] = texts
    return np.log((found[0] + 1) / (found[1:] + 1)) + 0.01


def _weighed_items(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1 of the texts in a batch."""
    words = find_words(batch.column(1), LETTERS_AND_DIGITS)
    out = np.zeros((batch.num_rows, 1 << FEATURE_BITS), np.float32)
    features = _features(words)
    np.add.at(out, (np.repeat(np.arange(batch.num_rows), np.diff(words.first)), features), weights[features])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def latent_basis(items: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Right singular vectors of the items' TF-IDF matrix, by randomised SVD.

    Spark applies the matrix to random directions, part by part, and sums the
    results by feature. Their orthonormal basis spans the items' main directions;
    the small matrix that the items have in it gives the singular vectors.
    """
    size, width = 1 << FEATURE_BITS, dimensions + EXTRA

    def sums(matrix: np.ndarray) -> np.ndarray:
        """The transposed item matrix, times itself, times ``matrix``."""
        shared = items.sparkSession.sparkContext.broadcast(matrix.astype(np.float32))

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width), np.float32)
            for batch in batches:
                for k in range(0, batch.num_rows, 256):
                    rows = _weighed_items(batch.slice(k, 256), weights)
                    total += rows.T @ (rows @ shared.value)
            used = np.flatnonzero(np.abs(total).sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([total[k].tobytes() for k in used], pa.binary())], ["feature", "row"])

        out = np.zeros((size, width), np.float32)
        for feature, row in items.mapInArrow(part, "feature int, row binary").toLocalIterator():
            out[feature] += np.frombuffer(row, np.float32)
        return out

    start = np.random.default_rng(11).normal(size=(size, width))
    basis, _ = np.linalg.qr(sums(start))
    inner = basis.T @ sums(basis)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    kept = np.argsort(values)[::-1][:dimensions]
    return (basis @ turn[:, kept[values[kept] > 1e-6 * max(values.max(), 1e-12)]]).astype(np.float32)


def common_subsequence(item: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """Length of the longest common subsequence, and the matched item words as bits."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(item)) - 1
    state = every
    for word in words:
        if at := places.get(word):
            hit = state & at
            state = (state + hit | state - hit) & every
    return len(item) - state.bit_count(), every & ~state


def is_contained(item: list[bytes], words: list[bytes]) -> float:
    """The share of an item that ``words`` hold in order, or 0 if that isn't enough.

    A reworded item must also hold the answer: most of its last quarter. Items of
    a few words can't be told from other texts when reworded.
    """
    share = common_subsequence(item, words)[0] / len(item)
    if share >= SAME:
        return share
    answer = item[-max(3, len(item) // 4):]
    if len(item) >= LEAST_REWORDED and share >= REWORDED and common_subsequence(answer, words)[0] >= 0.6 * len(answer):
        return share
    return 0.0


def _short_candidates(words: Words, hashes: np.ndarray, block: Block) -> Iterator[tuple[int, int, int, int]]:
    """Text number, first word, end and item of every passage with a rare word of a short item."""
    short = block.short
    if not len(short.hashes):
        return
    # The features rule out most words at little cost.
    sought = np.zeros(1 << FEATURE_BITS, bool)
    sought[_as_features(short.hashes)] = True
    likely = np.flatnonzero(sought[_as_features(hashes)])
    low, high = (np.searchsorted(short.hashes, hashes[likely], side) for side in ("left", "right"))
    for at in np.flatnonzero(high > low).tolist():
        word = int(likely[at])
        text = int(np.searchsorted(words.first, word, "right")) - 1
        for k in range(low[at], high[at]):
            item = int(short.item[k])
            length, begin = len(block.words[item]), word - int(short.place[k])
            yield text, begin - length // 4, begin + length + length // 4, item


def _candidates(words: Words, hashes: np.ndarray, block: Block) -> Iterator[tuple[int, int, int, int]]:
    """Text number, first word, end and item of the surroundings of every passage that resembles a piece."""
    counts = np.diff(words.first)
    steps = -(-counts // STEP)
    if not steps.sum():
        return
    owner = np.repeat(np.arange(len(counts)), steps)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
    begins = words.first[owner] + STEP * number
    features = _as_features(hashes)
    weight = block.weights[features]
    squares = np.add.reduceat(weight * weight, begins)
    joined = np.append(owner[1:] == owner[:-1], False)
    follow = np.minimum(np.arange(len(owner)) + 1, len(owner) - 1)
    length = np.maximum(np.sqrt(squares + squares[follow] * joined), 1e-9)
    for index in block.spaces:
        # Words that no item has add nothing to a passage's latent vector.
        known = np.flatnonzero(index.row[features] >= 0)
        if not len(known):
            continue
        first = np.searchsorted(known, begins)
        rows = np.append(index.row[features[known]], 0)
        vectors = np.add.reduceat(index.basis[rows], first)
        vectors[np.diff(np.append(first, len(known))) == 0] = 0
        vectors = vectors + vectors[follow] * joined[:, None]
        cosines = (vectors @ index.pieces.T) / length[:, None]
        for passage, piece in zip(*np.nonzero(cosines >= LEAST_COSINE)):
            item, begin = int(index.item[piece]), int(begins[passage])
            yield int(owner[passage]), begin - len(block.words[item]), begin + 2 * STEP + len(block.words[item]), item


def _pieces(number: int, item: list[bytes]) -> list[tuple[int, str]]:
    """Equal parts of an item, of a passage's size at most if it is long; none if it is short."""
    parts = 0 if len(item) < STEP else 1 if len(item) <= LONGEST_WHOLE else -(-len(item) // (2 * STEP))
    return [(number, b" ".join(item[len(item) * k // parts : len(item) * (k + 1) // parts]).decode()) for k in range(parts)]


def _short_items(items: list[list[bytes]], weights: np.ndarray) -> ShortItems:
    """The rarest words of every short item: one more than a text may lack of it."""
    found, parts = [], {}
    for number, item in enumerate(items):
        if len(item) < STEP:
            hashes = find_words(pa.array([b" ".join(item).decode()]), LETTERS_AND_DIGITS).hashes(lower=True)
            weight = weights[_as_features(hashes)]
            parts[number] = (weight / weight.sum()).tolist()
            needed = math.ceil((REWORDED if len(item) >= LEAST_REWORDED else SAME) * len(item) - 1e-9)
            found += [(hashes[k], number, k) for k in np.argsort(-weight, kind="stable")[: len(item) - needed + 1]]
    found.sort()
    return ShortItems(np.array([f[0] for f in found], np.uint64), np.array([f[1] for f in found], int), np.array([f[2] for f in found], int), parts)


def _latent_index(spark: SparkSession, pieces: list[tuple[int, str]], weights: np.ndarray) -> LatentIndex:
    """The latent space of some pieces, given with their item numbers."""
    basis = latent_basis(spark.createDataFrame(pieces, "item int, text string").coalesce(1), weights, len(pieces))
    batch = pa.RecordBatch.from_arrays([pa.array([p[0] for p in pieces]), pa.array([p[1] for p in pieces])], ["item", "text"])
    used = np.flatnonzero(np.abs(basis).max(axis=1) > 1e-6)
    row = np.full(len(basis), -1)
    row[used] = np.arange(len(used))
    return LatentIndex((basis[used] * weights[used, None]).astype(np.float32), row, _weighed_items(batch, weights) @ basis, batch.column(0).to_numpy())


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark in blocks of about ``PIECES_TOGETHER`` pieces each."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where(F.col("text").rlike("[\\p{L}0-9]"))
    pieces = F.ceil(F.size(F.split("text", "[^\\p{L}0-9]+")) / (2 * STEP))
    blocks = -(-(items.agg(F.sum(pieces)).first()[0] or 0) // PIECES_TOGETHER)
    weights = feature_weights(docs) if blocks else None
    for block in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = own.collect()  # about PIECES_TOGETHER pieces
        if rows:
            words = [_item_words(r[1]) for r in rows]
            cut = [piece for number, item in enumerate(words) for piece in _pieces(number, item)]
            spaces = [_latent_index(items.sparkSession, cut[k : k + DIMENSIONS], weights) for k in range(0, len(cut), DIMENSIONS)]
            yield Block(weights, spaces, _short_items(words, weights), [r[0] for r in rows], words)


def _matches(texts: pa.Array, block: Block) -> dict[tuple[int, int], float]:
    """The largest share found of each item, by text number and item number."""
    words = find_words(texts, LETTERS_AND_DIGITS)
    hashes = words.hashes(lower=True)
    data, best = None, {}
    for text, begin, end, item in chain(_candidates(words, hashes, block), _short_candidates(words, hashes, block)):
        if best.get((text, item)) == 1:
            continue
        data = data or words.data.tobytes()
        wanted = block.words[item]
        a, b = max(int(words.first[text]), begin), min(int(words.first[text + 1]), end)
        near = [data[x:y].lower() for x, y in zip(words.start[a:b].tolist(), words.end[a:b].tolist())]
        if item in block.short.weights:
            held = set(near)
            if sum(w for word, w in zip(wanted, block.short.weights[item]) if word in held) < WEIGHTY:
                continue
        if share := is_contained(wanted, near):
            best[text, item] = max(best.get((text, item), 0), share)
    return best


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id`` and
    ``share``, the largest part of the item's words found in order in one place.
    Items without a letter or digit and null texts match nothing. Repeated items and rows
    give repeated pairs.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id bigint, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in text_slices(batch, limit=_SLICE):
                    if best := _matches(texts, shared.value):
                        yield pa.RecordBatch.from_arrays([
                            part.column(0).take(pa.array([t for t, _ in best])), pa.array([shared.value.ids[i] for _, i in best], pa.int64()),
                            pa.array(list(best.values()), pa.float64())], ["doc_id", "item_id", "share"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    kept = docs
    for block in _blocks(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in text_slices(batch, limit=_SLICE):
                    clean = np.ones(len(texts), bool)
                    clean[[t for t, _ in _matches(texts, shared.value)]] = False
                    yield part.filter(pa.array(clean))

        kept = kept.mapInArrow(run, docs.schema)
    return kept
