"""Stretches of a text that repeat with a fixed period, such as looping output.

A run is a stretch of consecutive words in which words one period apart are
equal, at least two periods long, and not extendable on either side. Runs are
found by block convolution. At each scale, a power of two, the words are cut into
aligned blocks, and every block is laid over the words that follow it. The sum of
squared differences at each distance comes from a number-theoretic transform in
whole numbers; where it is zero, the block occurs again. Neighbouring blocks that
recur at the same distance are joined and extended word by word.

A run of period q holds at least q words that recur q later. A block of half that
size therefore lies within them, whatever its alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.word_arrays import find_words, seeds, text_slices

#: A prime that has roots of unity of every order up to 2^23, and one of its primitive roots.
PRIME, ROOT = 998244353, 3

#: Numbers transformed at a time; each takes some 50 bytes.
POINTS = 1 << 20

#: Longest block; longer periods are found by several blocks of this length.
LONGEST_BLOCK = 1 << 20

#: Runs shorter than this are never reported.
LEAST_LENGTH = 12


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to size/2 - 1 of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    step = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(max(size // 2, 1), np.uint64)
    filled = 1
    while filled < len(powers):  # doubles the known powers
        more = powers[: len(powers) - filled][:filled]
        powers[filled : filled + len(more)] = more * np.uint64(pow(step, filled, PRIME)) % np.uint64(PRIME)
        filled *= 2
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two.

    Each pass joins transforms of half the length (Stockham's order, so that no
    row needs reordering). The inverse isn't divided by the length.
    """
    count, size = rows.shape
    p = np.uint64(PRIME)
    out, half = rows.reshape(count, size, 1), 1
    while half < size:
        # Axis 1 holds the transforms still to be joined, axis 2 their values.
        even, odd = out[:, : out.shape[1] // 2], out[:, out.shape[1] // 2 :]
        if half > 1:
            odd = odd * _roots(2 * half, inverse) % p
        joined = np.concatenate((even + odd, even + (p - odd)), axis=2)
        # Below 2p, so one subtraction reduces it; where it isn't due it wraps to a large number.
        out, half = np.minimum(joined, joined - p), 2 * half
    return out.reshape(count, size)


def squared_differences(values: np.ndarray, begins: np.ndarray, length: int, least: int, most: int) -> np.ndarray:
    """Sums of squared differences, modulo ``PRIME``, of blocks and what follows them.

    Row i, column k compares ``values[b : b + length]``, b being ``begins[i]``, with
    the same number of values from ``b + least + k`` on, up to distance ``most``.
    """
    p = np.uint64(PRIME)
    reach = most - least + 1
    span = length + reach - 1
    size = 1 << (span - 1).bit_length()
    block = values[begins[:, None] + np.arange(length)]
    window = values[begins[:, None] + np.arange(least, least + span)]
    reversed_block, padded = np.zeros((2, len(begins), size), np.uint64)
    reversed_block[:, -np.arange(length) % size] = block  # turns a convolution into a correlation
    padded[:, :span] = window
    product = transform(transform(reversed_block) * transform(padded) % p, inverse=True)[:, :reach]
    product = product * np.uint64(pow(size, PRIME - 2, PRIME)) % p
    squares = np.zeros((len(begins), span + 1), np.uint64)
    np.cumsum(window * window % p, axis=1, out=squares[:, 1:])
    own = (block * block % p).sum(axis=1, keepdims=True)
    return (own + squares[:, length:] - squares[:, :reach] + np.uint64(2) * (p - product)) % p


def _recurring_blocks(ids: np.ndarray, following: np.ndarray, reach: np.ndarray, period: np.ndarray, length: int,
                      least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of aligned blocks, and the distances at which they occur again."""
    usable = len(ids) // length * length
    # A block can't recur within reach if one of its words doesn't.
    near = (following[:usable].reshape(-1, length) <= most).all(axis=1)
    begins = np.flatnonzero(near) * length
    # If a known run holds a block of a period or more and all that follows within
    # reach, the block recurs at multiples of the period only: nothing new.
    begins = begins[(reach[begins] < begins + length + most) | (period[begins] > length)]
    values = np.concatenate((ids, np.full(length + most, ids.max() + 1))).astype(np.uint64)
    at, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for low in range(least, most + 1, 3 * LONGEST_BLOCK):
        high = min(most, low + 3 * LONGEST_BLOCK - 1)
        for part in np.array_split(begins, len(begins) * (length + high - low) // POINTS + 1):
            if len(part):
                row, place = np.nonzero(squared_differences(values, part, length, low, high) == 0)
                at.append(part[row])
                distances.append(place + low)
    return np.concatenate(at), np.concatenate(distances)


def _extended(ids: np.ndarray, begin: np.ndarray, end: np.ndarray, distance: np.ndarray,
              length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact stretches of words that recur at a distance, around joined blocks.

    The blocks beside the joined ones don't recur whole, so a stretch goes on by
    less than a block on each side.
    """
    low, high = np.maximum(begin - length, 0), np.minimum(end + length, len(ids) - distance)
    sizes = np.maximum(high - low, 0)
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - first[owner] + low[owner]
    equal = ids[place] == ids[place + distance[owner]]
    # One false entry on each side and between neighbours separates the stretches.
    spread = np.zeros(len(owner) + len(sizes) + 1, np.int8)
    spread[np.arange(len(owner)) + owner + 1] = equal
    edges = np.diff(spread)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    of = np.searchsorted(first + np.arange(len(first)), starts, side="right") - 1
    start = starts - of - first[of] + low[of]
    return start, start + stops - starts, distance[of]


def find_runs(ids: np.ndarray, least_length: int = LEAST_LENGTH) -> np.ndarray:
    """All runs of a sequence of non-negative numbers, one row ``start, length, period`` each.

    The period is the smallest one, and a run is at least two periods and
    ``least_length`` (12 or more) long. Rows are ordered by start, then period.
    """
    if least_length < LEAST_LENGTH:
        raise ValueError(f"least_length must be at least {LEAST_LENGTH}")
    n = len(ids)
    found = np.empty((0, 3), np.int64)
    following = np.full(n, n + 1)
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    following[order[:-1][same]] = np.diff(order)[same]
    length, least, most = 2, 1, 6
    while least <= n // 2:
        reach, period = _covering(found, n)
        begin, distance = _recurring_blocks(ids, following, reach, period, length, least, min(most, n // 2))
        order = np.lexsort((begin, distance))
        begin, distance = begin[order], distance[order]
        head = np.ones(len(begin), bool)
        head[1:] = (np.diff(begin) != length) | (np.diff(distance) != 0)
        heads = np.flatnonzero(head)
        begin, distance, end = begin[heads], distance[heads], np.append(begin, 0)[np.append(heads[1:], len(begin)) - 1] + length
        # Inside a run, distances that are multiples of its period give that run again.
        new = (end + distance > reach[begin]) | (distance % period[begin] != 0)
        begin, end, distance = begin[new], end[new], distance[new]
        start, stop, distance = _extended(ids, begin, end, distance, length)
        size = stop - start + distance
        long = size >= np.maximum(least_length, 2 * distance)
        found = np.concatenate((found, np.stack((start, size, distance), axis=1)[long]))
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        keep = np.ones(len(found), bool)  # the smallest period of each stretch
        keep[1:] = (np.diff(found[:, :2], axis=0) != 0).any(axis=1)
        found = found[keep]
        length, least, most = min(2 * length, LONGEST_BLOCK), most + 1, 2 * most + 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _covering(runs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """End and period of the run over each word that reaches farthest (0 and 1 without one)."""
    if not len(runs):
        return np.zeros(n, np.int64), np.ones(n, np.int64)
    best = np.full(n, -1)
    order = np.argsort(runs[:, 0] + runs[:, 1], kind="stable")
    best[runs[order, 0]] = np.arange(len(order))  # a later entry ends later and wins
    best = np.maximum.accumulate(best)
    last = runs[order[best]]
    covered = best >= 0
    return np.where(covered, last[:, 0] + last[:, 1], 0), np.where(covered, last[:, 2], 1)


def mark_periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The runs of every text and the text without their repetitions.

    Words are split at ASCII white space. Returns one row per row of ``docs``: the
    id column, ``runs`` (structs of ``start``, a word number from 0, ``length`` and
    ``period``, by start and period) and ``collapsed``, the words joined by one
    space without those that lie in a run after its first period. Null and empty
    texts have no runs and an empty ``collapsed``. Repeated rows are kept, other
    columns ignored, and an empty table gives an empty table.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    schema = f"`{id_column}` {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text_column):
                words = find_words(texts)
                counts = np.diff(words.first)
                # Texts follow each other, each closed by a number of its own.
                place = np.arange(words.first[-1]) + np.repeat(np.arange(len(counts)), counts)
                own_words = words.hashes() + np.repeat(seeds(len(counts), 4), counts)  # equal within a text only
                _, number = np.unique(own_words, return_inverse=True)
                ids = np.arange(words.first[-1] + len(counts)) + len(number)
                ids[place] = number
                runs = find_runs(ids, least_length)
                begins = words.first[:-1] + np.arange(len(counts))
                owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
                bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
                starts = runs[:, 0] - begins[owner]
                change = np.zeros(len(ids) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change)[:-1] == 0
                collapsed = []
                for k, text in enumerate(texts):
                    own = text.as_py().encode().split()
                    if bounds[k] < bounds[k + 1]:
                        own = [own[i] for i in np.flatnonzero(kept[begins[k] : begins[k] + counts[k]])]
                    collapsed.append(b" ".join(own).decode())
                structs = pa.StructArray.from_arrays([pa.array(c) for c in (starts, runs[:, 1], runs[:, 2])], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(id_column), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), pa.array(collapsed, pa.string())],
                    [id_column, "runs", "collapsed"])

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def longest_run(marked: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``mark_periodic_runs``: the number of runs, the longest one's
    place, and digests of all runs and of the collapsed text.

    Of equally long runs the first by start and period counts. Without a run its
    four columns are null. ``exponent_milli`` is length over period in thousandths.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return marked.withColumn("best", best).select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
