"""Token-id files, compressed by an adaptive range coder.

A file is a Parquet table with one row per segment of up to some four million ids,
held as blocks of 2048: each block's length, a CRC-32 of its ids and the coded bytes.
Every block is coded with a model of its own that starts afresh, so any block can be
read alone and a damaged one is noticed.

The model mixes three predictions of the next id: the id that last followed the two
ids before it, the id that last followed the one before it, and the frequencies of all
ids so far. An id's share of the code range is the sum of its weighted shares in all
three. Weights depend on how often each predicted id was right before and are updated
after every id. What they leave goes to ids that the block hasn't seen, by classes.
numpy codes many blocks side by side, one id of each at a time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duesight.llm.bpe import CHUNKS

#: Words remembered per Python worker with their ids.
REMEMBERED = 800_000

BLOCK = 2048
#: Blocks coded side by side; their tables take about 50 kB each.
LANES = 2048
#: Ids are below this number.
ID_LIMIT = 1 << 17

_U = np.uint64
#: Ids 0 to 15 are classes of their own; above, each power of two has eight classes.
_BITS = np.concatenate([np.zeros(16, np.int64), np.repeat(np.arange(1, 14), 8)])
_FIRST = np.cumsum(1 << _BITS) - (1 << _BITS)
_CLASS_OF = np.repeat(np.arange(len(_BITS)), 1 << _BITS)
_CLASS_UNIT = 4096
#: Ids of a block after which its frequencies are counted anew.
_RECOUNT = frozenset((16, 32, 64, 128, *range(256, BLOCK, 256)))
_SLOTS = 2048
#: The mixed predictions share 127/128 of this many units of the code range.
_UNITS = 22
_MIXED = (1 << _UNITS) * 127 // 128
#: How fast weights follow the predictions' success.
_RATE = 0.03


def _first_weights() -> np.ndarray:
    """Weights of both predicted ids and the frequencies, by how often each id was right: never known, or 0, 1, 2 and more times."""
    long, short = np.array([0, 0.3, 0.7, 0.9]).repeat(4), np.tile([0, 0.1, 0.4, 0.7], 4)
    short = short * (1 - long)
    return np.stack([long, short, 0.6 * (1 - long - short)])


class _Model:
    """The adaptive model of each of ``n`` blocks, updated with one id of each.

    Code ranges lie in this order: ids counted so far, in ascending order; predicted ids
    that came up since the last count; classes of new ids. ``place`` is an id's place in
    that order, and ``times`` its count. Both are kept for every step of a block.
    """

    def __init__(self, n: int, steps: int) -> None:
        self.lanes, self.n, self.step, self.counted = np.arange(n), n, 0, 0
        self.ids, self.place, self.times = (np.zeros((steps, n), np.int32) for _ in range(3))
        # An entry is the step at which an id followed its context, times four, plus its weights' row.
        self.follows = np.zeros((2, n * _SLOTS), np.int16)
        self.slots = np.zeros((2, n), np.int64)
        self.weights = [np.repeat(w, n) for w in _first_weights().astype(np.float32)]
        self.last = np.full(n, -1, np.int32)
        self._classes(np.zeros((n, len(_BITS)), np.int64))

    def _classes(self, seen: np.ndarray) -> None:
        kinds = len(_BITS)
        ends = np.cumsum(seen + 1, axis=1)
        ends = ends * (_CLASS_UNIT - kinds) // ends[:, -1:] + np.arange(1, kinds + 1)
        self.sizes = np.diff(ends, axis=1, prepend=0)
        self.starts = (ends - self.sizes).ravel().astype(_U)
        self.widths = self.sizes.ravel().astype(_U)

    def count(self) -> None:
        """Count all ids so far, and the classes of different ones."""
        n, done = self.n, self.step
        keys = np.ascontiguousarray(self.ids[:done].T) * BLOCK + np.arange(done, dtype=np.int32)
        keys.sort(axis=1)
        self.sorted, self.sorted_steps = (keys // BLOCK).ravel(), (keys % BLOCK).ravel()
        new = np.ones((n, done), bool)
        new[:, 1:] = np.diff(self.sorted.reshape(n, done), axis=1) != 0
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, n * done))
        at = (self.sorted_steps.reshape(n, done) * n + self.lanes[:, None]).ravel()
        self.place.reshape(-1)[at], self.times.reshape(-1)[at] = np.repeat(first % done, times), np.repeat(times, times)
        self.counted, lane = done, first // done
        self.distinct = lane * ID_LIMIT + self.sorted[first]
        self.distinct_place, self.distinct_times = first % done, times
        self._classes(np.bincount(lane * len(_BITS) + _CLASS_OF[self.sorted[first]], minlength=n * len(_BITS)).reshape(n, -1))

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of the coming ids, one row per block."""
        if not self.counted:
            return np.zeros_like(ids), np.zeros_like(ids)
        keys = ids + self.lanes[:, None] * ID_LIMIT
        at = np.minimum(np.searchsorted(self.distinct, keys), len(self.distinct) - 1)
        return self.distinct_place[at], self.distinct_times[at] * (self.distinct[at] == keys)

    def predict(self) -> None:
        """Set both predicted ids, their places and counts, and the units that each prediction gets."""
        self.at = self.slots + self.lanes * _SLOTS
        entry = np.stack([self.follows[k].take(self.at[k]) for k in (0, 1)]).astype(np.int64)
        where = (entry >> 2) * self.n + self.lanes
        # Different contexts may share a slot: the id before must be the same, too.
        self.trust = (entry & 3) * (self.ids.take(where - self.n, mode="clip") == self.last)
        known = self.trust > 0
        self.guess = np.where(known, self.ids.take(where), -1)
        self.guess_times = self.times.take(where) * known
        self.guess_place = self.place.take(where)
        end = self.counted
        self.same = self.guess[0] == self.guess[1]
        self.order = np.where(self.guess_times > 0, self.guess_place, np.array([[end], [end + 1]]))
        self.order[1] = np.where(self.same, self.order[0], self.order[1])
        self.state = (self.trust[0] * 4 + self.trust[1]) * self.n + self.lanes
        self.weight = np.stack([w.take(self.state) for w in self.weights])
        units = (self.weight * _MIXED).astype(np.int64)
        self.bonus = units[:2] * known
        # Every counted id gets a unit at least, so only new ids need a class.
        self.each = np.maximum(units[2] // end, 1) if end else np.zeros(self.n, np.int64)
        self.mixed = self.each * end + self.bonus[0] + self.bonus[1]

    def range_of(self, order: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and size, in units, of the code ranges of ids with these places and counts."""
        begin = self.each * np.minimum(order, self.counted) + self.bonus[0] * (self.order[0] < order) + self.bonus[1] * (self.order[1] < order)
        return begin, self.each * times + self.bonus[0] * (self.order[0] == order) + self.bonus[1] * (self.order[1] == order)

    def update(self, ids: np.ndarray, place: np.ndarray, times: np.ndarray, size: np.ndarray) -> None:
        """Learn the ids just coded; ``size`` is their range in units, 0 for classes."""
        right = self.guess == ids
        part = np.concatenate([self.bonus * right, (self.each * times)[None]]) / np.maximum(size, 1)
        for weights, new in zip(self.weights, self.weight + np.float32(_RATE) * (part.astype(np.float32) - self.weight)):
            weights[self.state] = new
        self.ids[self.step], self.place[self.step], self.times[self.step] = ids, place, times
        entry = self.step * 4 + np.where(right, np.minimum(self.trust + 1, 3), 1)
        for k in (0, 1):
            self.follows[k][self.at[k]] = entry[k]
        self.slots[0] = (ids * 1021 + self.last) & (_SLOTS - 1)
        self.slots[1] = ids & (_SLOTS - 1)
        self.last = ids
        self.step += 1


def _settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shift 32 bits out of blocks whose range is below 2**32; return both, in place.

    A range that straddles a multiple of 2**32 is cut there and its larger part kept.
    """
    which = np.flatnonzero(span < _U(1 << 32))
    start, size = low[which], span[which]
    left = _U(1 << 32) - (start & _U(0xFFFFFFFF))
    beyond = np.where(size > left, size - left, _U(0))
    upper = beyond > left
    start += np.where(upper, left, _U(0))
    low[which] = start << _U(32)
    span[which] = np.where(upper, beyond, size - beyond) << _U(32)
    return which, start >> _U(32)


def encode_blocks(ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Code consecutive blocks of ``ids``; none is longer than ``BLOCK``.

    Blocks coded together are filled up with zeros to the longest one's length.
    """
    out: list[bytes] = []
    starts = np.cumsum(lengths) - lengths
    for group in range(0, len(lengths), LANES):
        size, start = lengths[group : group + LANES], starts[group : group + LANES]
        n, steps = len(size), int(size.max())
        rows = np.zeros((steps, n), np.int32)
        for lane in range(n):
            rows[: size[lane], lane] = ids[start[lane] : start[lane] + size[lane]]
        model, low, span = _Model(n, steps), np.zeros(n, _U), np.full(n, ~_U(0))
        codes, count = np.zeros((n, steps + 2), "<u4"), np.zeros(n, np.int64)
        base = model.lanes * len(_BITS)
        counts = sorted(k for k in _RECOUNT if k < steps)
        for begin, end in pairwise([0, *counts, steps]):
            if begin:
                model.count()
            places, times = (np.ascontiguousarray(found.T) for found in model.find(rows[begin:end].T.astype(np.int64)))
            for now, place, often in zip(rows[begin:end], places, times):
                model.predict()
                unit = span >> _U(_UNITS)
                order = np.where(often > 0, place, np.where(model.guess[0] == now, model.order[0],
                                 np.where(model.guess[1] == now, model.order[1], model.counted + 2)))
                start, size = model.range_of(order, often)
                kind = _CLASS_OF.take(now)
                at = base + kind
                mixed = unit * model.mixed.view(_U)
                share = (span - mixed) // _U(_CLASS_UNIT)
                width = share * model.widths.take(at) >> _BITS.take(kind).view(_U)
                other = mixed + share * model.starts.take(at) + width * (now - _FIRST.take(kind)).view(_U)
                # A predicted id's weight may round to no units at all; classes hold every id.
                by_mix = size > 0
                low += np.where(by_mix, unit * start.view(_U), other)
                span = np.where(by_mix, unit * size.view(_U), width)
                which, word = _settle(low, span)
                codes[which, count[which]] = word
                count[which] += 1
                model.update(now, place, often, size)
        codes[model.lanes, count], codes[model.lanes, count + 1] = low >> _U(32), low & _U(0xFFFFFFFF)
        out += [codes[lane, : count[lane] + 2].tobytes() for lane in range(n)]
    return out


def decode_blocks(codes: list[bytes], lengths: np.ndarray) -> list[np.ndarray]:
    """The ids of coded blocks, given in the groups in which they were coded."""
    out: list[np.ndarray] = []
    for group in range(0, len(codes), LANES):
        size = lengths[group : group + LANES]
        n, steps = len(size), int(size.max())
        words = [np.frombuffer(c, "<u4") for c in codes[group : group + LANES]]
        at = np.cumsum([0] + [len(w) for w in words])[:-1]
        data = np.concatenate([*words, np.zeros(2, "<u4")]).astype(_U)
        code = data[at] << _U(32) | data[at + 1]
        at += 2
        model, low, span = _Model(n, steps), np.zeros(n, _U), np.full(n, ~_U(0))
        base, kinds = model.lanes * len(_BITS), np.tile(np.arange(len(_BITS), dtype=np.uint8), n)
        for step in range(steps):
            if step in _RECOUNT:
                model.count()
            if not step or step in _RECOUNT:
                class_at = np.repeat(kinds, model.sizes.ravel())
            model.predict()
            unit, offset, end = span >> _U(_UNITS), code - low, model.counted
            mixed = unit * model.mixed.view(_U)
            by_mix = offset < mixed
            unit_at = np.minimum(offset // unit, _U(1 << _UNITS)).view(np.int64)
            # Skip what predicted ids add before this unit; the rest counts single ids.
            rest, guessed = unit_at.copy(), []
            for k in (0, 1):
                start, size = model.range_of(model.order[k], model.guess_times[k])
                guessed.append((start <= unit_at) & (unit_at < start + size))
                rest -= model.bonus[k] * (unit_at >= start + size)
            seen = np.clip(rest // np.maximum(model.each, 1), 0, max(end - 1, 0))
            where = model.lanes * end + seen
            at_step = model.lanes + (model.sorted_steps.take(where) * n if end else 0)
            # Where a prediction holds the id, its class is of no use but must stay in bounds.
            left, share = np.where(by_mix, _U(0), offset - mixed), (span - mixed) // _U(_CLASS_UNIT)
            kind = class_at.take(model.lanes * _CLASS_UNIT + np.minimum(left // share, _U(_CLASS_UNIT - 1)).view(np.int64))
            at_class = base + kind
            inner = share * model.starts.take(at_class)
            width = share * model.widths.take(at_class) >> _BITS.take(kind).view(_U)
            extra = (left - inner) // width
            now, place, often = (np.where(guessed[0], guess[0], np.where(guessed[1], guess[1], of_step.take(at_step))) for guess, of_step in (
                (model.guess, model.ids), (model.guess_place, model.place), (model.guess_times, model.times)))
            now = np.where(by_mix, now, _FIRST.take(kind) + extra.view(np.int64)).astype(np.int32)
            often = often * by_mix
            order = np.where(often > 0, place, np.where(guessed[0], model.order[0], np.where(guessed[1], model.order[1], end + 2)))
            start, size = model.range_of(order, often)
            size *= by_mix
            low += np.where(by_mix, unit * start.view(_U), mixed + inner + width * extra)
            span = np.where(by_mix, unit * size.view(_U), width)
            which, _ = _settle(low, span)
            code[which] = code[which] << _U(32) | data.take(at[which], mode="clip")
            at[which] += 1
            model.update(now, place, often, size)
        rows = np.ascontiguousarray(model.ids.T)
        out += [rows[lane, : lengths[group + lane]] for lane in range(n)]
    return out


class _Encoder:
    """Ids of whole texts by the tokenizers library, which sees each distinct word once.

    Byte-level vocabularies never merge across a space before a word, so a text's ids
    are those of its words. New words go to the library together, a line each.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._line_end = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def _learn(self, words: list[str]) -> None:
        for k in range(0, len(words), 5000):
            some = words[k : k + 5000]
            found = np.frombuffer(self._whole("\n".join(some) + "\n"), "<i4")
            ends = np.flatnonzero(found == self._line_end[0])
            raw, begin = found.tobytes(), 0
            for word, end in zip(some, (4 * ends).tolist(), strict=True):
                self._known[word] = raw[begin:end]
                begin = end + 4

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, parts, new = self._known, [], set()
        for text in texts:
            chunks = None if any(s in text for s in self._special) else CHUNKS.findall(text)
            parts.append(chunks)
            new.update(c for c in chunks or () if c not in known)
        plain = [c for c in new if not c[-1].isspace()]
        self._learn(plain)
        for chunk in new.difference(plain):
            known[chunk] = self._whole(chunk)
        return [np.frombuffer(self._whole(t) if p is None else b"".join(map(known.__getitem__, p)), "<i4")
                for t, p in zip(texts, parts)]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> _Encoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(vocabulary)


_FILE = "part int, segment int, first_id bigint, doc_ids array<bigint>, lengths array<bigint>, block_ids array<int>, crcs array<bigint>, blocks array<binary>"


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> None:
    """Encode all texts and write their ids to ``folder``, by ascending ``doc_id``.

    ``vocabulary`` is the content of a byte-level file of the tokenizers library.
    ``end_id`` follows each document; null and empty texts have only that. A row of
    the files is a segment: whole documents, some four million ids of them, in
    blocks. Repeated ids stay side by side. An empty table writes no segment.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder, segment, first, pending = _encoder(shared.value), 0, 0, 0
        doc_ids: list[int] = []
        found: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(found)
            sizes = np.diff(np.append(np.arange(0, len(ids), BLOCK), len(ids)))
            blocks = encode_blocks(ids, sizes)
            crcs = [zlib.crc32(b.astype("<u4").tobytes()) for b in np.split(ids, np.cumsum(sizes)[:-1])]
            row = [part, segment, first, doc_ids, [len(f) for f in found], sizes, crcs, blocks]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *(pa.list_(t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], [c.split()[0] for c in _FILE.split(", ")])

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                texts = [t or "" for t in some.column(1).to_pylist()]
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc)
                    found.append(np.append(ids, np.int32(end_id)))
                    pending += len(found[-1])
                    if pending >= LANES * BLOCK:
                        yield flush()
                        segment, first, pending, doc_ids, found = segment + 1, first + pending, 0, [], []
        if found:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    parts = max(1, ordered.rdd.getNumPartitions())
    (ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _FILE).write.option("compression", "none").parquet(folder))


def read_token_files(spark, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before. The checksum is over the
    document's decoded ids as little-endian 32-bit integers. A block whose ids
    don't match its own checksum raises an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                blocks = decode_blocks(row["blocks"], np.array(row["block_ids"], np.int64))
                for ids, crc in zip(blocks, row["crcs"]):
                    if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
                        raise ValueError(f"damaged block in part {row['part']}, segment {row['segment']}")
                ids, lengths = np.concatenate(blocks).astype("<u4"), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first_id"] + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    ["part", "doc_id", "offset", "n_tokens", "ids_crc32"])

    files = spark.read.schema(_FILE).parquet(folder)
    sizes = files.select("part", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("ids")).groupBy("part").agg(F.sum("ids").alias("ids"))
    # One row per written part, so the running sum and the broadcast are small.
    before = sizes.selectExpr("part", "coalesce(sum(ids) over (order by part rows between unbounded preceding and 1 preceding), 0) as before")
    docs = files.mapInArrow(run, "part int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
