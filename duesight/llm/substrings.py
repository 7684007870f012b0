"""Removal of passages that repeat within or across documents.

A window is a run of consecutive words of one document. Windows whose words also
start anywhere else are found by partitioning on minimisers: the smallest hash of
the short word runs inside a window. Consecutive windows with the same minimiser
travel to its bucket as one packed string, some three times the text in all
instead of once per window. A bucket sorts the windows it holds and compares
neighbours, so only equal word sequences count as repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.stages import written
from duesight.llm.word_arrays import SLICE_BYTES, Words, find_words, text_slices

SEED_WORDS = 5
#: Bytes of packed strings that one bucket task should hold.
BUCKET_BYTES = 16 << 20
#: Texts packed together, so that a bucket's strings compress well.
PACK_BYTES = 8 * SLICE_BYTES

_SKETCH_BITS = 18
#: Word runs with a larger share of all runs are used as minimisers last.
_FREQUENT = 1 / 8192
_LAST = np.uint64(1 << 63)

_PACKED = ("bucket int, seeds array<bigint>, docs array<bigint>, starts array<int>, "
           "windows array<int>, marks array<tinyint>, packed binary")


def _normal_words(texts: pa.Array) -> Words:
    """Words of texts whose white space is reduced to single spaces."""
    return find_words(pa.array([b" ".join(t.as_py().encode().split()) for t in texts], pa.binary()))


def frequent_seeds(docs: DataFrame) -> np.ndarray:
    """Sketch cells of word runs that are frequent over all documents.

    Windows avoid them as minimisers, which keeps a passage that many documents
    share from sending all its surroundings to one bucket. This changes only
    where windows meet, never the result. At most 8192 cells come back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SKETCH_BITS, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch):
                words = find_words(texts)
                runs, _ = words.sequences(words.hashes(), SEED_WORDS)
                total += np.bincount((runs >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64), minlength=len(total))
        # A cell that is frequent overall is so in at least one part.
        cells = np.flatnonzero(total > total.sum() * _FREQUENT)
        yield pa.RecordBatch.from_arrays([pa.array([*cells, -1], pa.int32()), pa.array([*total[cells], total.sum()], pa.int64())], ["cell", "runs"])

    counts = docs.select("text").mapInArrow(count, "cell int, runs bigint").groupBy("cell").agg(F.sum("runs").alias("runs"))
    counts = written(counts, "frequent_seeds")
    total = counts.where("cell = -1").first()
    large = counts.where((F.col("cell") >= 0) & (F.col("runs") > (total["runs"] if total else 0) * _FREQUENT))
    return np.array(sorted(r["cell"] for r in large.collect()), np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _packed_runs(words: Words, window: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows of one text with one minimiser.

    Returns text number, first word in the text, number of windows, minimiser,
    whether it occurs again within the run, and the run's byte span.
    """
    seeds, offsets = words.sequences(words.hashes(), SEED_WORDS)
    width = window - SEED_WORDS + 1
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    if not counts.sum():
        return tuple(np.empty(0, np.int64) for _ in range(7))
    late = frequent[(seeds >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)]
    seeds = np.where(late, seeds | _LAST, seeds >> np.uint64(1))
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    start = np.arange(len(text)) - begins[text]
    place = offsets[text] + start
    least = _sliding_min(seeds, width)[place]
    new = np.ones(len(text), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    windows = np.diff(np.append(at, len(text)))
    spans = windows + width - 1
    edge = np.cumsum(spans) - spans
    inside = np.arange(spans.sum()) + np.repeat(place[at] - edge, spans)
    again = np.add.reduceat((seeds[inside] == np.repeat(least[at], spans)).astype(np.int64), edge) > 1
    first = words.first[text[at]] + start[at]
    return text[at], start[at], windows, least[at], again, words.start[first], words.end[first + windows + window - 2]


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """All windows whose word sequence also starts elsewhere.

    Returns ``doc_id``, ``start`` (the first window's first word) and ``windows``,
    the number of consecutive repeated windows from there. Stretches may touch.
    """
    if window < 2 * SEED_WORDS:
        raise ValueError(f"a window has at least {2 * SEED_WORDS} words")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = 3 * size // BUCKET_BYTES + 8
    buckets = 4 * tasks
    cells = frequent_seeds(docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.zeros(1 << _SKETCH_BITS, bool)
        frequent[cells] = True
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part, texts in text_slices(batch, limit=PACK_BYTES):
                ids = part.column(0).to_numpy()
                found: list[tuple] = []
                strings: list[bytes] = []
                done = 0
                for _, few in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
                    words = _normal_words(few)
                    text, *rest, begin, end = _packed_runs(words, window, frequent)
                    data = words.data.tobytes()
                    strings += [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
                    found.append((ids[text + done], *rest))
                    done += len(few)
                doc, start, windows, seed, again = (np.concatenate(c) for c in zip(*found))
                if not len(doc):
                    continue
                # Equal strings meet here already: their windows repeat, and one of them goes on.
                first: dict[bytes, int] = {}
                leader = np.fromiter((first.setdefault(s, k) for k, s in enumerate(strings)), np.int64, len(strings))
                copies = np.bincount(leader, minlength=len(strings))
                known = copies[leader] > 1
                marks = np.where(known, 2, again.astype(np.int64)).astype(np.int8)
                bucket = (seed % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                order = order[leader[order] == order]
                rows = []
                for group in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    rows.append((int(bucket[group[0]]), seed[group].view(np.int64), doc[group], start[group], windows[group], marks[group],
                                 squeeze.compress(b"\n".join([strings[k] for k in group.tolist()]))))
                settled = np.flatnonzero(known)
                if len(settled):
                    rows.append((int(ids[0] % buckets), [], doc[settled], start[settled], windows[settled], [], None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int8()), pa.binary()))],
                    ["bucket", "seeds", "docs", "starts", "windows", "marks", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        strings: list[bytes] = []
        for batch in batches:
            for row in range(batch.num_rows):
                own = [np.asarray(batch.column(k)[row].values) for k in range(1, 6)]
                packed = batch.column(6)[row].as_py()
                if packed is None:
                    yield _stretches(own[1], own[2], own[3])
                    continue
                strings += expand.decompress(packed).split(b"\n")
                for column, values in zip(columns, own):
                    column.append(values)
        if not strings:
            return
        seed, doc, start, windows, marks = (np.concatenate(c) for c in columns)
        order = np.argsort(seed, kind="stable")
        out: list[tuple[int, int, int]] = []
        for group in np.split(order, np.flatnonzero(np.diff(seed[order])) + 1):
            if len(group) > 1 or marks[group[0]] == 1:
                out += _repeats(group.tolist(), strings, doc, start, marks, window)
                if len(out) > 100_000:
                    yield _stretches(*zip(*out))
                    out = []
        if out:
            yield _stretches(*zip(*out))

    return docs.mapInArrow(pack, _PACKED).repartition(tasks, "bucket").mapInArrow(compare, "doc_id bigint, start int, windows int")


def _stretches(doc, start, windows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(windows, pa.int32())], ["doc_id", "start", "windows"])


def _repeats(group: list[int], strings: list[bytes], doc: np.ndarray, start: np.ndarray, marks: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Sort the windows of strings with one minimiser and report the repeated ones.

    A string marked 2 stands for several equal ones, whose windows are reported
    already.
    """
    entries = []
    for k in group:
        words = strings[k].split(b" ")
        entries += [(b" ".join(words[i : i + window]), k, i) for i in range(len(words) - window + 1)]
    entries.sort()
    same = [a[0] == b[0] for a, b in zip(entries, entries[1:])]
    hits = [(k, i) for (_, k, i), before, after in zip(entries, [False, *same], [*same, False])
            if marks[k] != 2 and (before or after)]
    hits.sort()
    out: list[list[int]] = []
    last = (-1, -1)
    for k, i in hits:
        if last == (k, i - 1):
            out[-1][2] += 1
        else:
            out.append([int(doc[k]), int(start[k]) + i, 1])
        last = (k, i)
    return [tuple(x) for x in out]


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word that a repeated window covers.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of characters other than ASCII white space. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    All copies of a passage go, the first one too; windows are judged on the
    input. Texts shorter than a window, null and empty ones lose nothing, and so
    do rows without an id. Rows that repeat an id must repeat its text.
    """
    found = written(repeated_windows(docs, window), "repeated_windows")
    by_doc = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, stretches in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                if stretches.is_valid:
                    keep = np.ones(total, bool)
                    for a, n in zip(*(stretches.values.field(k).to_pylist() for k in (0, 1))):
                        keep[a : a + n + window - 1] = False
                    words = [words[k] for k in np.flatnonzero(keep).tolist()]
                rows.append((total, total - len(words), b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string())))],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return (docs.select("doc_id", "text").join(by_doc, "doc_id", "left").select("doc_id", "text", "stretches")
            .mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string"))
