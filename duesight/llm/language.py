"""Language identification with a convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text's bytes. Each
filter's largest response in a window feeds a softmax over the languages. The
network is small enough to train in numpy on the driver, from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CHANNELS = 8
UNKNOWN = "und"
_PAD = WIDTHS[-1] - 1
#: Windows evaluated together; their responses take about 40 MB.
_TOGETHER = 512


@dataclass
class LanguageModel:
    """A trained network: byte vectors, filters by width, and the output layer."""

    languages: list[str]
    vectors: np.ndarray     # 256 x CHANNELS
    filters: np.ndarray     # widest width * CHANNELS x all filters; narrower ones end in zeros
    shift: np.ndarray       # all filters
    output: np.ndarray      # all filters x languages
    bias: np.ndarray        # languages


def _text_windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, the last one filled with zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    rows = -(-len(data) // WINDOW)
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(data)] = data
    return out.reshape(rows, WINDOW)


def _responses(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Every filter's response at every place: windows x places x filters."""
    padded = np.pad(windows, ((0, 0), (0, _PAD)))
    vectors = model.vectors[padded].reshape(len(windows), -1)
    step = vectors.strides[1]
    patches = np.lib.stride_tricks.as_strided(
        vectors, (len(windows), WINDOW, len(model.filters)), (vectors.strides[0], CHANNELS * step, step))
    return (patches.reshape(-1, len(model.filters)) @ model.filters).reshape(len(windows), WINDOW, -1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def window_probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    out = [np.empty((0, len(model.languages)), np.float32)]
    for k in range(0, len(windows), _TOGETHER):
        pooled = np.maximum(_responses(model, windows[k : k + _TOGETHER]).max(axis=1) + model.shift, 0)
        out.append(_softmax(pooled @ model.output + model.bias))
    return np.concatenate(out)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4) -> LanguageModel:
    """Fit a network to labelled windows with Adam. The same input gives the same model."""
    random = np.random.default_rng(7)
    total = FILTERS * len(WIDTHS)
    used = np.repeat([np.arange(WIDTHS[-1] * CHANNELS) < w * CHANNELS for w in WIDTHS], FILTERS, axis=0).T
    model = LanguageModel(
        languages, random.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
        (random.normal(0, 0.3, used.shape) * used).astype(np.float32), np.zeros(total, np.float32),
        random.normal(0, 0.1, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    names = ("vectors", "filters", "shift", "output", "bias")
    moments = {n: (np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))) for n in names}
    step = 0
    for _ in range(epochs if len(windows) else 0):
        for rows in np.array_split(random.permutation(len(windows)), len(windows) // 128 + 1):
            x, n = windows[rows], len(rows)
            responses = _responses(model, x)
            best = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0] + model.shift
            active = np.maximum(pooled, 0)
            error = _softmax(active @ model.output + model.bias)
            error[np.arange(n), labels[rows]] -= 1
            error /= n
            back = (error @ model.output.T) * (pooled > 0)
            # Only the bytes under each filter's best place take part.
            places = best[:, :, None] + np.arange(WIDTHS[-1])
            under = np.pad(x, ((0, 0), (0, _PAD)))[np.arange(n)[:, None, None], places]
            patches = model.vectors[under].reshape(n, total, -1)
            to_bytes = (back[:, :, None] * model.filters.T).reshape(-1, CHANNELS)
            vectors = np.stack([np.bincount(under.ravel(), to_bytes[:, c], 256) for c in range(CHANNELS)], axis=1)
            grads = {"vectors": vectors, "filters": np.einsum("nf,nfp->pf", back, patches) * used, "shift": back.sum(0),
                     "output": active.T @ error, "bias": error.sum(0)}
            step += 1
            for name, grad in grads.items():
                m, v = moments[name]
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                value = getattr(model, name)
                value -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_language_model(labelled: DataFrame, documents: int = 4000, windows_each: int = 4) -> LanguageModel:
    """Train on the columns ``text`` and ``lang`` of ``labelled``, which has a ``doc_id``.

    Rows with a null text or language are left out. At most ``documents`` rows are
    used, chosen by a hash of their id, and of each at most ``windows_each``
    windows, spread over the text. Without rows the model knows only ``und``.
    """
    known = labelled.where("text is not null and lang is not null")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).distinct()
    sample = known.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, lang, text in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2)):
                windows = _text_windows(text.as_py())
                picked = np.unique(np.linspace(0, len(windows) - 1, windows_each).astype(int)) if len(windows) else []
                rows += [(str(doc), lang, windows[k].tobytes()) for k in picked]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.binary()))],
                                             ["doc", "lang", "bytes"])

    rows = sorted(map(tuple, sample.mapInArrow(cut, "doc string, lang string, bytes binary").collect()))
    languages = sorted({r[1] for r in rows}) or [UNKNOWN]
    windows = np.frombuffer(b"".join(bytes(r[2]) for r in rows), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, np.array([languages.index(r[1]) for r in rows], np.int64), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    The probabilities of all windows are averaged by their number of letters;
    ``score`` is the average of the language with the largest one. Null texts and
    texts without a letter get ``und`` and score 0. Other columns are ignored.
    """
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = letters[128:] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            pending: list[np.ndarray] = []
            owners: list[int] = []
            sums = np.zeros((batch.num_rows, len(model.languages)))

            def settle() -> None:
                if pending:
                    windows = np.concatenate(pending)
                    weights = letters[windows].sum(axis=1)[:, None]
                    np.add.at(sums, np.repeat(owners, [len(p) for p in pending]), window_probabilities(model, windows) * weights)
                    pending.clear()
                    owners.clear()

            for k, value in enumerate(batch.column(1)):
                text = value.as_py()
                if text and any(map(str.isalpha, text)):
                    pending.append(_text_windows(text))
                    owners.append(k)
                    if len(pending) >= 64:
                        settle()
            settle()
            for row in sums:
                best, total = int(row.argmax()), row.sum()
                names.append(model.languages[best] if total else UNKNOWN)
                scores.append(min(1.0, float(row[best] / total)) if total else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
