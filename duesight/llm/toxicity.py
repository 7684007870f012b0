"""Toxicity categories predicted by a chain of linear models.

The categories are predicted one after another. Each model weighs the words and
word beginnings that a text contains, and the probabilities of the categories
before it. In training those probabilities are out-of-fold predictions, so a
later model learns how far to trust them on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.word_arrays import LETTERS, find_words, seeds, text_slices

FEATURE_BITS = 20
#: Bytes of a word's beginning that count as features; None is the whole word.
PREFIXES = (4, 5, 6, None)
FOLDS = 3
#: A feature is used if its share differs between the classes by so many standard errors.
LEAST_EVIDENCE = 5.0


@dataclass
class ToxicityChain:
    """Weights of a fitted chain; all arrays are of bounded size."""

    categories: tuple[str, ...]
    features: np.ndarray    # ids of the features that any category uses, ascending
    weights: np.ndarray     # categories x features
    bias: np.ndarray        # categories
    earlier: np.ndarray     # categories x categories: weight of an earlier probability


def _text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature id of every word and word beginning."""
    words = find_words(texts, LETTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    ids = [(words.hashes(lower=True, prefix=p) * seeds(1, 9 + k)[0]) >> np.uint64(64 - FEATURE_BITS)
           for k, p in enumerate(PREFIXES)]
    return np.tile(owner, len(ids)), np.concatenate(ids).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_linear(rows: np.ndarray, ids: np.ndarray, y: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Logistic regression on text features and dense ``extra`` columns.

    ``rows`` and ``ids`` list the distinct features of each text. Returns the
    chosen features, their weights, the weights of ``extra`` and the bias.
    """
    n, ones = len(y), y.sum()
    if not 0 < ones < n:
        return np.empty(0, np.int64), np.empty(0), np.zeros(extra.shape[1]), 30.0 if ones else -30.0
    in_ones = np.bincount(ids, y[rows], 1 << FEATURE_BITS)
    in_all = np.bincount(ids, minlength=1 << FEATURE_BITS)
    share = np.clip(in_all / n, 1e-9, 1 - 1e-9)
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / (n - ones)))
    evidence = np.abs(in_ones / ones - (in_all - in_ones) / (n - ones)) / error
    chosen = np.flatnonzero((evidence > LEAST_EVIDENCE) & (in_all >= 3))
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[ids] >= 0
    r, c = rows[used], place[ids[used]]
    size = len(chosen) + extra.shape[1] + 1
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    dense = np.column_stack([extra, np.ones(n)])
    for step in range(1, 401):
        p = _sigmoid(np.bincount(r, w[c], n) + dense @ w[len(chosen):])
        grad = np.concatenate([np.bincount(c, (p - y)[r], len(chosen)), dense.T @ (p - y)]) / n + 1e-4 * w
        grad[-1] -= 1e-4 * w[-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return chosen, w[: len(chosen)], w[len(chosen):-1], float(w[-1])


def _apply_linear(rows: np.ndarray, ids: np.ndarray, n: int, extra: np.ndarray, model: tuple) -> np.ndarray:
    chosen, weights, earlier, bias = model
    table = np.zeros(1 << FEATURE_BITS)
    table[chosen] = weights
    return _sigmoid(np.bincount(rows, table[ids], n) + extra @ earlier + bias)


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
                       rows_per_class: int = 3000) -> ToxicityChain:
    """Fit a chain over the 0/1 columns ``categories`` of ``labels``, in that order.

    ``docs`` and ``labels`` share ``doc_id``. Rows without a text or with a null
    label aren't used. At most ``rows_per_class`` rows of each class of the last
    category are, chosen by a hash of their id; their features are gathered for
    the fit. Without labelled rows every probability is about 0.
    """
    known = labels.select("doc_id", *(F.col(c).cast("int").alias(f"y{k}") for k, c in enumerate(categories))).dropna()
    last = f"y{len(categories) - 1}"
    sample = None
    for value in (0, 1):
        part = known.where(F.col(last) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        sample = part if sample is None else sample.unionByName(part)
    names = [f"y{k}" for k in range(len(categories))]
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").select("doc_id", *names, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, text in text_slices(batch):
                rows, ids = _text_features(text)
                pairs = np.unique(rows << FEATURE_BITS | ids)
                ends = np.searchsorted(pairs, np.arange(len(text) + 1) << FEATURE_BITS)
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs & ((1 << FEATURE_BITS) - 1), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], ["doc_id", *names, "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    table = texts.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} int" for c in names) + ", features array<int>").toArrow()
    table = table.sort_by("doc_id").combine_chunks()
    lists = table["features"].combine_chunks() if table.num_rows else None
    ids = lists.flatten().to_numpy().astype(np.int64) if lists is not None else np.empty(0, np.int64)
    n = table.num_rows
    rows = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())) if n else np.empty(0, np.int64)
    fold = np.arange(n) % FOLDS
    earlier, models = np.empty((n, 0)), []
    for name in names:
        y = table[name].to_numpy().astype(float)
        models.append(_fit_linear(rows, ids, y, earlier))
        unseen = np.zeros(n)
        for k in range(FOLDS if n >= FOLDS else 0):
            use = fold != k
            inner = _fit_linear((np.cumsum(use) - 1)[rows[use[rows]]], ids[use[rows]], y[use], earlier[use])
            unseen[~use] = _apply_linear(rows, ids, n, earlier, inner)[~use]
        earlier = np.column_stack([earlier, unseen])
    features = np.unique(np.concatenate([m[0] for m in models]))
    weights, links = np.zeros((len(models), len(features))), np.zeros((len(models), len(models)))
    for k, (chosen, w, link, _) in enumerate(models):
        weights[k, np.searchsorted(features, chosen)] = w
        links[k, :k] = link
    return ToxicityChain(tuple(categories), features, weights, np.array([m[3] for m in models]), links)


def _probabilities(texts: pa.Array, model: ToxicityChain, table: np.ndarray) -> np.ndarray:
    """Categories x texts. ``table`` gives a feature's place in the model, or -1."""
    rows, ids = _text_features(texts)
    place = table[ids]
    hit = place >= 0
    width = max(1, len(model.features))
    pairs = np.unique(rows[hit] * width + place[hit])
    out = np.zeros((len(model.categories), len(texts)))
    for k in range(len(out)):
        score = np.bincount(pairs // width, model.weights[k][pairs % width] if len(pairs) else None, len(texts))
        out[k] = _sigmoid(score + model.bias[k] + model.earlier[k] @ out)
    return out


def _feature_places(model: ToxicityChain) -> np.ndarray:
    table = np.full(1 << FEATURE_BITS, -1, np.int32)
    table[model.features] = np.arange(len(model.features))
    return table


def score_toxicity(docs: DataFrame, model: ToxicityChain) -> DataFrame:
    """``doc_id`` and ``<category>_probability`` (double) of every row of ``docs``.

    Whole texts count. A null or empty text has no features and gets the
    probability of such a text. Other columns are ignored.
    """
    names = [f"{c}_probability" for c in model.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _feature_places(model)
        for batch in batches:
            for part, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, _probabilities(texts, model, table))], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"`{c}` double" for c in names))


def drop_toxic(docs: DataFrame, model: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose last category is less likely than ``threshold``.

    All columns stay as they are; the text column is ``text``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _feature_places(model)
        for batch in batches:
            for part, texts in text_slices(batch):
                yield part.filter(pa.array(_probabilities(texts, model, table)[-1] < threshold))

    return docs.mapInArrow(run, docs.schema)
