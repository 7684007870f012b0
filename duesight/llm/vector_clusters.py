"""Exact k-means clusters of integer vectors by dictionaries of subvectors.

Vectors are cut into blocks of two components. In every chunk of vectors each
block is dictionary-encoded without loss: its distinct subvectors are kept once,
and each vector keeps their codes. A round of clustering finds the squared
distance of every distinct subvector to every centroid once, and a vector's
distance is the sum over its codes. All sums are whole numbers, so results don't
depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.stages import written

#: Components per dictionary.
BLOCK = 2

#: Vectors that share dictionaries; their codes fit 16 bits.
CHUNK_ROWS = 1 << 15

#: Largest component that keeps every squared distance below 2^63.
LARGEST = 1 << 27

_ENCODED = "ids array<bigint>, codes binary, sizes array<int>, entries binary"


def integer_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 256,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (``floor(scale * x)`` of each component) of the usable rows.

    Rows whose vector is null, has another length, or holds a null, a NaN or an
    infinite component are left out.
    """
    vector = F.col(vector_column)

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (vectors.where((F.size(vector) == dimensions) & F.forall(vector, finite))
            .select(F.col(id_column).alias("id"),
                    F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("vector")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:id``, in that order.

    Rows without an id are never chosen. ``clusters`` rows reach the driver.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id is not null").orderBy(order, "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def encode_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Chunks of vectors as codes into dictionaries of their distinct subvectors."""

    def encode(ids: pa.Array, flat: np.ndarray) -> pa.RecordBatch:
        if np.abs(flat).max() > LARGEST:
            raise ValueError(f"a scaled component is larger than {LARGEST}; use a smaller scale")
        codes, sizes, entries = [], [], []
        for begin in range(0, dimensions, BLOCK):
            part = np.ascontiguousarray(flat[:, begin : begin + BLOCK]).astype(np.int32)
            # Each subvector is compared as one string of bytes.
            _, first, code = np.unique(part.view(f"V{4 * part.shape[1]}").ravel(), return_index=True, return_inverse=True)
            codes.append(code.astype(np.uint16).tobytes())
            sizes.append(len(first))
            entries.append(part[first].tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([b"".join(codes)], pa.binary()),
             pa.array([sizes], pa.list_(pa.int32())), pa.array([b"".join(entries)], pa.binary())],
            ["ids", "codes", "sizes", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            for begin in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(begin, CHUNK_ROWS)
                if rows + len(part) > CHUNK_ROWS:
                    yield chunk(held)
                    held, rows = [], 0
                held.append(part)
                rows += len(part)
        if rows:
            yield chunk(held)

    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return encode(table.column("id").combine_chunks(), flat.reshape(-1, dimensions))

    return vectors.select(F.col("id").cast("bigint").alias("id"), "vector").mapInArrow(run, _ENCODED)


def _blocks(row: dict, dimensions: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The components, codes and distinct subvectors of each block of a chunk."""
    codes = np.frombuffer(row["codes"], np.uint16).reshape(-1, len(row["ids"]))
    entries, used = np.frombuffer(row["entries"], np.int32).astype(np.int64), 0
    for k, size in enumerate(row["sizes"]):
        part = slice(k * BLOCK, min((k + 1) * BLOCK, dimensions))
        width = part.stop - part.start
        yield part, codes[k], entries[used : used + size * width].reshape(size, width)
        used += size * width


def nearest(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance of each vector of a chunk."""
    total = np.zeros((len(row["ids"]), len(centroids)), np.int64)
    for part, codes, entries in _blocks(row, centroids.shape[1]):
        table = np.square(entries[:, None, :] - centroids[None, :, part]).sum(axis=2)
        total += table[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors; a centroid without vectors stays."""
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, _ = nearest(row, centroids)
                order = np.argsort(cluster, kind="stable")
                found, begin = np.unique(cluster[order], return_index=True)
                sums = np.empty((len(found), dimensions), np.int64)
                for part, codes, entries in _blocks(row, dimensions):
                    sums[:, part] = np.add.reduceat(entries[codes[order]], begin, axis=0)
                counts = np.diff([*begin, len(order)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), pa.array(counts, pa.int64()), pa.array(list(sums), pa.list_(pa.int64()))],
                    ["cluster", "members", "sums"])

    partial = encoded.mapInArrow(run, "cluster int, members bigint, sums array<bigint>")
    totals = (partial.select("cluster", "members", F.posexplode("sums").alias("component", "value"))
              .groupBy("cluster", "component")
              .agg(F.sum("members").alias("members"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    moved = centroids.copy()
    for r in totals.collect():  # one row per centroid and component
        moved[r["cluster"], r["component"]] = int(r["value"]) // r["members"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    scale: int = 256, seed: int = 2, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every usable vector to one of ``clusters`` centroids after some rounds.

    Returns the rows ``id_column``, ``cluster`` and ``distance`` (squared, in
    scaled whole numbers), and the centroids they were measured against. Equal
    distances go to the smaller number.

    Unusable vectors (see ``integer_vectors``) have no row. Repeated rows are
    separate vectors; a row with a null id is assigned but starts no centroid.
    With fewer vectors than ``clusters`` each starts one, and without any the
    result is empty. Other columns are ignored. Scaled components beyond
    ``LARGEST`` are an error.
    """
    whole = integer_vectors(vectors, dimensions, scale, id_column, vector_column)
    centroids = first_centroids(whole, clusters, seed)
    kind = vectors.schema[id_column].dataType.simpleString()
    if not len(centroids):
        if not whole.isEmpty():
            raise ValueError("no vector has an id, so no centroid can be chosen")
        return (whole.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")),
                np.zeros((0, dimensions), np.int64))
    encoded = written(encode_blocks(whole, dimensions), "encoded_vectors")
    for _ in range(rounds):
        centroids = _moved(encoded, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, distance = nearest(row, centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                    ["id", "cluster", "distance"])

    placed = encoded.mapInArrow(run, "id bigint, cluster int, distance bigint")
    return placed.select(F.col("id").cast(kind).alias(id_column), "cluster", "distance"), centroids


def with_inertia(placed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the distance summed over each row's cluster and over all rows, and the
    SHA-256 of its centroid's components, as decimals joined by commas."""
    placed = written(placed, "placed_vectors")
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = {r["cluster"]: r["cluster_inertia"] for r in sums.collect()}  # one row per centroid
    rows = [(k, total[k], sum(total.values()), ",".join(map(str, centroids[k]))) for k in sorted(total)]
    facts = placed.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint, components string")
    facts = facts.withColumn("centroid_sha256", F.sha2("components", 256)).drop("components")
    return placed.join(F.broadcast(facts), "cluster").select(*placed.columns, *facts.columns[1:])
