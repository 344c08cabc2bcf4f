"""K-means in whole numbers over a vector-approximation file.

Beside each vector lie its cells: every component in one of 16 intervals, two
to a byte. A table per byte gives the least and greatest distance that a cell
allows to each centroid. Where clusters lie well apart, these intervals alone
tell which centroid is nearest; full vectors are compared only with centroids
whose intervals overlap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

_CELLS = 16


def cell_edges(vectors: DataFrame) -> np.ndarray:
    """Per component, the lower ends of its 16 cells and one past the greatest value.

    Cells hold about equally many values. They come from a sketch of fixed size over all vectors.
    """
    parts = [i / _CELLS for i in range(1, _CELLS)]
    found = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
             .agg(F.min("x").alias("least"), F.percentile_approx("x", parts, 2000).alias("inner"), F.max("x").alias("most"))
             .orderBy("at").collect())
    return np.array([[r.least, *r.inner, r.most + 1] for r in found], np.int64)


def cells_of(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cells of each vector's components, two to a byte."""
    cells = np.zeros((len(vectors), len(edges) + len(edges) % 2), np.uint8)
    for i, ends in enumerate(edges):
        cells[:, i] = np.searchsorted(ends[1:-1], vectors[:, i], "right")
    return cells[:, ::2] | cells[:, 1::2] << 4


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each byte of cells and each of its values: the least squared distance to every centroid, then the greatest."""
    low, high = edges[:, :-1, None], edges[:, 1:, None] - 1
    at = centroids.T[:, None, :]
    least = np.maximum(np.maximum(low - at, at - high), 0) ** 2
    most = np.maximum(np.abs(at - low), np.abs(at - high)) ** 2
    each = np.concatenate([least, most], axis=2)
    if len(each) % 2:
        each = np.concatenate([each, np.zeros_like(each[:1])])
    byte = np.arange(256)
    return each[::2, byte & 15] + each[1::2, byte >> 4]


def nearest(vectors: np.ndarray, cells: np.ndarray, tables: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid, the smaller one if two are equally near."""
    k = len(centroids)
    bounds = np.zeros((len(cells), 2 * k), np.int64)
    for i, table in enumerate(tables):
        bounds += table[cells[:, i]]
    possible = bounds[:, :k] <= bounds[:, k:].min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    distances = np.full((len(open_rows), k), np.iinfo(np.int64).max)
    for c in range(k):
        some = possible[open_rows, c]
        distances[some, c] = ((vectors[open_rows[some]] - centroids[c]) ** 2).sum(axis=1)
    found[open_rows] = distances.argmin(axis=1)
    return found


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def _approximated(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = cells_of(_matrix(batch.column("vector"), len(edges)), edges)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(cells.shape[1]), len(cells), [None, pa.py_buffer(cells.tobytes())])
            yield pa.RecordBatch.from_arrays([*batch.columns, packed.cast(pa.binary())], [*batch.schema.names, "cells"])

    return vectors.mapInArrow(approximate, "vec_id long, vector array<long>, cells binary")


def _assigned(file: DataFrame, edges: np.ndarray, centroids: np.ndarray, sums: bool) -> DataFrame:
    """Each vector's cluster and distance or, with ``sums``, every task's sum of vectors per cluster."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = distance_tables(edges, centroids)
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), len(edges))
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(vectors), -1)
            cluster = nearest(vectors, cells, tables, centroids)
            if sums:
                count += np.bincount(cluster, minlength=len(count))
                for c in np.unique(cluster):
                    total[c] += vectors[cluster == c].sum(axis=0)
            else:
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count)), pa.int32()), pa.array(count), pa.array([*total])],
                                             ["cluster", "n", "total"])

    return file.mapInArrow(assign, "cluster int, n long, total array<long>" if sums else "vec_id long, cluster int, distance long")


def hashed_choice(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """``k`` vectors in the order of the SHA-256 of ``seed`` and their id: a random choice that can be repeated."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    return [r.vector for r in vectors.orderBy(order, "vector").limit(k).collect()]


def cluster_vectors(vectors: DataFrame, first: Sequence[Sequence[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Deal vectors into clusters around ``first`` centroids that move ``rounds`` times.

    ``vectors`` has vec_id and ``vector``, arrays of whole numbers below 2**28
    in size, none null and all as long as the centroids. Each round moves every
    centroid that has vectors to their mean, rounded down. Returns vec_id,
    cluster (the place of the nearest centroid, the smaller if two are equally
    near) and distance (squared) of each vector, and the final centroids. Rows that repeat a vec_id
    count each. An empty table gives an empty result.
    """
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    centroids = np.array(first, np.int64)
    own = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    edges = cell_edges(own)
    file = stored(_approximated(own, edges), "cells")
    for _ in range(rounds):
        sums = (_assigned(file, edges, centroids, sums=True).groupBy("cluster")
                .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(len(edges))]).alias("total")))
        for row in sums.where("n > 0").collect():
            centroids[row.cluster] = [x // row.n for x in row.total]
    return _assigned(file, edges, centroids, sums=False), centroids.tolist()
