"""Exact top-k search by inner product: query and data cover trees walked together.

Queries and data are dealt into blocks, and each pair of blocks is one group.
Within it, both sides are indexed by a cover tree. A pair of nodes is skipped
when even the largest inner product that their covering radii allow is below
the worst k-th score of the node's queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LEAF, _CHILDREN = 1024, 16


class CoverTree:
    """Nested nets: the centres of a node's children lie further apart than any
    point lies from its own centre."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.points = points
        self.nodes: list[tuple[int, int, np.ndarray, float, float]] = []  # start, end, centre, its norm, radius
        self.children: list[list[int]] = []
        if len(points):
            self._add(0, len(points), points[0])

    def _add(self, start: int, end: int, centre: np.ndarray) -> int:
        own = self.order[start:end]
        away = np.linalg.norm(self.points[own] - centre, axis=1)
        node = len(self.nodes)
        self.nodes.append((start, end, centre, float(np.linalg.norm(centre)), float(away.max())))
        self.children.append([])
        if end - start > _LEAF and away.max() > 0:
            nearest, centres = np.zeros(len(own), int), [centre]
            while len(centres) < _CHILDREN and away.max() > 0:
                centres.append(self.points[own[away.argmax()]])
                to_new = np.linalg.norm(self.points[own] - centres[-1], axis=1)
                nearest[to_new < away] = len(centres) - 1
                away = np.minimum(away, to_new)
            self.order[start:end] = own[np.argsort(nearest, kind="stable")]
            for c, n in enumerate(np.bincount(nearest, minlength=len(centres))):
                if n:
                    self.children[node].append(self._add(start, start + n, centres[c]))
                    start += n
        return node


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids. Only entries that reach the k-th score are sorted."""
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero(scores >= least)
    some, some_ids = scores[row, column], ids[row, column]
    order = np.lexsort((some_ids, -some, row))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    order = order[place < k]
    return some[order].reshape(-1, k), some_ids[order].reshape(-1, k)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's best ``k`` others; ties go to the smaller id.

    Coordinates are whole numbers held as doubles, so scores are exact. Missing
    places have the score -inf.
    """
    left, right = CoverTree(queries), CoverTree(data)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    scores = np.full((len(queries), k), -np.inf)

    def most(q: int, d: int) -> float:
        (_, _, a, a_norm, a_radius), (_, _, b, b_norm, b_radius) = left.nodes[q], right.nodes[d]
        return a @ b + a_norm * b_radius + b_norm * a_radius + a_radius * b_radius

    stack = [(0, 0)] if len(queries) and len(data) else []
    while stack:
        q, d = stack.pop()
        rows = left.order[left.nodes[q][0]:left.nodes[q][1]]
        bound = most(q, d)
        if bound + 1e-9 * abs(bound) + 1e-6 < scores[rows, -1].min():
            continue
        if left.children[q] and (not right.children[d] or left.nodes[q][4] > right.nodes[d][4]):
            stack += [(c, d) for c in left.children[q]]
        elif right.children[d]:
            stack += sorted(((q, c) for c in right.children[d]), key=lambda pair: most(*pair))
        else:
            columns = right.order[right.nodes[d][0]:right.nodes[d][1]]
            new = queries[rows] @ data[columns].T
            new[query_ids[rows, None] == data_ids[columns]] = -np.inf
            all_scores = np.hstack([scores[rows], new])
            all_ids = np.hstack([ids[rows], np.broadcast_to(data_ids[columns], new.shape)])
            scores[rows], ids[rows] = _best(all_scores, all_ids, k)
    return ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int, block: int = 4096, query_block: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and ``embedding``, an array of whole numbers; rows
    for which ``is_query`` holds are the queries. Null arrays and arrays with
    nulls take no part, and vectors meet only those of their own length.
    Returns query_id, rank (from 1), vec_id and score, with ties going to the
    smaller vec_id; a query with fewer candidates has fewer rows.
    """
    usable = (vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull()))
              .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>"),
                      F.size("embedding").alias("dims"), is_query.alias("asks")))
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = 1 + total // block, 1 + asking // query_block

    def dealt(name: str, number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(number)).cast("int")

    def everywhere(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    data = usable.withColumn("d", dealt("data", blocks)).withColumn("q", everywhere(query_blocks))
    queries = usable.where("asks").withColumn("q", dealt("query", query_blocks)).withColumn("d", everywhere(blocks))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        (a, a_ids), (b, b_ids) = (_matrix(t) for t in (asked, held))
        ids, scores = search(a, a_ids, b, b_ids, k)
        there = np.isfinite(scores)
        return pa.table({"query_id": np.broadcast_to(a_ids[:, None], ids.shape)[there], "vec_id": ids[there],
                         "score": scores[there].astype(np.int64)})

    keys = ["dims", "d", "q"]
    found = (queries.groupBy(*keys).cogroup(data.groupBy(*keys))
             .applyInArrow(compare, "query_id long, vec_id long, score long"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = table.column("embedding").combine_chunks().flatten() if len(ids) else pa.array([], pa.int64())
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1 if len(flat) else 0), ids
