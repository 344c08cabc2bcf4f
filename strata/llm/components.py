"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def _towards_least(edges: DataFrame, keep: str) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u").where(keep)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for each node of ``edges`` (columns ``a`` and ``b``, longs).

    Two steps alternate until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. The number
    of rounds grows with the logarithm of the longest path, and edges never
    multiply. Returns ``id`` and ``component``; an empty table gives none.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        large = _towards_least(both, "v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _towards_least(large, "true")
        links = stored(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(small.select("u", F.col("m").alias("v"))).distinct(), "edges")
        before, state = state, links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            break
    nodes = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return nodes.union(nodes.select("component", "component")).distinct()
