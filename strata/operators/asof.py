"""Attach to each fact row the version of a dimension valid at the row's date.

Versions of a key have a start date and an optional end date; more than one
version may be valid on a day (overlaps, same-day starts). The rule picks,
among the versions valid on the day, the one with the latest start and then
the highest version id.

Instead of joining every fact row to every version of its key and ranking the
candidates per row (which needs a row id and a second shuffle), the versions
are first folded into disjoint *segments* per key: between two consecutive
boundary dates (a start, or the day after an end) the set of valid versions
is constant, so one winner per segment is computed once on the small version
table. Each fact row then matches at most one segment through an equi-join
on the key plus a range condition, which Spark plans as a sort-merge (or,
when the segments are measured small, broadcast) join with the range check
applied to the matched pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_segments(versions: DataFrame, key: str, start: str, end: str,
                     version_id: str, payload: list[str]) -> DataFrame:
    """Disjoint validity segments per ``key`` with the winning version.

    Returns ``key``, ``_seg_from`` (inclusive), ``_seg_to`` (inclusive, NULL =
    open), ``version_id`` and ``payload`` columns of the winner. Versions with
    a NULL start are never valid.
    """
    v = versions.where(F.col(start).isNotNull() & F.col(key).isNotNull())
    bounds = (v.select(key, F.col(start).alias("_b"))
              .unionByName(v.where(F.col(end).isNotNull())
                           .select(key, F.date_add(F.col(end), 1).alias("_b")))
              .distinct())
    w = Window.partitionBy(key).orderBy("_b")
    segments = bounds.select(key, F.col("_b").alias("_seg_from"),
                             F.date_sub(F.lead("_b").over(w), 1).alias("_seg_to"))
    covering = segments.join(v, key).where(
        (F.col(start) <= F.col("_seg_from"))
        & (F.col(end).isNull() | (F.col(end) >= F.col("_seg_from"))))
    best = covering.groupBy(key, "_seg_from", "_seg_to").agg(
        F.max(F.struct(F.col(start).alias("_s"), F.col(version_id).alias("_id"),
                       *[F.col(c) for c in payload])).alias("_w"))
    return best.select(key, "_seg_from", "_seg_to",
                       F.col("_w._id").alias(version_id),
                       *[F.col(f"_w.{c}").alias(c) for c in payload])


def attach_version(facts: DataFrame, fact_key: str, at: str, segments: DataFrame,
                   key: str) -> DataFrame:
    """Left-join each fact row to the segment of its key containing ``at``;
    rows without a matching segment (or with a NULL date) keep NULLs."""
    seg = segments.withColumnRenamed(key, "_seg_key")
    cond = ((facts[fact_key] == seg["_seg_key"])
            & (seg["_seg_from"] <= facts[at])
            & (seg["_seg_to"].isNull() | (seg["_seg_to"] >= facts[at])))
    return facts.join(seg, cond, "left").drop("_seg_key", "_seg_from", "_seg_to")
