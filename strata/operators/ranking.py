"""Exact ranks and order statistics without a single-partition window.

A window ``ORDER BY value`` without ``PARTITION BY`` moves every row to one
task, and a window per group moves a whole hot group to one task. Here ranks
come from prefix sums over a range-partitioned histogram instead:

1. count rows per distinct ``(group, value)`` (pre-aggregated map-side);
2. range-partition that histogram by ``(group, value)`` so every task holds a
   contiguous slice of the global order, and materialise it with a reliable
   checkpoint so both uses below see the same partitioning;
3. per ``(task, group)`` total the counts - at most one row per group per
   task - and turn those totals into offsets with a window over the few tasks
   a group spans;
4. inside each task, a running sum over its own slice plus the offset gives,
   for each distinct value, how many rows of its group lie strictly below it.

Only the histogram and the per-task totals move; each task handles a slice of
bounded size however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first()


def count_below(df: DataFrame, value: str, group: Sequence[str] = (), descending: bool = False,
                partitions: int | None = None) -> DataFrame:
    """Histogram of ``value`` per ``group`` with exact rank statistics.

    Returns one row per distinct ``(group..., value)`` with columns ``count``
    (rows holding it), ``below`` (rows of the group strictly before it in the
    chosen direction), ``distinct_below`` (distinct values strictly before
    it) and ``group_rows`` (rows of the group). NULL values are ignored.
    """
    group = list(group)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*group, value).agg(F.count(F.lit(1)).alias("count")))
    ordering = [F.col(g).asc_nulls_first() for g in group] + [_sort(value, descending)]
    ranged = (hist.repartitionByRange(n_parts, *ordering)
              .withColumn("_task", F.spark_partition_id())
              .checkpoint(eager=True))

    per_task = ranged.groupBy("_task", *group).agg(F.sum("count").alias("_tot"),
                                                   F.count(F.lit(1)).alias("_dtot"))
    span = Window.partitionBy(*group).orderBy("_task") if group else Window.orderBy("_task")
    before = span.rowsBetween(Window.unboundedPreceding, -1)
    whole = span.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_task.select(
        "_task", *group,
        F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_dtot").over(before), F.lit(0)).alias("_doff"),
        F.sum("_tot").over(whole).alias("group_rows"))

    local = Window.partitionBy("_task", *group).orderBy(_sort(value, descending))
    running = ranged.select(
        "_task", *group, value, "count",
        (F.sum("count").over(local.rowsBetween(Window.unboundedPreceding, -1))).alias("_run"),
        (F.row_number().over(local) - 1).alias("_drun"))
    out = running.join(offsets, ["_task", *group])
    return out.select(
        *group, value, "count",
        (F.coalesce("_run", F.lit(0)) + F.col("_off")).alias("below"),
        (F.col("_drun") + F.col("_doff")).alias("distinct_below"),
        "group_rows")
