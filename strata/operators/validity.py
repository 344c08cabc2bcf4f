"""Validity ranges of versioned records (type-2 history).

A version is valid from its start date until the day before the next
version of the same key starts; the last version stays open (NULL end).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpointed


def end_dates_from_next_start(df: DataFrame, key: str, start: str, end: str,
                              tie_break: str | None = None) -> DataFrame:
    """Add ``end`` = next version's ``start`` minus one day.

    Versions of one ``key`` are ordered by ``start`` then ``tie_break``, both
    ascending with NULL first. The end is NULL for the last version and when
    the next version's start is NULL. Same-day versions therefore end the day
    before they start, which the quality report counts.

    One shuffle on ``key`` and a sort within it; the window reads one row
    ahead, so memory per task stays bounded by the spillable window buffer.
    """
    order = [F.col(start).asc_nulls_first()]
    if tie_break is not None:
        order.append(F.col(tie_break).asc_nulls_first())
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(end, F.date_sub(F.lead(start).over(w), 1))


def end_dates_in_slices(df: DataFrame, key: str, start: str, end: str, tie_break: str,
                        slices: int | None = None) -> DataFrame:
    """The same as :func:`end_dates_from_next_start`, for keys that may hold a large share of all rows.

    Rows are dealt by ranges of key, start and tie-break, so one key spreads
    over many tasks. Each looks ahead within its slice; the last row of a key in
    a slice takes the start of the key's first row in the next one. Rows are
    kept in the checkpoint folder once, so that slices stay the same throughout.
    """
    number = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = checkpointed(df.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(start).alias("start"), F.col(tie_break).alias("tie"))
                         .repartitionByRange(number, F.col("key").asc_nulls_first(), F.col("start").asc_nulls_first(),
                                             F.col("tie").asc_nulls_first())
                         .withColumn("slice", F.spark_partition_id()))
    within = Window.partitionBy("slice", "key").orderBy(F.col("start").asc_nulls_first(), F.col("tie").asc_nulls_first())
    firsts = (dealt.groupBy("slice", "key").agg(F.min(F.struct("start", "tie")).alias("first"))
              .select("slice", F.col("key").alias("same"), F.lead("first.start").over(Window.partitionBy("key").orderBy("slice")).alias("next")))
    looked = dealt.select("*", F.lead("start").over(within).alias("ahead"), F.lead(F.lit(True)).over(within).alias("more"))
    joined = looked.join(firsts.withColumnRenamed("slice", "of"), (F.col("slice") == F.col("of")) & F.col("key").eqNullSafe(F.col("same")))
    next_start = F.when(F.col("more"), F.col("ahead")).otherwise(F.col("next"))
    return joined.select("row", F.date_sub(next_start, 1).alias(end)).select("row.*", end)
