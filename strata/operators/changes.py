"""What changed between two states of a table with a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values.

    Returns ``key``, ``change`` (``inserted`` or ``updated``),
    ``changed_columns`` (names of the differing columns in table order, joined
    by commas; NULL for inserted rows) and the other columns of ``after``.
    NULL equals NULL, and text is compared exactly.
    """
    columns = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*columns).alias("_old"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in columns]))
    inserted = F.col("_old").isNull()
    return (after.join(old, key, "left").withColumn("_names", differing)
            .where(inserted | (F.size("_names") > 0))
            .select(key, F.when(inserted, "inserted").otherwise("updated").alias("change"),
                    F.when(~inserted, F.array_join("_names", ",")).alias("changed_columns"), *columns))
