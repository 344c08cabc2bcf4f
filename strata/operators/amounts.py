"""Order-level pairing of sales lines without a pairwise self-join.

Pairing every line ``a`` of an order with every line ``b`` of the same order
yields ``n * n`` rows for an order of ``n`` lines. A self-join on the order
number materialises those pairs through one shuffle partition per order, so a
single very large order lands in one task. The pairs, however, differ only in
the value taken from ``b``:

* when ``a``'s own value is known, all ``n`` pairs carry it, so ``a`` is simply
  repeated ``n`` times;
* otherwise pair ``(a, b)`` carries ``b``'s value, so ``a`` is repeated once per
  line of the order with each distinct ``b`` value, as often as it occurs.

Both cases need only compact per-order statistics — the line count, and the
count per distinct sibling value — which Spark pre-aggregates map-side. The
repetition is generated by ``explode`` on the executor holding ``a``, so the
``n * n`` output is spread over the tasks that hold the order's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_with_order_lines(rows: DataFrame, order_key: str, own_value: str,
                          sibling_value: Column, out: str) -> DataFrame:
    """Expand each row into one row per line of its order.

    ``own_value`` names a column of the row; ``sibling_value`` is evaluated on
    the paired line. Output column ``out`` is the row's own value when non-NULL,
    else the paired line's ``sibling_value``. Rows with a NULL ``order_key``
    pair with nothing and are dropped.
    """
    keyed = rows.where(F.col(order_key).isNotNull())
    per_value = (keyed.groupBy(order_key, sibling_value.alias("_sib"))
                 .agg(F.count(F.lit(1)).alias("_cnt")))
    per_order = per_value.groupBy(order_key).agg(F.sum("_cnt").alias("_lines"))

    known = (keyed.where(F.col(own_value).isNotNull())
             .join(per_order, order_key)
             .withColumn(out, F.col(own_value))
             .withColumn("_rep", F.col("_lines")))
    unknown = (keyed.where(F.col(own_value).isNull())
               .join(per_value, order_key)
               .withColumn(out, F.col("_sib"))
               .withColumn("_rep", F.col("_cnt")))
    cols = [c for c in rows.columns if c != out] + [out, "_rep"]
    both = known.select(*cols).unionByName(unknown.select(*cols))
    return (both.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rep").cast("int"))))
            .drop("_rep", "_copy"))
