"""Latest record per key.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns and whose trailing fields are the payload. Struct comparison
is field by field, so the maximum is the row with the greatest ordering value,
ties broken by the next ordering column and finally by the payload itself:
identical records stay identical and the result never depends on input order.

Spark plans it as a partial aggregate before the shuffle and a final one
after, so each map task sends at most one row per key it has seen; a hot key
(including the NULL key) costs no more shuffle volume than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per distinct ``key`` with the payload of its latest row.

    ``order`` lists the ordering columns, most significant first. NULL ordering
    values sort lowest. Returns the key columns and the payload columns.
    """
    key, order, payload = list(key), list(order), list(payload)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload])
