"""Repair rules for sales line amounts.

A raw sales line carries sales ``s``, quantity ``q`` and unit price ``p`` (all
parsed to INT, possibly NULL). The typed load derives:

* price: ``|x|`` rounded half away from zero, where ``x = p`` unless ``p`` is
  NULL or 0, in which case ``x = s / q`` as a real quotient when ``q`` is
  neither NULL nor 0;
* sales: ``q * price`` when that is known, else ``s`` when it is positive,
  else NULL. This is the same as "recompute when ``s`` is NULL, not positive
  or differs from ``q * price``", written without three-valued pitfalls.

Products are computed in BIGINT and narrowed with ``try_cast`` so an overflow
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_price(price: Column | str, sales: Column | str, quantity: Column | str) -> Column:
    p, s, q = _col(price), _col(sales), _col(quantity)
    derived = F.when(q.isNotNull() & (q != 0), s.cast("double") / q.cast("double"))
    x = F.coalesce(F.when(p != 0, p.cast("double")), derived)
    return F.round(F.abs(x), 0).try_cast("int")


def line_product(quantity: Column | str, price: Column | str) -> Column:
    """``quantity * price`` as INT, NULL when either is NULL or on overflow."""
    return (_col(quantity).cast("bigint") * _col(price).cast("bigint")).try_cast("int")


def repair_sales(sales: Column | str, quantity: Column | str, repaired_price: Column | str) -> Column:
    s = _col(sales)
    return F.coalesce(line_product(quantity, repaired_price), F.when(s > 0, s))
