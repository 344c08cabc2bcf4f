"""Lasting integer keys for the members of the reporting layer.

Every customer and product gets a key in the first refresh that knows it, and
keeps it. Members that only sales know get one too, and an empty row in their
dimension that is filled in once they are delivered. Keys, dimensions and the sales
fact switch in one commit, so a refresh that stops half-way gives out no
key, and repeating it gives no member a second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.gold import FACT_COLUMNS
from strata.plans.snapshots import TableStore
from strata.session import checkpointed

MEMBERS = "gold.members"
FACT = "gold.keyed_fact_sales"
# Each dimension's natural key, and its table with lasting keys.
DIMENSIONS = {"customer": ("customer_id", "gold.keyed_customers"), "product": ("product_key", "gold.keyed_products")}
MEMBER_COLUMNS = (T.StructType().add("dimension", "string").add("natural_key", "string").add("surrogate_key", "long")
                  .add("first_refresh", "integer"))


def numbered(rows: DataFrame, column: str, after: int) -> DataFrame:
    """Number ``rows`` without gaps from ``after`` + 1 on, in no particular order.

    Each task numbers its own rows and starts where those before it end, so
    rows are never brought together in one task; only a count per task is.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = checkpointed(rows.select("*", F.spark_partition_id().alias("_task"), place.alias("_place")))
    before = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    starts = placed.groupBy("_task").count().select("_task", before.alias("_start"))
    return (placed.join(F.broadcast(starts), "_task")
            .select(*rows.columns, (F.col("_start") + F.col("_place") + 1 + after).alias(column)))


def _add_members(store: TableStore, dimension: str, keys: DataFrame, refresh: int) -> DataFrame:
    """Give keys to those ``keys`` (one column) that have none; returns all members of the dimension."""
    known = store.read(MEMBERS, [dimension])
    natural = keys.select(F.col(keys.columns[0]).cast("string").alias("natural_key")).where("natural_key is not null").distinct()
    highest = known.agg(F.max("surrogate_key")).first()[0] or 0
    new = numbered(natural.join(known, "natural_key", "left_anti"), "surrogate_key", highest)
    store.append(MEMBERS, new.select(F.lit(dimension).alias("dimension"), "natural_key", "surrogate_key",
                                     F.lit(refresh).alias("first_refresh")), dimension)
    return store.read(MEMBERS, [dimension])


def _replace(store: TableStore, table: str, rows: DataFrame) -> None:
    written = store.write(table, rows)
    store.parts(table).clear()
    store.add(table, written)


def refresh_keyed_layer(store: TableStore, dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame) -> int:
    """Publish the dimensions and the sales fact with lasting keys; returns the number of the refresh.

    ``gold.keyed_customers`` and ``gold.keyed_products`` have a row per member,
    with ``inferred`` true where only sales know it. ``gold.keyed_fact_sales`` has
    every line of ``fact`` with ``customer_sk`` and ``product_sk``, NULL where the line
    names no customer or product.
    """
    store.reload()
    store.declare(MEMBERS, MEMBER_COLUMNS)
    refresh = store.state["marks"].get(MEMBERS, 0) + 1
    lines = fact.select(*FACT_COLUMNS)
    for dimension, rows in (("customer", dim_customers), ("product", dim_products)):
        key, table = DIMENSIONS[dimension]
        members = _add_members(store, dimension, rows.select(key).union(fact.select(key)), refresh)
        keys = members.select(F.col("natural_key").cast(rows.schema[key].dataType).alias(key), "surrogate_key")
        described = rows.withColumn("_described", F.lit(True))
        _replace(store, table, keys.join(described, key, "left").select(
            "surrogate_key", F.col("_described").isNull().alias("inferred"), *rows.columns))
        lines = lines.join(keys.withColumnRenamed("surrogate_key", f"{dimension}_sk"), key, "left")
    _replace(store, FACT, lines.select("customer_sk", "product_sk", *FACT_COLUMNS))
    store.state["marks"][MEMBERS] = refresh
    store.commit()
    return refresh


def member_report(store: TableStore) -> DataFrame:
    """Every member with its key, the refresh that first knew it and whether only sales know it now."""
    inferred = [store.read(table).select(F.lit(dimension).alias("dimension"), "surrogate_key", "inferred")
                for dimension, (_, table) in DIMENSIONS.items()]
    return (store.read(MEMBERS).join(inferred[0].union(inferred[1]), ["dimension", "surrogate_key"])
            .select("dimension", "natural_key", "surrogate_key", "first_refresh", "inferred"))
