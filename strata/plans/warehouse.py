"""Warehouse layout, atomic table replacement and the end-to-end refresh runs.

Layout below a warehouse root on shared storage::

    <root>/bronze/<feed>.parquet        raw tables (streaming file-sink output)
    <root>/silver/<table>/v=<stamp>     typed tables, one folder per load
    <root>/gold/<table>/v=<stamp>       reporting tables, one folder per load
    <root>/_checkpoints/<query>         streaming progress records

A typed or reporting table is replaced by writing a complete new version
folder; Spark's job commit writes ``_SUCCESS`` last, and readers take the
newest version that has it. A reader therefore sees either the previous or
the new table, never a half-written one, and a failed load leaves the current
version in place. Jobs that publish often remove the versions they replaced
after a retention period (``Warehouse.remove_replaced``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.quality import customer_id_quarantine_from
from strata.session import checkpoint_root
from strata.sources.raw import RAW_TABLES, declare_raw_tables, read_raw

LAYERS = ("bronze", "silver", "gold")

# Typed table names (as the audit reports them) and the raw feed each reads.
SILVER_TABLES = {
    "crm_cust_info": "crm_cust_info",
    "crm_prd_info": "crm_prd_info",
    "crm_sales_details": "crm_sales_details",
    "erp_cust_az12": "erp_cust_az12",
    "erp_loc_a101": "erp_loc_a101",
    "erp_px_cat_g1v2": "erp_px_cat_g1v2",
}
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
# Time of publication in the name of a version folder.
STAMP = "%Y%m%dT%H%M%S%f"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def default_warehouse_root(spark: SparkSession) -> str:
    """``strata.warehouse.dir`` when set, else a folder below the session's
    shared checkpoint directory."""
    root = spark.conf.get("strata.warehouse.dir", None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark)}/strata-warehouse"


class Warehouse:
    """Paths and table versions of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_warehouse_root(spark)).rstrip("/")
        self.published: set[str] = set()

    # layout
    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint_dir(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"

    def create_layers(self) -> None:
        """Create the layer folders if missing (idempotent)."""
        for layer in (*LAYERS, "_checkpoints"):
            fs, p = _hadoop_path(self.spark, f"{self.root}/{layer}")
            if not fs.exists(p):
                fs.mkdirs(p)

    # versions
    def versions(self, layer: str, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        fs, p = _hadoop_path(self.spark, self.table_dir(layer, name))
        if not fs.exists(p):
            return []
        done = []
        for status in fs.listStatus(p):
            vname = status.getPath().getName()
            if status.isDirectory() and vname.startswith("v="):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    done.append(vname)
        return sorted(done)

    def current_path(self, layer: str, name: str) -> str | None:
        found = self.versions(layer, name)
        return f"{self.table_dir(layer, name)}/{found[-1]}" if found else None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {layer}.{name} below {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def publish(self, layer: str, name: str, df: DataFrame, at: dt.datetime | None = None) -> str:
        """Write ``df`` as a new complete version of ``layer.name``, published
        ``at`` a given time or now."""
        stamp = (at or dt.datetime.now(dt.timezone.utc)).strftime(STAMP)
        path = f"{self.table_dir(layer, name)}/v={stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self.published.add(path)
        return path

    def remove_replaced(self, layer: str, name: str, keep: dt.timedelta, now: dt.datetime | None = None) -> None:
        """Delete versions that were replaced more than ``keep`` ago.

        The current version always stays, and one just replaced stays for those
        still reading it. Only versions that this object published are deleted,
        so a resident job cleans up after itself and after no one else.
        """
        found = self.versions(layer, name)
        limit = (now or dt.datetime.now(dt.timezone.utc)) - keep
        for version, successor in zip(found, found[1:]):
            path = f"{self.table_dir(layer, name)}/{version}"
            if path in self.published and published_at(successor) < limit:
                fs, p = _hadoop_path(self.spark, path)
                fs.delete(p, True)
                self.published.remove(path)


def published_at(version: str) -> dt.datetime:
    """When a version folder was published (UTC)."""
    return dt.datetime.strptime(version[2:].split("-")[0], STAMP).replace(tzinfo=dt.timezone.utc)


def version_audit(wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """Every version of the given (layer, name) tables, with its time of
    publication, whether it is the current one, and its rows."""
    parts = []
    for layer, name in tables:
        found = wh.versions(layer, name)
        for version in found:
            parts.append(wh.spark.read.parquet(f"{wh.table_dir(layer, name)}/{version}").select(
                F.lit(f"{layer}.{name}").alias("table_name"), F.lit(published_at(version)).alias("published_at"),
                F.lit(version == found[-1]).alias("is_current"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def reload_table(wh: Warehouse, layer: str, name: str, df: DataFrame, columns: list[str]) -> str:
    """Fully replace a table with ``df``: columns in declared order plus the
    load timestamp, published atomically as a new version."""
    return wh.publish(layer, name, silver.with_load_time(df.select(*columns)))


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and its ``rows_after`` count."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_after"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def silver_frames(spark: SparkSession, raw_root: str, as_of=None) -> dict[str, DataFrame]:
    """The six typed tables as plans over the raw tables below ``raw_root``."""
    from strata.plans.layers import Layers
    layers = Layers(spark, raw_root, as_of)
    return {
        "crm_cust_info": layers.customers,
        "crm_prd_info": layers.products,
        "crm_sales_details": layers.sales,
        "erp_cust_az12": layers.erp_customers,
        "erp_loc_a101": layers.erp_locations,
        "erp_px_cat_g1v2": layers.erp_categories,
    }


def silver_row_count_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Row counts of the six typed tables built from the raw tables."""
    frames = silver_frames(spark, raw_root)
    return row_count_audit({f"silver.{name}": df for name, df in frames.items()})


def rebuild_silver(wh: Warehouse, raw_root: str | None = None, as_of=None) -> dict[str, str]:
    """Rebuild all six typed tables from the raw layer; returns version paths.

    Raw customer rows without a valid id go to ``silver.crm_cust_info_quarantine``.
    """
    raw_root = raw_root or wh.bronze_root
    wh.publish("silver", "crm_cust_info_quarantine",
               customer_id_quarantine_from(read_raw(wh.spark, raw_root, "crm_cust_info")))
    frames = silver_frames(wh.spark, raw_root, as_of)
    return {name: reload_table(wh, "silver", name, df, list(df.columns))
            for name, df in frames.items()}


def read_silver(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("silver", name).drop(silver.LOAD_TIME) for name in SILVER_TABLES}


def rebuild_gold(wh: Warehouse, typed: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the reporting tables from typed tables; dimensions are written
    before the fact (which flags keys against the written dimensions)."""
    dim_c = gold.dim_customers_from(typed["crm_cust_info"], typed["erp_cust_az12"], typed["erp_loc_a101"])
    dim_p = gold.dim_products_from(typed["crm_prd_info"], typed["erp_px_cat_g1v2"])
    reload_table(wh, "gold", "dim_customers", dim_c, gold.DIM_CUSTOMER_COLUMNS)
    reload_table(wh, "gold", "dim_products", dim_p, gold.DIM_PRODUCT_COLUMNS)
    fact = gold.fact_sales_from(typed["crm_sales_details"], wh.read("gold", "dim_customers"),
                                wh.read("gold", "dim_products"))
    reload_table(wh, "gold", "fact_sales", fact, gold.FACT_COLUMNS)
    return row_count_audit({f"gold.{name}": wh.read("gold", name) for name in GOLD_TABLES})


def gold_refresh(spark: SparkSession, raw_root: str, warehouse_root: str | None = None,
                 as_of=None) -> DataFrame:
    """Rebuild the customer and product dimensions and the sales fact from the
    typed layer over ``raw_root``; returns the row count of each table."""
    wh = Warehouse(spark, warehouse_root)
    wh.create_layers()
    counts = rebuild_gold(wh, silver_frames(spark, raw_root, as_of))
    return counts.withColumnRenamed("rows_after", "rows")


def warehouse_refresh(spark: SparkSession, landing_root: str, warehouse_root: str | None = None,
                      as_of=None) -> DataFrame:
    """One full, re-runnable refresh: create the layers if missing, ingest new
    landing files into the six raw tables, rebuild the six typed tables and
    return their row counts. Feeds that have not landed yet have empty tables. A run with no new files leaves the raw tables
    unchanged and rebuilds identical typed tables."""
    from strata.sources.landing import refresh_bronze
    wh = Warehouse(spark, warehouse_root)
    wh.create_layers()
    refresh_bronze(spark, landing_root, wh)
    declare_raw_tables(spark, wh.bronze_root)
    rebuild_silver(wh, as_of=as_of)
    typed = {name: wh.read("silver", name) for name in SILVER_TABLES}
    return row_count_audit({f"silver.{name}": df for name, df in typed.items()})


__all__ = ["Warehouse", "RAW_TABLES", "gold_refresh", "warehouse_refresh", "silver_row_count_audit",
           "row_count_audit", "reload_table", "rebuild_silver", "rebuild_gold"]
