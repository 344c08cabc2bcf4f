"""Incremental typed loads: merge or append what arrived since the last load.

A full rebuild reads the whole raw layer; these jobs read only the raw rows
ingested (or the source files landed) since the previous run and fold them
into the current typed table. Each produces the same rows a full rebuild
would, which is what the tests check.

* Customers and ERP records: the typed table keeps, next to each record, the
  columns that rank it. A batch's latest records are added to their buckets, and
  readers take the latest of each key; once a bucket has many folders, it is written anew.
* Product versions: a batch's versions are added, and end dates are worked out
  again where their product keys lie.
* Sales lines: whole source files are appended, each file once, with a record
  of loaded files written after the data.

Merged tables lie in hash buckets of a :class:`TableStore`. A merge touches
only the buckets of keys that the batch holds. The latest ingest time
merged is part of the same commit, so it and the rows can never disagree: a
batch that comes again adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key
from strata.plans import refresh, silver
from strata.plans.snapshots import TableStore
from strata.plans.warehouse import Warehouse, _hadoop_path
from strata.session import checkpointed
from strata.sources.raw import INGEST_TS, SOURCE_FILE

# Folders that a bucket of a merged table has at most.
_MOST_FOLDERS = 64


def rows_since_merge(store: TableStore, table: str, raw: DataFrame) -> DataFrame:
    """Raw rows ingested since the last merge into ``table``; the filter reaches the parquet scan."""
    store.reload()
    mark = store.state["marks"].get(table)
    return raw if mark is None else raw.where(F.col(INGEST_TS) > F.timestamp_micros(F.lit(mark)))


def touched_buckets(store: TableStore, table: str, rows: DataFrame, key: str) -> set[int]:
    """The buckets of the keys in ``rows``; notes their latest ingest time as merged."""
    found = rows.groupBy(store.bucket(key).alias("bucket")).agg(F.max(F.unix_micros(INGEST_TS)).alias("latest")).collect()
    if found:
        store.state["marks"][table] = max(store.state["marks"].get(table, 0), *[r.latest for r in found])
    return {r.bucket for r in found}


def merge_latest(store: TableStore, table: str, rows: DataFrame, key: str, order: list[str]) -> bool:
    """Merge ``rows`` into a table that keeps the latest record of each key, and commit; returns whether there were any.

    What the table holds is read and written again only once in ``_MOST_FOLDERS`` merges.
    """
    touched = touched_buckets(store, table, rows, key)
    if not touched:
        return False
    folders = [store.parts(table).get(str(bucket), []) for bucket in touched]
    full = any(len(part) >= _MOST_FOLDERS for part in folders)
    if full:
        rows = store.read_files(table, [f for part in folders for f in part]).select(*rows.columns).unionByName(rows)
    latest = silver.with_load_time(latest_per_key(rows, [key], order, [c for c in rows.columns if c != key]))
    if full:
        store.replace_buckets(table, latest, key, touched)
    else:
        store.add(table, store.write(table, latest, store.bucket(key)))
    store.keep_latest(table, key, order)
    store.commit()
    return True


# --------------------------------------------------------------------------- customers

CUSTOMERS, PRODUCTS = "silver.crm_cust_info", "silver.crm_prd_info"


def merge_customer_rows(store: TableStore, batch: DataFrame) -> bool:
    """Merge raw customer rows, whatever their ingest time, and commit; returns whether there were any."""
    refresh.declare_tables(store)
    return merge_latest(store, CUSTOMERS, silver.identified_customers(batch).select(*refresh.CUSTOMER_STORED), "cst_id", silver.CUSTOMER_RANK)


def upsert_customers(store: TableStore, raw: DataFrame) -> bool:
    """Merge the raw customer rows ingested since the last merge into the typed
    customer table; returns whether anything new arrived."""
    return merge_customer_rows(store, rows_since_merge(store, CUSTOMERS, raw))


def customers_view(store: TableStore) -> DataFrame:
    """The typed customer table."""
    return store.read(CUSTOMERS).select(*silver.CUSTOMER_COLUMNS, silver.LOAD_TIME)


# --------------------------------------------------------------------------- ERP

def _merge_erp(store: TableStore, table: str, rows: DataFrame, order: list[str]) -> bool:
    rows = rows.where(F.col("cid").isNotNull())
    store.declare(table, silver.with_load_time(rows).schema)
    return merge_latest(store, table, rows, "cid", order)


def upsert_erp_customers(store: TableStore, raw: DataFrame, as_of: dt.date | str | None = None,
                         table: str = "silver.erp_customers_merged") -> bool:
    """Merge newly ingested ERP demographics into ``table``.

    A later record replaces the whole earlier one of its id, NULLs included;
    of records ingested together the one with the later birth date, then the
    greater gender, counts. Rows without an id are left out.
    """
    rows = silver.erp_customers_from_raw(rows_since_merge(store, table, raw), as_of, carry=(INGEST_TS,))
    return _merge_erp(store, table, rows, [INGEST_TS, "bdate", "gen"])


def upsert_erp_locations(store: TableStore, raw: DataFrame, table: str = "silver.erp_locations_merged") -> bool:
    """Merge newly ingested ERP locations into ``table``, like the
    demographics; of records ingested together the greater country counts."""
    rows = silver.erp_locations_from_raw(rows_since_merge(store, table, raw), carry=(INGEST_TS,))
    return _merge_erp(store, table, rows, [INGEST_TS, "cntry"])


# --------------------------------------------------------------------------- products

def upsert_products(store: TableStore, raw: DataFrame) -> bool:
    """Add the raw product rows ingested since the last merge to the typed
    product table; returns whether anything new arrived."""
    batch = rows_since_merge(store, PRODUCTS, raw)
    refresh.declare_tables(store)
    touched = touched_buckets(store, PRODUCTS, silver.product_fields(batch, (INGEST_TS,)), "prd_key")
    if touched:
        refresh.merge_products(store, batch, touched)
        store.commit()
    return bool(touched)


def products_view(store: TableStore) -> DataFrame:
    """The typed product-version table."""
    return store.read(PRODUCTS).select(*silver.PRODUCT_COLUMNS, silver.LOAD_TIME)


# --------------------------------------------------------------------------- sales

def _record_dir(wh: Warehouse, table: str) -> str:
    return f"{wh.table_dir('silver', table)}/_loaded_files"


def loaded_files(wh: Warehouse, table: str) -> DataFrame | None:
    """The record of loaded source files (``_source_file``, ``run``), or None."""
    fs, p = _hadoop_path(wh.spark, _record_dir(wh, table))
    if not fs.exists(p):
        return None
    return wh.spark.read.parquet(_record_dir(wh, table))


def append_new_sales_files(wh: Warehouse, raw: DataFrame, table: str = "sales_appended") -> str | None:
    """Append to ``silver.<table>`` the typed lines of every source file not
    loaded before; returns the run folder, or None when no file is new.

    New files are found by name alone (one column of the raw table against the
    record, one row per loaded file), and only their rows are typed. The run's
    lines are written to their own run folder first; the run's file names are
    added to the record only after that write has committed. Readers read only
    runs named in the record, so a run that failed half-way is never seen and
    its files load again later.
    """
    record = loaded_files(wh, table)
    files = raw.select(SOURCE_FILE).distinct()
    if record is not None:
        files = files.join(record.select(SOURCE_FILE), SOURCE_FILE, "left_anti")
    files = checkpointed(files)
    if files.isEmpty():
        return None
    new = raw.join(files, SOURCE_FILE, "left_semi")
    run = f"run={dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    folder = f"{wh.table_dir('silver', table)}/{run}"
    silver.with_load_time(silver.sales_from_raw(new)).write.mode("errorifexists").parquet(folder)
    files.withColumn("run", F.lit(run)).write.mode("append").parquet(_record_dir(wh, table))
    return folder


def read_appended_sales(wh: Warehouse, table: str = "sales_appended") -> DataFrame:
    """The typed sales table: the lines of every run named in the record."""
    record = loaded_files(wh, table)
    if record is None:
        raise FileNotFoundError(f"silver.{table} has no loaded files yet")
    runs = sorted({r[0] for r in record.select("run").distinct().collect()})
    return wh.spark.read.parquet(*[f"{wh.table_dir('silver', table)}/{run}" for run in runs])
