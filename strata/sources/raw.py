"""The raw (bronze) layer: six feed tables, every data column text.

A raw table is a Parquet table named ``<name>.parquet`` below a raw-layer root
folder. The streaming ingest in :mod:`strata.sources.landing` writes exactly
this layout, so the typed loads read a freshly ingested warehouse and a copy of
raw tables the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.parse import utc_date

# Data columns of each raw feed, in the order of the feed's CSV header.
RAW_COLUMNS: dict[str, list[str]] = {
    "crm_cust_info": ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                      "cst_marital_status", "cst_gndr", "cst_create_date"],
    "crm_prd_info": ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                          "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"],
    "erp_cust_az12": ["CID", "BDATE", "GEN"],
    "erp_loc_a101": ["CID", "CNTRY"],
    "erp_px_cat_g1v2": ["ID", "CAT", "SUBCAT", "MAINTENANCE"],
}

# Landing folder and file-name pattern of each feed, relative to the landing root.
FEED_GLOBS: dict[str, str] = {
    "crm_cust_info": "crm/cust_info*.csv",
    "crm_prd_info": "crm/prd_info*.csv",
    "crm_sales_details": "crm/sales_details*.csv",
    "erp_loc_a101": "erp/LOC_A101*.csv",
    "erp_cust_az12": "erp/CUST_AZ12*.csv",
    "erp_px_cat_g1v2": "erp/PX_CAT_G1V2*.csv",
}

RAW_TABLES = list(RAW_COLUMNS)

# Columns the ingest adds to every raw row.
INGEST_TS = "_ingest_ts"
SOURCE_FILE = "_source_file"


def raw_schema(name: str) -> T.StructType:
    """All-text data columns plus the two ingest columns."""
    fields = [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[name]]
    fields += [T.StructField(INGEST_TS, T.TimestampType()),
               T.StructField(SOURCE_FILE, T.StringType())]
    return T.StructType(fields)


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def loaded_path(root: str, name: str) -> str:
    """Rows added beside the stream. The stream's own folder shows only what its log lists."""
    return f"{root.rstrip('/')}/{name}_loaded.parquet"


def malformed_path(root: str, name: str) -> str:
    """Landed lines with too many or too few fields."""
    return f"{root.rstrip('/')}/{name}_malformed.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def declare_raw_tables(spark: SparkSession, root: str) -> None:
    """Write an empty table for every feed that has none yet."""
    for name in RAW_TABLES:
        if not path_exists(spark, raw_path(root, name)):
            spark.createDataFrame([], raw_schema(name)).write.parquet(raw_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root``.

    The schema is given, not inferred: a raw table is all text plus the two
    ingest columns by definition, and a given schema spares the footer reads
    of schema inference over every file of a large table. Rows that were added
    beside the stream are part of the table.
    """
    reader = spark.read.schema(raw_schema(name))
    table, more = reader.parquet(raw_path(root, name)), loaded_path(root, name)
    return table.union(reader.parquet(more)) if path_exists(spark, more) else table


def latest_ingest_date(spark: SparkSession, root: str, name: str = "crm_sales_details") -> Column:
    """UTC date of the latest ingest into a raw table, as a scalar subquery.

    Used as the default reference date ("today") of loads and reports, so that
    results depend on the data, not on the day a job happens to run.
    """
    return read_raw(spark, root, name).select(utc_date(F.max(INGEST_TS))).scalar()
