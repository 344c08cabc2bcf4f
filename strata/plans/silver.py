"""Typed (silver) loads: raw feed rows in, typed and cleaned rows out.

Each ``*_from_raw`` builder is a pure DataFrame transformation without the
load timestamp, so it can be tested and compared on its own; the job functions
named after the typed tables read the raw layer below a root folder and add
``dwh_create_date``. Writing is done by :mod:`strata.plans.warehouse`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.amounts import line_product, repair_price, repair_sales
from strata.functions.parse import (create_time_or_floor, null_if_after, parse_compact_date,
                                    parse_int, parse_iso_date)
from strata.functions.text import (GENDER, MARITAL_STATUS, PRODUCT_LINE, category_of_key,
                                   clean_text, decode_code, expand_country, product_of_key,
                                   remove_char, strip_prefix)
from strata.operators.amounts import pair_with_order_lines
from strata.operators.latest import latest_per_key
from strata.operators.validity import end_dates_from_next_start
from strata.sources.raw import INGEST_TS, SOURCE_FILE, read_raw

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]
PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                   "prd_start_dt", "prd_end_dt"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
ERP_CUSTOMER_COLUMNS = ["cid", "bdate", "gen"]
ERP_LOCATION_COLUMNS = ["cid", "cntry"]
ERP_CATEGORY_COLUMNS = ["id", "cat", "subcat", "maintenance"]

LOAD_TIME = "dwh_create_date"
# What ranks the records of one customer, most important first.
CUSTOMER_RANK = ["_create_time", INGEST_TS, SOURCE_FILE]


def with_load_time(df: DataFrame) -> DataFrame:
    """Append the load timestamp column (one value per query)."""
    return df.withColumn(LOAD_TIME, F.current_timestamp())


# --------------------------------------------------------------------------- customers

def customer_fields(raw: DataFrame) -> DataFrame:
    """Cleaned customer columns of every raw row, with the ordering columns."""
    return raw.select(
        parse_int("cst_id").alias("cst_id"),
        F.col("cst_key"),
        clean_text("cst_firstname").alias("cst_firstname"),
        clean_text("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_code("cst_gndr", GENDER).alias("cst_gndr"),
        parse_iso_date("cst_create_date").alias("cst_create_date"),
        create_time_or_floor("cst_create_date").alias("_create_time"),
        F.col(INGEST_TS), F.col(SOURCE_FILE),
    )


def identified_customers(raw: DataFrame) -> DataFrame:
    """Cleaned customer columns of the raw rows that have an id, valid or not."""
    return customer_fields(raw.where(F.col("cst_id").isNotNull()))


def customers_from_raw(raw: DataFrame) -> DataFrame:
    """One row per parsed customer id holding its latest record.

    Rows whose raw id is NULL are dropped before parsing; ids that do not parse
    collapse into one NULL-id row. The latest record is the one with the latest
    create time (missing or invalid dates rank as 1900-01-01), ties going to
    the later ingest time.
    """
    latest = latest_per_key(identified_customers(raw), key=["cst_id"], order=CUSTOMER_RANK,
                            payload=CUSTOMER_COLUMNS[1:])
    return latest.select(*CUSTOMER_COLUMNS)


def silver_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed customer table: latest record per customer id, cleaned."""
    return with_load_time(customers_from_raw(read_raw(spark, raw_root, "crm_cust_info")))


# --------------------------------------------------------------------------- products

def product_fields(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed product-version columns of every raw row, without end dates,
    followed by the raw columns named in ``carry``."""
    return raw.select(
        parse_int("prd_id").alias("prd_id"),
        category_of_key("prd_key").alias("cat_id"),
        product_of_key("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        parse_int("prd_cost").alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE).alias("prd_line"),
        parse_iso_date("prd_start_dt").alias("prd_start_dt"),
        *[F.col(c) for c in carry],
    )


def products_from_raw(raw: DataFrame) -> DataFrame:
    """One row per raw product version with its validity end date.

    The end date is the next version's start minus one day among versions of
    the same product key ordered by start date then version id (NULL first).
    """
    versions = end_dates_from_next_start(product_fields(raw), key="prd_key",
                                         start="prd_start_dt", tie_break="prd_id",
                                         end="prd_end_dt")
    return versions.select(*PRODUCT_COLUMNS)


def silver_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed product-version table with validity end dates."""
    return with_load_time(products_from_raw(read_raw(spark, raw_root, "crm_prd_info")))


# --------------------------------------------------------------------------- sales

def sales_fields(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsed sales columns of every raw row: typed keys and dates, the parsed
    raw amounts ``_s``, ``_q``, ``_p``, the repaired price and the raw
    columns named in ``carry``."""
    parsed = raw.select(
        F.col("sls_ord_num"), F.col("sls_prd_key"),
        parse_int("sls_cust_id").alias("sls_cust_id"),
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        parse_int("sls_sales").alias("_s"),
        parse_int("sls_quantity").alias("_q"),
        parse_int("sls_price").alias("_p"),
        *[F.col(c) for c in carry],
    )
    return parsed.withColumn("sls_price", repair_price("_p", "_s", "_q"))


def sales_from_raw(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw sales line; amounts repaired from the line's own
    values. Repeated lines and NULL order numbers are kept. Raw columns named
    in ``carry`` follow the typed ones."""
    rows = sales_fields(raw, carry)
    return rows.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", repair_sales("_s", "_q", "sls_price").alias("sls_sales"),
        F.col("_q").alias("sls_quantity"), "sls_price", *carry)


def sales_order_join_from_raw(raw: DataFrame) -> DataFrame:
    """The sales load in its order-joined form.

    Every line ``a`` is paired with every line ``b`` of the same non-NULL
    order number (``a`` itself included), so an order of ``n`` lines yields
    ``n * n`` rows; NULL order numbers yield nothing. Row ``(a, b)`` carries
    ``a``'s typed columns, with sales ``q * price`` of ``a`` when known, else
    ``b``'s parsed sales when positive, else NULL.
    """
    rows = sales_fields(raw).withColumn("_qp", line_product("_q", "sls_price"))
    paired = pair_with_order_lines(
        rows, order_key="sls_ord_num",
        own_value="_qp",
        sibling_value=F.when(F.col("_s") > 0, F.col("_s")),
        out="sls_sales")
    return paired.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", F.col("_q").alias("sls_quantity"), "sls_price")


def silver_sales_line(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed sales table, one row per raw line."""
    return with_load_time(sales_from_raw(read_raw(spark, raw_root, "crm_sales_details")))


def silver_sales_order_join(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed sales table in its order-joined form (n lines -> n * n rows)."""
    return with_load_time(sales_order_join_from_raw(read_raw(spark, raw_root, "crm_sales_details")))


# --------------------------------------------------------------------------- ERP

def erp_customers_from_raw(raw: DataFrame, as_of: dt.date | str | None = None,
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """ERP demographics: ``NAS`` prefix stripped, future birth dates nulled
    (later than ``as_of``, default today), gender decoded. Raw columns named
    in ``carry`` follow the typed ones."""
    return raw.select(
        strip_prefix("CID", "NAS").alias("cid"),
        null_if_after(parse_iso_date("BDATE"), as_of).alias("bdate"),
        decode_code("GEN", GENDER).alias("gen"),
        *carry,
    )


def erp_locations_from_raw(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """ERP locations: dashes dropped from ids, country codes expanded. Raw
    columns named in ``carry`` follow the typed ones."""
    return raw.select(remove_char("CID", "-").alias("cid"),
                      expand_country("CNTRY").alias("cntry"), *carry)


def erp_categories_from_raw(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """ERP categories: an unchanged copy of the raw rows. Raw columns named in
    ``carry`` follow."""
    return raw.select(F.col("ID").alias("id"), F.col("CAT").alias("cat"),
                      F.col("SUBCAT").alias("subcat"),
                      F.col("MAINTENANCE").alias("maintenance"), *carry)


def silver_erp_customers(spark: SparkSession, raw_root: str,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Typed ERP demographics table.

    Birth dates later than ``as_of``, by default today, are nulled.
    """
    limit = as_of if as_of is not None else F.current_date()
    return with_load_time(erp_customers_from_raw(read_raw(spark, raw_root, "erp_cust_az12"), limit))


def silver_erp_locations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed ERP location table."""
    return with_load_time(erp_locations_from_raw(read_raw(spark, raw_root, "erp_loc_a101")))


def silver_erp_categories(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed ERP category table."""
    return with_load_time(erp_categories_from_raw(read_raw(spark, raw_root, "erp_px_cat_g1v2")))


# Builders of the six typed tables keyed by the raw table they read.
TYPED_BUILDERS = {
    "crm_cust_info": customers_from_raw,
    "crm_prd_info": products_from_raw,
    "crm_sales_details": sales_from_raw,
    "erp_cust_az12": erp_customers_from_raw,
    "erp_loc_a101": erp_locations_from_raw,
    "erp_px_cat_g1v2": erp_categories_from_raw,
}
