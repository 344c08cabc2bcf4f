"""Dated histories: customer record versions and product versions at sale time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.asof import attach_version, version_segments
from strata.operators.latest import latest_per_key
from strata.operators.validity import end_dates_from_next_start
from strata.plans import silver
from strata.plans.layers import Layers
from strata.sources.raw import INGEST_TS, SOURCE_FILE


def customer_history_from(raw: DataFrame) -> DataFrame:
    """One version per customer id and distinct create date.

    Only rows whose id and create date both parse take part. Per (id, date)
    the row ingested last wins; each version is valid from its create date to
    the day before the next later create date of the same id.
    """
    rows = silver.customer_fields(raw).where(
        F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    versions = latest_per_key(
        rows, key=["cst_id", "cst_create_date"], order=[INGEST_TS, SOURCE_FILE],
        payload=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    dated = end_dates_from_next_start(versions, key="cst_id", start="cst_create_date",
                                      end="valid_to")
    return dated.select(
        "cst_id", F.col("cst_create_date").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dated history of each customer's records with validity ranges."""
    return customer_history_from(Layers(spark, raw_root).raw("crm_cust_info"))


def sales_with_product_version_from(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each typed sales line with the product version valid on its order date
    (latest start, then highest id, among versions covering the date), that
    version's cost and the line margin."""
    segments = version_segments(products, key="prd_key", start="prd_start_dt", end="prd_end_dt",
                                version_id="prd_id", payload=["prd_cost"])
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                         "sls_sales", "sls_quantity", "sls_price")
    joined = attach_version(lines, "sls_prd_key", "sls_order_dt", segments, "prd_key")
    margin = (F.col("sls_sales").cast("bigint")
              - F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint"))
    return joined.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                         "sls_sales", "sls_quantity", "sls_price", "prd_id", "prd_cost",
                         margin.alias("margin"))


def sales_with_product_version(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sales lines with the product version valid at order time and margin."""
    layers = Layers(spark, raw_root)
    return sales_with_product_version_from(layers.sales, layers.products)
