"""Reporting (gold) layer: customer and product dimensions and the sales fact.

Joins here are plain equi-joins without broadcast hints. With adaptive query
execution Spark measures each side at run time and broadcasts only a side
that is actually small (the 37-row category table, the dimensions at small
scale); large dimensions are joined by sort-merge, and a product key that
holds a large share of all sales lines is split by the skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import UNKNOWN
from strata.operators.latest import latest_per_key

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_key", "first_name", "last_name", "country",
                        "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_id", "order_date", "ship_date",
                "due_date", "sales_amount", "quantity", "price", "customer_known", "product_known"]


def dim_customers_from(customers: DataFrame, erp_customers: DataFrame,
                       erp_locations: DataFrame) -> DataFrame:
    """One row per typed customer with an id, enriched from the ERP tables.

    ERP rows link to a customer when their cleaned id equals the customer key
    exactly. Country: the smallest linked country, ``n/a`` when none. Birth
    date: the latest linked non-NULL birth date. Gender: the CRM value unless
    it is ``n/a``, else the smallest linked ERP gender other than ``n/a``.
    Each ERP table is reduced to one row per id (pre-aggregated map-side)
    before it is joined, so the joins never multiply customers.
    """
    loc = (erp_locations.where(F.col("cid").isNotNull())
           .groupBy("cid").agg(F.min("cntry").alias("_country")))
    dem = (erp_customers.where(F.col("cid").isNotNull())
           .groupBy("cid").agg(F.max("bdate").alias("_birthdate"),
                               F.min(F.when(F.col("gen") != UNKNOWN, F.col("gen"))).alias("_gen")))
    base = customers.where(F.col("cst_id").isNotNull())
    joined = (base.join(loc, base["cst_key"] == loc["cid"], "left").drop("cid")
              .join(dem, base["cst_key"] == dem["cid"], "left").drop("cid"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.coalesce("_country", F.lit(UNKNOWN)).alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != UNKNOWN, F.col("cst_gndr"))
         .otherwise(F.coalesce("_gen", F.lit(UNKNOWN))).alias("gender"),
        F.col("_birthdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_products_from(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The current version of each product key with its category names.

    The current version is the last one in version order (start date, then
    version id, NULL first). Category names come from the category whose id
    equals the version's category id exactly; NULL when none does.
    """
    current = latest_per_key(products, key=["prd_key"], order=["prd_start_dt", "prd_id"],
                             payload=["prd_id", "prd_nm", "cat_id", "prd_cost", "prd_line",
                                      "prd_start_dt"])
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = current.join(cats, current["cat_id"] == cats["_cat_id"], "left")
    return joined.select(
        F.col("prd_key").alias("product_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def sales_lines_from(sales: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales lines under the column names of the reporting layer, then
    the columns named in ``carry``."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_key"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *carry,
    )


def fact_sales_from(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The sales fact: one row per typed sales line."""
    return flag_known(sales_lines_from(sales), dim_customers, dim_products)


def flag_known(lines: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines flagged with whether their customer and product are present
    in the dimensions (dimension keys are unique, so the lookups never change
    the row count), then the columns named in ``carry``."""
    cust_keys = dim_customers.select(F.col("customer_id").alias("_cid"),
                                     F.lit(True).alias("customer_known"))
    prod_keys = dim_products.select(F.col("product_key").alias("_pkey"),
                                    F.lit(True).alias("product_known"))
    flagged = (lines.join(cust_keys, lines["customer_id"] == cust_keys["_cid"], "left")
               .join(prod_keys, lines["product_key"] == prod_keys["_pkey"], "left"))
    return flagged.select(
        *FACT_COLUMNS[:-2],
        F.coalesce("customer_known", F.lit(False)).alias("customer_known"),
        F.coalesce("product_known", F.lit(False)).alias("product_known"),
        *carry,
    )


def with_dimensions(fact: DataFrame, dim_customers: DataFrame | None = None,
                    dim_products: DataFrame | None = None,
                    customer_cols: list[str] | tuple = (),
                    product_cols: list[str] | tuple = ()) -> DataFrame:
    """Attach selected dimension attributes to fact rows (left joins on the
    unique dimension keys, so the fact's row count is preserved)."""
    out = fact
    if dim_customers is not None and customer_cols:
        c = dim_customers.select(F.col("customer_id").alias("_cid"), *customer_cols)
        out = out.join(c, out["customer_id"] == c["_cid"], "left").drop("_cid")
    if dim_products is not None and product_cols:
        p = dim_products.select(F.col("product_key").alias("_pkey"), *product_cols)
        out = out.join(p, out["product_key"] == p["_pkey"], "left").drop("_pkey")
    return out
