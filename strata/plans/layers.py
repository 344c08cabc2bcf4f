"""Lazy access to the typed and reporting layers built from one raw root.

Every property is a DataFrame plan, not a materialised table: reports that
need typed sales and dimensions compose them into a single plan, and Catalyst
prunes columns and pushes filters all the way to the raw Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.sources.raw import latest_ingest_date, read_raw


class Layers:
    """Typed and reporting DataFrames over the raw tables below ``raw_root``.

    ``as_of`` is the reference date for rules that compare with "today"
    (future birth dates, ages, recency). ``None`` means the date of the latest
    raw sales ingest, so reruns over the same raw data give the same result.
    """

    def __init__(self, spark: SparkSession, raw_root: str, as_of: dt.date | str | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self._as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_root, name)

    @cached_property
    def as_of(self) -> Column:
        if self._as_of is not None:
            return F.lit(str(self._as_of)).cast("date")
        return latest_ingest_date(self.spark, self.raw_root)

    # typed layer
    @cached_property
    def customers(self) -> DataFrame:
        return silver.customers_from_raw(self.raw("crm_cust_info"))

    @cached_property
    def products(self) -> DataFrame:
        return silver.products_from_raw(self.raw("crm_prd_info"))

    @cached_property
    def sales(self) -> DataFrame:
        return silver.sales_from_raw(self.raw("crm_sales_details"))

    @cached_property
    def erp_customers(self) -> DataFrame:
        return silver.erp_customers_from_raw(self.raw("erp_cust_az12"), self.as_of)

    @cached_property
    def erp_locations(self) -> DataFrame:
        return silver.erp_locations_from_raw(self.raw("erp_loc_a101"))

    @cached_property
    def erp_categories(self) -> DataFrame:
        return silver.erp_categories_from_raw(self.raw("erp_px_cat_g1v2"))

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Sales lines under the reporting names, joined to nothing."""
        return gold.sales_lines_from(self.sales)

    # reporting layer
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers_from(self.customers, self.erp_customers, self.erp_locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products_from(self.products, self.erp_categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales_from(self.sales, self.dim_customers, self.dim_products)
