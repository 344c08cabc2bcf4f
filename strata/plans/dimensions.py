"""Job functions for the reporting-layer tables, built from a raw root.

The tables are written by :func:`strata.plans.warehouse.gold_refresh`
(dimensions first, then the fact); these functions return the same tables as
DataFrames for direct use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.layers import Layers


def dim_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer dimension: typed CRM customers with ERP country, birth date
    and gender fallback."""
    return Layers(spark, raw_root).dim_customers


def dim_products_current(spark: SparkSession, raw_root: str) -> DataFrame:
    """Product dimension: the current version of each product key with its
    category names."""
    return Layers(spark, raw_root).dim_products


def fact_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sales fact: typed sales lines flagged against both dimensions."""
    return Layers(spark, raw_root).fact_sales
