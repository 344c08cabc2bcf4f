"""Sales reports over the typed and reporting layers.

Each report has a builder over DataFrames (``*_from``) and a job function of
``(spark, raw_root)`` that builds the layers it needs from the raw tables.
Aggregations are plain ``groupBy``/``agg`` so Spark combines map-side before
the shuffle; only compact per-group results move between tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parse import parse_compact_date, utc_date
from strata.functions.text import UNKNOWN
from strata.operators.ranking import count_below
from strata.plans.gold import with_dimensions
from strata.plans.layers import Layers
from strata.plans.silver import sales_from_raw
from strata.session import checkpointed
from strata.sources.raw import INGEST_TS, RAW_COLUMNS


def _revenue(c: str = "sales_amount") -> Column:
    """Sum of non-NULL amounts as BIGINT, 0 when there are none."""
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint"))


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


# --------------------------------------------------------------------------- monthly totals

def sales_by_month_from(sales: DataFrame) -> DataFrame:
    """Revenue, quantity, distinct orders and lines per order month (NULL month
    for undated lines)."""
    return (sales.groupBy(_month("sls_order_dt").alias("month"))
            .agg(_revenue("sls_sales").alias("revenue"),
                 _revenue("sls_quantity").alias("quantity"),
                 F.countDistinct("sls_ord_num").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def sales_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly sales totals over the typed sales lines."""
    return sales_by_month_from(Layers(spark, raw_root).sales)


def revenue_restatement(spark: SparkSession, raw_root: str, close_days: int = 5) -> DataFrame:
    """How each order month's revenue changed after its books closed.

    A month closes ``close_days`` days into the next one (UTC). Of lines with
    the same content the first ingested is the original and the others are
    repeats. Revenue is split into originals ingested before the close,
    originals ingested later, and repeats.

    Copies have equal amounts, so lines are grouped by content first, with
    their number and first ingest time; no group of copies is ever sorted.
    """
    lines = (Layers(spark, raw_root).raw("crm_sales_details").groupBy(*RAW_COLUMNS["crm_sales_details"])
             .agg(F.min(INGEST_TS).alias("_first"), (F.count(F.lit(1)) - 1).alias("_repeats")))
    month = _month("sls_order_dt")
    late = utc_date(F.col("_first")) >= F.date_add(F.add_months(month, 1), close_days)
    amount = F.coalesce(F.col("sls_sales").cast("bigint"), F.lit(0).cast("bigint"))
    return (sales_from_raw(lines, carry=("_first", "_repeats")).where(F.col("sls_order_dt").isNotNull())
            .groupBy(month.alias("month"))
            .agg(F.sum(F.when(late, 0).otherwise(amount)).alias("closed_revenue"),
                 F.sum(F.when(late, amount).otherwise(0)).alias("late_revenue"),
                 F.sum(amount * F.col("_repeats")).alias("repeated_revenue"),
                 F.sum(amount * (F.col("_repeats") + 1)).alias("total_revenue"),
                 F.count_if(late).alias("late_lines"),
                 F.sum("_repeats").alias("repeated_lines")))


# --------------------------------------------------------------------------- by country / category

def lines_with_country(layers: Layers) -> DataFrame:
    """Fact lines with the customer's country, ``n/a`` for unknown customers."""
    fact = with_dimensions(layers.sales_lines, layers.dim_customers, customer_cols=["country"])
    return fact.withColumn("country", F.coalesce("country", F.lit(UNKNOWN)))


def lines_with_category(layers: Layers, extra: tuple = ()) -> DataFrame:
    """Fact lines with category and subcategory of the product, both ``n/a``
    when the product or its category is unknown."""
    fact = with_dimensions(layers.sales_lines, dim_products=layers.dim_products,
                           product_cols=["category", "subcategory", *extra])
    known = F.col("category").isNotNull()
    return (fact.withColumn("subcategory", F.when(known, F.col("subcategory")).otherwise(UNKNOWN))
                .withColumn("category", F.when(known, F.col("category")).otherwise(UNKNOWN)))


def sales_by_country_year(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue, buying customers and lines per customer country and order year."""
    lines = lines_with_country(Layers(spark, raw_root)).where(F.col("order_date").isNotNull())
    return (lines.groupBy("country", F.year("order_date").alias("year"))
            .agg(_revenue().alias("revenue"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def sales_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue, quantity and lines per product category and subcategory."""
    lines = lines_with_category(Layers(spark, raw_root))
    return (lines.groupBy("category", "subcategory")
            .agg(_revenue().alias("revenue"), _revenue("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def category_revenue_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue and lines per subcategory, per category and in total, in one
    result (a ROLLUP; the level column names the grouping)."""
    lines = lines_with_category(Layers(spark, raw_root))
    agg = (lines.rollup("category", "subcategory")
           .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "subcategory")
             .when(F.col("_gid") == 1, "category").otherwise("total"))
    return agg.select(level.alias("level"), "category", "subcategory", "revenue", "lines")


def top_products_by_revenue(spark: SparkSession, raw_root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (ties by key), ranked 1..k.

    ``orderBy(...).limit(k)`` plans a per-task top-k followed by one merge of
    ``k`` rows per task, so no task sorts the whole product list.
    """
    layers = Layers(spark, raw_root)
    per_product = (layers.sales_lines.groupBy("product_key")
                   .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines")))
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_key").asc()).limit(k)
    names = layers.dim_products.select(F.col("product_key").alias("_pkey"), "product_name")
    named = top.join(names, top["product_key"] == names["_pkey"], "left")
    # k rows only: numbering them in one window is bounded by k.
    ranked = named.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("product_key").asc())).cast("int"))
    return ranked.select("rank", "product_key", "product_name", "revenue", "lines")


def product_rank_in_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Products ranked by revenue within their category (dense rank, highest
    first) with their share of the category's revenue."""
    lines = lines_with_category(Layers(spark, raw_root))
    per_product = (lines.groupBy("category", "product_key")
                   .agg(_revenue().alias("revenue")))
    ranks = count_below(per_product, "revenue", group=["category"], descending=True)
    cat_rev = per_product.groupBy("category").agg(F.sum("revenue").alias("_cat_revenue"))
    out = (per_product.join(ranks.select("category", "revenue", "distinct_below"),
                            ["category", "revenue"])
           .join(cat_rev, "category"))
    return out.select(
        "category", "product_key", "revenue",
        (F.col("distinct_below") + 1).cast("int").alias("rank"),
        F.try_divide(F.col("revenue").cast("double"),
                     F.when(F.col("_cat_revenue") != 0, F.col("_cat_revenue").cast("double"))
                     ).alias("share"))


def running_revenue_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly revenue per category with its running total and the previous
    present month's revenue. The window per category spans its months only."""
    lines = lines_with_category(Layers(spark, raw_root)).where(F.col("order_date").isNotNull())
    monthly = (lines.groupBy("category", _month("order_date").alias("month"))
               .agg(_revenue().alias("revenue")))
    w = Window.partitionBy("category").orderBy("month")
    return monthly.select(
        "category", "month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
        F.lag("revenue").over(w).alias("previous_revenue"))


def revenue_by_line_and_year(spark: SparkSession, raw_root: str,
                             years: tuple[int, ...] = (2023, 2024, 2025, 2026)) -> DataFrame:
    """Revenue per product line pivoted into one column per order year plus
    the total over all years (dated lines only)."""
    layers = Layers(spark, raw_root)
    fact = with_dimensions(layers.sales_lines.where(F.col("order_date").isNotNull()),
                           dim_products=layers.dim_products, product_cols=["product_line"])
    fact = fact.withColumn("product_line", F.coalesce("product_line", F.lit(UNKNOWN)))
    year = F.year("order_date")
    cols = [F.coalesce(F.sum(F.when(year == y, F.col("sales_amount").cast("bigint"))),
                       F.lit(0).cast("bigint")).alias(f"y{y}") for y in years]
    return fact.groupBy("product_line").agg(*cols, _revenue().alias("total"))


# --------------------------------------------------------------------------- customers

def customer_lifetime_value_from(sales: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, revenue, first and last order date
    and average order value."""
    agg = (sales.where(F.col("sls_cust_id").isNotNull())
           .groupBy(F.col("sls_cust_id").alias("customer_id"))
           .agg(F.countDistinct("sls_ord_num").alias("orders"),
                F.count(F.lit(1)).alias("lines"),
                _revenue("sls_sales").alias("revenue"),
                F.min("sls_order_dt").alias("first_order_date"),
                F.max("sls_order_dt").alias("last_order_date")))
    return agg.withColumn("avg_order_value", F.try_divide(
        F.col("revenue").cast("double"),
        F.when(F.col("orders") != 0, F.col("orders").cast("double"))))


def customer_lifetime_value(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per buying customer: orders, lines, revenue and order date range."""
    return customer_lifetime_value_from(Layers(spark, raw_root).sales)


def _quintile_score(values: DataFrame, value: str, descending: bool, n: Column) -> DataFrame:
    """Score 1 + floor(5 * b / n), b = customers strictly below (or above)."""
    ranks = count_below(values, value, descending=descending)
    return ranks.select(value, (F.floor(F.lit(5) * F.col("below") / n) + 1).cast("int").alias("score"))


def rfm_scores(spark: SparkSession, raw_root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per buying customer.

    Scores compare each customer with all others (ties share a score), using
    exact ranks computed without a single-task sort. The table of customers is
    computed once and shared by them. ``as_of`` defaults to the date of the
    latest raw sales ingest.
    """
    layers = Layers(spark, raw_root, as_of)
    clv = checkpointed(
        customer_lifetime_value_from(layers.sales)
        .where(F.col("last_order_date").isNotNull())
        .select("customer_id",
                F.datediff(layers.as_of, F.col("last_order_date")).alias("recency_days"),
                F.col("orders").alias("frequency"),
                F.col("revenue").alias("monetary")))
    n = clv.select(F.count(F.lit(1))).scalar()
    r = _quintile_score(clv, "recency_days", True, n).withColumnRenamed("score", "r_score")
    f = _quintile_score(clv, "frequency", False, n).withColumnRenamed("score", "f_score")
    m = _quintile_score(clv, "monetary", False, n).withColumnRenamed("score", "m_score")
    out = clv.join(r, "recency_days").join(f, "frequency").join(m, "monetary")
    return out.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"),
        "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm"))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def whole_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``."""
    before_birthday = ((F.month(on) < F.month(born))
                       | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def sales_by_age_band(spark: SparkSession, raw_root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue, customers and lines per customer age band at ``as_of``."""
    layers = Layers(spark, raw_root, as_of)
    fact = with_dimensions(layers.sales_lines, layers.dim_customers, customer_cols=["birthdate"])
    age = whole_years(F.col("birthdate"), layers.as_of)
    band = F.when(F.col("birthdate").isNull(), "unknown")
    for limit, label in AGE_BANDS:
        band = band.when(age < limit, label)
    band = band.otherwise("65+")
    return (fact.groupBy(band.alias("age_band"))
            .agg(_revenue().alias("revenue"), F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def customer_cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers active per month since their first-order month, per cohort."""
    sales = Layers(spark, raw_root).sales
    active = (sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
              .select(F.col("sls_cust_id").alias("customer_id"), _month("sls_order_dt").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(cohorts, "customer_id")
           .withColumn("months_since",
                       F.months_between("month", "cohort_month").cast("int"))
           .groupBy("cohort_month", "months_since")
           .agg(F.count(F.lit(1)).alias("customers")))
    out = per.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "customers", "cohort_size",
                      (F.col("customers") / F.col("cohort_size")).alias("retention"))


# --------------------------------------------------------------------------- operations

def shipping_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per order month: lines, lines with a ship date, mean days to ship, lines
    shipped after their due date and their share."""
    sales = Layers(spark, raw_root).sales.where(F.col("sls_order_dt").isNotNull())
    shipped = F.col("sls_ship_dt").isNotNull()
    late = shipped & F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    agg = (sales.groupBy(_month("sls_order_dt").alias("month"))
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count(F.when(shipped, 1)).alias("dated_lines"),
                F.avg(F.when(shipped, F.datediff("sls_ship_dt", "sls_order_dt"))).alias("avg_days_to_ship"),
                F.count(F.when(late, 1)).alias("late_lines")))
    return agg.withColumn("late_share", F.try_divide(
        F.col("late_lines").cast("double"),
        F.when(F.col("dated_lines") != 0, F.col("dated_lines").cast("double"))))


def price_outliers(spark: SparkSession, raw_root: str, tolerance: float = 0.5) -> DataFrame:
    """Sales lines whose unit price differs from the lower median price of
    their product by more than ``tolerance`` times that median.

    The lower median (position ceil(n/2) of the sorted prices) is found from
    exact prefix counts of the per-product price histogram, so a product with
    a large share of all lines is never sorted in one task.
    """
    sales = Layers(spark, raw_root).sales.where(F.col("sls_price").isNotNull())
    hist = count_below(sales, "sls_price", group=["sls_prd_key"])
    pos = F.ceil(F.col("group_rows") / F.lit(2))
    medians = (hist.where((F.col("below") < pos) & (F.col("below") + F.col("count") >= pos))
               .select("sls_prd_key", F.col("sls_price").alias("median_price")))
    joined = sales.join(medians, "sls_prd_key")
    dev = F.col("sls_price") - F.col("median_price")
    flagged = joined.where(F.abs(dev) > F.lit(tolerance) * F.col("median_price"))
    return flagged.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_price", "median_price",
        F.try_divide(dev.cast("double"), F.col("median_price").cast("double")).alias("deviation"))


def late_arrival_report(spark: SparkSession, raw_root: str, days: int = 7) -> DataFrame:
    """Per UTC ingest month: raw sales lines, lines with a valid order date,
    lines ingested more than ``days`` days after their order date and the
    largest delay."""
    raw = Layers(spark, raw_root).raw("crm_sales_details")
    order_dt = parse_compact_date("sls_order_dt")
    ingested = utc_date(F.col(INGEST_TS))
    delay = F.datediff(ingested, order_dt)
    return (raw.groupBy(F.trunc(ingested, "month").alias("ingest_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(order_dt).alias("dated_lines"),
                 F.count(F.when(delay > days, 1)).alias("late_lines"),
                 F.max(delay).cast("int").alias("max_delay_days")))
