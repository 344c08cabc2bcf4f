"""Shared helpers: DuckDB views over a data folder and multiset comparison."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["crm_sales_details", "crm_cust_info", "crm_prd_info", "erp_cust_az12",
          "erp_loc_a101", "erp_px_cat_g1v2", "feed_lines"]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm_value(v, digits):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(pdf, digits=6):
    """Rows of a pandas frame as a sorted list of normalised tuples."""
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is not None, repr(x)) for x in r))


def spark_rows(df, digits=6):
    return rows_of(df.toPandas(), digits)


def assert_same_rows(spark_df, duck_pdf, digits=6):
    assert list(spark_df.columns) == list(duck_pdf.columns)
    duck_pdf = duck_pdf.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date" and str(duck_pdf[field.name].dtype).startswith("datetime"):
            duck_pdf[field.name] = duck_pdf[field.name].dt.date
    left, right = spark_rows(spark_df, digits), rows_of(duck_pdf, digits)
    assert len(left) == len(right)
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, diff[:5]
