"""Reports, merges and table versions on small rows made up for the tests."""

import datetime as dt
import math
import random
from strata.operators.changes import changed_rows
from strata.plans import incremental, reports
from strata.plans.snapshots import TableStore
from strata.plans.warehouse import Warehouse, version_audit
from strata.sources.raw import declare_raw_tables, raw_path, raw_schema

UTC = dt.timezone.utc


def at(month, day):
    return dt.datetime(2025, month, day, tzinfo=UTC)


def write_raw(spark, root, **tables):
    """Raw tables with the given rows; the others are empty."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, raw_schema(name)).write.parquet(raw_path(root, name))
    declare_raw_tables(spark, root)


def sale(order, product, customer, day, amount, ingested, file="a.csv"):
    return (order, product, customer, day, day, day, amount, "1", amount, ingested, file)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_revenue_is_split_at_the_close_of_the_month(spark, scratch):
    write_raw(spark, scratch, crm_sales_details=[
        sale("S1", "A", "1", "20250110", "10", at(1, 20)), sale("S1", "A", "1", "20250110", "10", at(3, 1), "b.csv"),
        sale("S2", "A", "1", "20250115", "7", at(2, 6)), sale("S3", "A", "1", "20250131", "5", at(2, 5)),
        sale("S4", "A", "1", "20250201", None, at(2, 1)), sale("S5", "A", "1", "0", "99", at(2, 1))])
    assert rows(reports.revenue_restatement(spark, scratch)) == [
        (dt.date(2025, 1, 1), 15, 7, 10, 32, 1, 1), (dt.date(2025, 2, 1), 0, 0, 0, 0, 0, 0)]


def test_erp_merge_takes_the_latest_record_whole(spark, scratch):
    raw = spark.createDataFrame([
        ("NASK1", "1980-01-01", "F", at(1, 1), "a"), ("K1", None, None, at(1, 2), "b"), ("K2", None, "M", at(1, 1), "a"),
        ("K2", "1990-01-01", "F", at(1, 1), "a"), (None, None, "F", at(1, 1), "a")], raw_schema("erp_cust_az12"))
    store = TableStore(spark, scratch, buckets=4)
    assert incremental.upsert_erp_customers(store, raw.where("_source_file = 'a'"), "2025-01-01")
    assert incremental.upsert_erp_customers(store, raw, "2025-01-01")
    assert not incremental.upsert_erp_customers(store, raw, "2025-01-01")
    merged = store.read("silver.erp_customers_merged").select("cid", "bdate", "gen")
    assert rows(merged) == [("K1", None, "n/a"), ("K2", dt.date(1990, 1, 1), "Female")]


def test_changed_rows_names_the_columns_that_differ(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "id int, p string, q string")
    after = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, None, None)], "id int, p string, q string")
    assert rows(changed_rows(before, after, "id")) == [
        (2, "updated", "p,q", "B", None), (4, "inserted", None, None, None)]


def test_only_long_replaced_versions_of_the_same_run_are_removed(spark, scratch):
    wh, other = Warehouse(spark, scratch), Warehouse(spark, scratch)
    for publisher, month in ((other, 1), (wh, 2), (wh, 3), (wh, 4)):
        publisher.publish("gold", "t", spark.range(month), at=at(month, 1))
    for _ in range(2):
        wh.remove_replaced("gold", "t", dt.timedelta(days=7), now=at(4, 2))
        left = [(r["published_at"].month, r["is_current"], r["rows"]) for r in version_audit(wh, [("gold", "t")]).collect()]
        assert sorted(left) == [(1, False, 1), (3, False, 3), (4, True, 4)]
