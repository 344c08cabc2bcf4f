"""Raw ingest of small CSV files made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans.changing_feeds import bind_changing_columns
from strata.plans.reports import late_arrival_report
from strata.plans.warehouse import Warehouse, warehouse_refresh
from strata.session import session_setting
from strata.sources import feed_lines, landing
from strata.sources.raw import malformed_path, read_raw


def _land(root, name, lines):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w") as out:
        out.write("\n".join(lines) + "\n")


LOCATIONS = ["CID,CNTRY", "AW-1,DE", "AW-2,Korea, Republic of", 'AW-3,"Korea, Republic of"', "AW-4", "AW-5,"]


def test_refresh_with_one_feed_keeps_malformed_lines(spark, scratch):
    _land(f"{scratch}/in", "erp/LOC_A101.csv", LOCATIONS)
    os.utime(f"{scratch}/in/erp/LOC_A101.csv", (1e9, 1e9))
    for _ in range(2):
        counts = {r[0]: r[1] for r in warehouse_refresh(spark, f"{scratch}/in", f"{scratch}/wh").collect()}
        assert len(counts) == 6 and counts.pop("silver.erp_loc_a101") == 3 and set(counts.values()) == {0}
    bronze = Warehouse(spark, f"{scratch}/wh").bronze_root
    got = {(r["CID"], r["CNTRY"]) for r in read_raw(spark, bronze, "erp_loc_a101").collect()}
    assert got == {("AW-1", "DE"), ("AW-3", "Korea, Republic of"), ("AW-5", None)}
    bad = spark.read.parquet(malformed_path(bronze, "erp_loc_a101")).collect()
    assert {(r["raw_line"], r["_source_file"]) for r in bad} == {(LOCATIONS[2], "LOC_A101.csv"), ("AW-4", "LOC_A101.csv")}
    _land(f"{scratch}/in", "erp/LOC_A101_b.csv", ["CNTRY,CID", "DE,AW-6"])
    with pytest.raises(Exception):
        warehouse_refresh(spark, f"{scratch}/in", f"{scratch}/wh")


def test_scheduled_refresh_and_loaded_lines(spark, scratch):
    values = "SO1,K,1,20250101,20250102,20250103,5,1,5"
    _land(f"{scratch}/in", "crm/sales_details_a.csv", [feed_lines.SALES_HEADER, values])
    wh = Warehouse(spark, f"{scratch}/wh")
    queries = landing.start_scheduled_refresh(spark, f"{scratch}/in", wh)
    try:
        landing.await_first_batch(queries)
    finally:
        for query in queries:
            query.stop()
    lines = spark.createDataFrame([("b.csv", 1, feed_lines.SALES_HEADER), ("b.csv", 2, values)],
                                  "file_name string, line_no int, line string")
    feed_lines.load_parsed_lines(feed_lines.parse_lines(lines), wh.bronze_root, f"{scratch}/quarantine")
    sales = read_raw(spark, wh.bronze_root, "crm_sales_details")
    assert sorted(r["_source_file"] for r in sales.collect()) == ["b.csv", "sales_details_a.csv"]


def test_late_arrivals_do_not_depend_on_the_session_time_zone(spark, sf01):
    found = []
    for zone in ("America/Los_Angeles", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(map(tuple, late_arrival_report(spark, sf01).collect())))
    assert found[0] == found[1]


def test_lines_are_not_shuffled_to_get_their_header(spark):
    """Two made-up files with different column orders, whatever size Spark takes them for."""
    rows = [("CID", "CNTRY", None, None, "a"), ("AW-1", "DE", None, None, "a"), ("CNTRY", "CID", None, None, "b"), ("FR", "AW-2", None, None, "b")]
    lines = spark.createDataFrame(rows, f"_0 string, _1 string, {landing.MALFORMED} string, _ingest_ts timestamp, _source_file string")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        bound = landing.bind_by_header(lines, ["CID", "CNTRY"])
        text = lines.select(F.concat_ws(",", "_0", "_1").alias("value"), "_ingest_ts", "_source_file")
        changing = bind_changing_columns(text, ["CID", "CNTRY"])
        for found in (bound, changing):
            assert sorted((r.CID, r.CNTRY) for r in found.collect()) == [("AW-1", "DE"), ("AW-2", "FR")]
            assert "Exchange hashpartitioning" not in found._jdf.queryExecution().toString()
