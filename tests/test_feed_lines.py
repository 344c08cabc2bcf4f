"""Landing-line parsing and audit against Python's csv module on hand-made lines."""

import csv
from strata.sources import feed_lines as fl
from tests.helpers import assert_same_rows, duck

HEADER = fl.SALES_HEADER

# Made-up landing files for the test: quoting, doubled quotes, empty fields,
# CR line ends, stray quotes, short and long rows, empty lines.
FILES = {
    "crm/sales_details_a.csv": [
        HEADER + "\r",
        "SO1,KEY-1,11,20250101,20250105,20250110,10,1,10\r",
        '"SO2","KEY,2",12,20250101,,20250110,"2""0",2,10',
        ',,,,,,,,',
        "",
        "\r",
        "SO3,KEY-3,13,20250101",
        "SO4,KEY-4,14,20250101,20250105,20250110,10,1,10,extra",
        'SO5,KE"Y,15,20250101,20250105,20250110,10,1,10',
        '"SO6,KEY-6,16,20250101,20250105,20250110,10,1,10',
        '"",KEY-7,17,20250101,20250105,20250110,10,1,""',
        "  SO8 ,KEY-8 ,18,20250101,20250105,20250110,10,1,10",
    ],
    "crm/sales_details_b.csv": [
        "sls_prd_key,sls_ord_num,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "KEY-9,SO9,19,20250101,20250105,20250110,10,1,10",
        "",
    ],
    "crm/sales_details_c.csv": [
        HEADER.upper(),
        "SO10,KEY-10,20,20250101,20250105,20250110,10,1,10",
    ],
}


def _lines(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _python_fields(text):
    try:
        rows = list(csv.reader([text], strict=True))
    except csv.Error:
        return None
    return rows[0] if rows else None


def _expected_parse():
    out = []
    for name, lines in FILES.items():
        ok_file = lines[0].removesuffix("\r") == HEADER
        for i, line in enumerate(lines[1:], start=2):
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = _python_fields(text)
            if not ok_file:
                status, values = "rejected_file", [None] * 9
            elif fields is None or len(fields) != 9:
                status, values = "malformed", [None] * 9
            else:
                status, values = "ok", [v if v != "" else None for v in fields]
            out.append((name, i, status, *values, text))
    return out


def test_parse_matches_python_csv(spark):
    got = sorted(tuple(r) for r in fl.parse_lines(_lines(spark)).collect())
    assert got == sorted(_expected_parse())


def test_very_long_fields_and_one_line_end(spark):
    # made-up lines: far longer than any real field
    lines = [f'"{"x," * 50_000}",K,1,2,3,4,5,6,7', f'"{chr(34) * 20_000}",K,1,2,3,4,5,6,7', "," * 10_000, "a,K,1,2,3,4,5,6,7\r\r"]
    rows = [("f", 1, HEADER), *[("f", i + 2, line) for i, line in enumerate(lines)]]
    got = fl.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).orderBy("line_no").collect()
    assert [r["status"] for r in got][:3] == ["ok", "ok", "malformed"]
    assert len(got[0]["sls_ord_num"]) == 100_000 and got[1]["sls_ord_num"] == '"' * 10_000
    assert got[3]["raw_line"].endswith("7\r")


def test_audit_counts(spark):
    got = {r["file_name"]: tuple(r)[1:] for r in fl.audit_files(_lines(spark)).collect()}
    assert got["crm/sales_details_a.csv"] == (True, 9, 2, 3, True)
    assert got["crm/sales_details_b.csv"] == (False, 1, 1, 0, False)
    assert got["crm/sales_details_c.csv"] == (False, 1, 0, 0, False)


def test_parse_and_audit_match_reference_sql(spark, data_root):
    import os
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        con = duck(root)
        assert_same_rows(fl.landing_lines_parse(spark, root), con.execute(fl.LANDING_LINES_PARSE_SQL).df())
        assert_same_rows(fl.landing_file_audit(spark, root), con.execute(fl.LANDING_FILE_AUDIT_SQL).df())


def test_load_appends_only_ok_lines(spark, scratch):
    parsed = fl.parse_lines(_lines(spark))
    fl.load_parsed_lines(parsed, f"{scratch}/raw", f"{scratch}/quarantine")
    raw = spark.read.parquet(f"{scratch}/raw/crm_sales_details_loaded.parquet")
    assert sorted(r[0] for r in raw.select("sls_ord_num").collect() if r[0]) == ["  SO8 ", "SO1", "SO2", "SO5"]
    assert raw.count() == 6
    assert set(raw.columns) >= {"_ingest_ts", "_source_file"}
    assert {r[0] for r in raw.select("_source_file").collect()} == {"sales_details_a.csv"}
    bad = spark.read.parquet(f"{scratch}/quarantine/malformed_lines")
    assert sorted(r[0] for r in bad.select("line_no").collect()) == [7, 8, 10]
    rejected = spark.read.parquet(f"{scratch}/quarantine/rejected_files")
    assert sorted(r[0] for r in rejected.select("file_name").collect()) == [
        "crm/sales_details_b.csv", "crm/sales_details_c.csv"]


def test_read_landing_lines_numbers_lines(spark, scratch):
    import os
    os.makedirs(f"{scratch}/crm")
    with open(f"{scratch}/crm/sales_details_x.csv", "w", newline="") as out:
        out.write(HEADER + "\r\nSO1,K,1,2,3,4,5,6,7\r\n\r\nSO2,K,1,2,3,4,5,6,7\n")
    lines = fl.read_landing_lines(spark, f"{scratch}/crm/sales_details*.csv").orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    assert lines[0]["line"] == HEADER + "\r" and lines[2]["line"] == "\r"
    assert lines[0]["file_name"].endswith("sales_details_x.csv")


def test_lines_are_numbered_over_blocks(spark, scratch):
    lines = [f"line {i}" + "\r" * (i % 3 == 0) for i in range(1, 400)]
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.csv", "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = fl.read_landing_lines(spark, f"{scratch}/*.csv")
        assert found.select("file_name").distinct().count() == 2
        for name in ("a", "b"):
            rows = found.where(found.file_name.endswith(f"{name}.csv")).orderBy("line_no").collect()
            assert [(r.line_no, r.line) for r in rows] == [*enumerate(lines, 1)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
