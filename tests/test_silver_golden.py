"""Hand-written edge cases for the typed loads, with expected rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import silver
from strata.sources.raw import raw_schema

D = dt.date
TS = dt.datetime(2026, 1, 1, 0, 0, 0)


def raw_frame(spark, name, rows, ingest=None):
    """Rows of data columns; ingest time and file are filled in."""
    schema = raw_schema(name)
    full = []
    for i, r in enumerate(rows):
        ts = ingest[i] if ingest else TS + dt.timedelta(seconds=i)
        full.append(tuple(r) + (ts, "f.csv"))
    return spark.createDataFrame(full, schema)


def collect(df, order):
    return [tuple(r) for r in df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).collect()]


def test_customers_latest_record_trimmed_and_decoded(spark):
    rows = [
        ("11000", "K11000", " Jon", "Yang ", "M", "M", "2025-10-06"),
        ("11001", "K11001", "Eve", "Hu", " s ", "f", "2025-10-06"),
        ("29466", "K29466", None, None, None, None, "2026-01-25"),
        ("29466", "K29466", "Lance", "Jimenez", "M", None, "2026-01-27"),
        ("29466", "K29466", "Old", "Row", "S", "M", None),
        (None, "KNULL", "No", "Id", "S", "F", "2026-01-01"),
        ("PO25", "KPO25", "Bad", "Id", "S", "F", "2026-01-01"),
        (" 11002 ", "K11002", "Pad", "Id", "X", "Male", "2026-01-02"),
        # odd rows: tab kept in a name, '….0' id is junk, date with a time part
        ("11003.0", "K11003", "Tab\t", "Name", "m", "F", "2026-01-03 10:00:00"),
        ("11004", "K11004", "\tTab", "Lead", "s", "m", "03/01/2026"),
    ]
    out = collect(silver.customers_from_raw(raw_frame(spark, "crm_cust_info", rows)), ["cst_id", "cst_key"])
    assert out == [
        (None, "K11003", "Tab\t", "Name", "Married", "Female", D(2026, 1, 3)),
        (11000, "K11000", "Jon", "Yang", "Married", "Male", D(2025, 10, 6)),
        (11001, "K11001", "Eve", "Hu", "Single", "Female", D(2025, 10, 6)),
        (11002, "K11002", "Pad", "Id", "n/a", "n/a", D(2026, 1, 2)),
        (11004, "K11004", "\tTab", "Lead", "Single", "Male", None),
        (29466, "K29466", "Lance", "Jimenez", "Married", "n/a", D(2026, 1, 27)),
    ]


def test_customers_unparsable_ids_collapse_to_latest(spark):
    rows = [("PO25", "KPO25", "A", "B", "S", "F", "2026-01-01"),
            ("11003.0", "K11003", "C", "D", "M", "M", "2026-01-03 10:00:00")]
    out = collect(silver.customers_from_raw(raw_frame(spark, "crm_cust_info", rows)), ["cst_id"])
    assert out == [(None, "K11003", "C", "D", "Married", "Male", D(2026, 1, 3))]


def test_customers_tie_goes_to_later_ingest(spark):
    rows = [("7", "K7a", "A", "A", "S", "F", "2026-01-01"),
            ("7", "K7b", "B", "B", "S", "F", "2026-01-01")]
    early, late = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)
    out = collect(silver.customers_from_raw(raw_frame(spark, "crm_cust_info", rows, [late, early])), ["cst_id"])
    assert out[0][1] == "K7a"


def test_products_split_decode_and_end_dates(spark):
    rows = [
        ("210", "CO-RF-FR-R92B-58", "HL Road Frame", None, "R ", "2003-07-01"),
        ("212", "AC-HE-HL-U509-R", "Helmet", "12", "S ", "2011-07-01"),
        ("213", "AC-HE-HL-U509-R", "Helmet", "14", "S ", "2012-07-01"),
        ("214", "AC-HE-HL-U509-R", "Helmet", "13.5", "s", "2013-07-01"),
        ("x1", "CO-RF", "Short", "7", None, "2003-07-01"),
        ("300", "BK-M--DUP", "Dup A", "1", "M", "2012-01-01"),
        ("301", "BK-M--DUP", "Dup B", "2", "T", "2012-01-01"),
        # odd rows: start with a time part, an invalid start sorts first
        ("400", "BK-RD-NEW", "New", " 5 ", "z", "2020-05-01 08:00:00"),
        ("401", "BK-RD-NEW", "New2", "n.a.", "Road", "n/a"),
    ]
    out = collect(silver.products_from_raw(raw_frame(spark, "crm_prd_info", rows)), ["prd_id"])
    assert out == [
        (None, "CO_RF", "", "Short", 7, "n/a", D(2003, 7, 1), None),
        (210, "CO_RF", "FR-R92B-58", "HL Road Frame", None, "Road", D(2003, 7, 1), None),
        (212, "AC_HE", "HL-U509-R", "Helmet", 12, "Other Sales", D(2011, 7, 1), D(2012, 6, 30)),
        (213, "AC_HE", "HL-U509-R", "Helmet", 14, "Other Sales", D(2012, 7, 1), D(2013, 6, 30)),
        (214, "AC_HE", "HL-U509-R", "Helmet", None, "Other Sales", D(2013, 7, 1), None),
        (300, "BK_M_", "DUP", "Dup A", 1, "Mountain", D(2012, 1, 1), D(2011, 12, 31)),
        (301, "BK_M_", "DUP", "Dup B", 2, "Touring", D(2012, 1, 1), None),
        (400, "BK_RD", "NEW", "New", 5, "n/a", D(2020, 5, 1), None),
        (401, "BK_RD", "NEW", "New2", None, "n/a", None, D(2020, 4, 30)),
    ]


SALES_IN = [
    ("SO1", "P1", "1", "20101229", "10", "1", "10"),
    ("SO2", "P1", "2", "0", None, "2", "5"),
    ("SO3", "P1", "3", "5489", "100", "4", "0"),
    ("SO4", "P1", "4", "20110101", "-30", "3", "-10"),
    ("SO5", "P1", "5", "20110101", "30", "3", "9"),
    ("SO6", "P1", "6", "20110101", "10", None, "10"),
    ("SO7", "P1", "7", "20110101", "10", "0", None),
    ("SO8", "P1", "8", "20110101", "7", "2", None),
    ("SO9", "PA", "9", "20110101", "20", "2", "10"),
    ("SO9", "PB", "9", "20110101", "5", "1", "5"),
    (None, "PZ", "10", "20110101", "5", "1", "5"),
    # odd rows: day 99, fractional quantity, padded id
    ("SO10", "P1", " 11 ", "20110199", "12", "1.5", "4"),
]


def sales_raw(spark):
    rows = [(o, p, c, d, "20110105", "20110110", s, q, pr) for (o, p, c, d, s, q, pr) in SALES_IN]
    return raw_frame(spark, "crm_sales_details", rows)


def test_sales_line_mode(spark):
    out = silver.sales_from_raw(sales_raw(spark)).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price")
    got = collect(out, ["sls_ord_num", "sls_prd_key"])
    assert got == [
        (None, "PZ", 10, D(2011, 1, 1), 5, 1, 5),
        ("SO1", "P1", 1, D(2010, 12, 29), 10, 1, 10),
        ("SO10", "P1", 11, None, 12, None, 4),
        ("SO2", "P1", 2, None, 10, 2, 5),
        ("SO3", "P1", 3, None, 100, 4, 25),
        ("SO4", "P1", 4, D(2011, 1, 1), 30, 3, 10),
        ("SO5", "P1", 5, D(2011, 1, 1), 27, 3, 9),
        ("SO6", "P1", 6, D(2011, 1, 1), 10, None, 10),
        ("SO7", "P1", 7, D(2011, 1, 1), 10, 0, None),
        ("SO8", "P1", 8, D(2011, 1, 1), 8, 2, 4),
        ("SO9", "PA", 9, D(2011, 1, 1), 20, 2, 10),
        ("SO9", "PB", 9, D(2011, 1, 1), 5, 1, 5),
    ]
    dates = silver.sales_from_raw(sales_raw(spark)).select("sls_ship_dt", "sls_due_dt").distinct().collect()
    assert [tuple(r) for r in dates] == [(D(2011, 1, 5), D(2011, 1, 10))]


def test_order_join_equals_brute_force_self_join(spark):
    raw = sales_raw(spark)
    extra = raw_frame(spark, "crm_sales_details", [
        # an order whose lines lack quantity, so siblings' sales show through
        ("SO20", "PA", "1", "20110101", "20110105", "20110110", "7", None, "3"),
        ("SO20", "PB", "1", "20110101", "20110105", "20110110", "-4", "2", "3"),
        ("SO20", "PC", "1", "20110101", "20110105", "20110110", None, None, None),
        ("SO20", "PC", "1", "20110101", "20110105", "20110110", None, None, None),
    ])
    raw = raw.unionByName(extra)
    got = silver.sales_order_join_from_raw(raw)
    a = silver.sales_fields(raw).alias("a")
    b = silver.sales_fields(raw).alias("b")
    qp = (F.col("a._q").cast("bigint") * F.col("a.sls_price").cast("bigint")).try_cast("int")
    brute = a.join(b, F.col("a.sls_ord_num") == F.col("b.sls_ord_num")).select(
        *[F.col(f"a.{c}") for c in ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                                    "sls_ship_dt", "sls_due_dt"]],
        F.coalesce(qp, F.when(F.col("b._s") > 0, F.col("b._s"))).alias("sls_sales"),
        F.col("a._q").alias("sls_quantity"), F.col("a.sls_price"))
    cols = got.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, brute.select(*cols).collect()), key=repr)
    assert got.count() == 2 * 2 + 4 * 4 + 9  # SO9, SO20, nine single-line orders
    assert got.where(F.col("sls_ord_num").isNull()).count() == 0


def test_erp_customers(spark):
    rows = [("NASAW1", "1971-10-06", "F "), ("AW2", "2999-01-01", "Male"),
            ("nasAW3", None, ""), (None, "1980-05-05", None), ("NAS", "1950-01-01", "m"),
            # odd rows: as_of itself is kept, compact date is invalid, leading blank keeps prefix
            (" NASAW6", "2026-01-01", " f"), ("AW7", "19800505", "Unknown")]
    out = collect(silver.erp_customers_from_raw(raw_frame(spark, "erp_cust_az12", rows), "2026-01-01"), ["cid"])
    assert out == [
        (None, D(1980, 5, 5), "n/a"),
        ("", D(1950, 1, 1), "Male"),
        (" NASAW6", D(2026, 1, 1), "Female"),
        ("AW1", D(1971, 10, 6), "Female"),
        ("AW2", None, "n/a"),
        ("AW7", None, "n/a"),
        ("nasAW3", None, "n/a"),
    ]


def test_erp_locations(spark):
    rows = [("AW-1", "DE"), ("AW-2", " USA "), ("AW-3", "US"), ("AW-4", "  "), ("AW-5", None),
            ("A-W-6", "de"), ("AW-7", " France "), (None, "usa"), ("AW8", "\tDE")]
    out = collect(silver.erp_locations_from_raw(raw_frame(spark, "erp_loc_a101", rows)), ["cid"])
    assert out == [(None, "usa"), ("AW1", "Germany"), ("AW2", "United States"), ("AW3", "United States"),
                   ("AW4", "n/a"), ("AW5", "n/a"), ("AW6", "de"), ("AW7", "France"), ("AW8", "\tDE")]


def test_erp_categories_identity(spark):
    rows = [(" AC_BR", "Accessories", "Bike Racks ", None), ("CO_X", "Components", "Nuts, Bolts", "no")]
    out = collect(silver.erp_categories_from_raw(raw_frame(spark, "erp_px_cat_g1v2", rows)), ["id"])
    assert out == [(" AC_BR", "Accessories", "Bike Racks ", None), ("CO_X", "Components", "Nuts, Bolts", "no")]


def test_load_time_column_is_last(spark):
    raw = raw_frame(spark, "erp_loc_a101", [("A-1", "DE")])
    df = silver.with_load_time(silver.erp_locations_from_raw(raw))
    assert df.columns == ["cid", "cntry", "dwh_create_date"]
    assert isinstance(df.schema["dwh_create_date"].dataType, T.TimestampType)
