"""Streaming jobs on small hand-made raw files, against brute-force results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.plans import incremental, silver
from strata.plans.snapshots import TableStore
from strata.plans.warehouse import Warehouse
from strata.session import session_setting
from strata.sources.raw import RAW_COLUMNS, raw_schema
from strata.streaming import jobs

UTC = dt.timezone.utc
SALES = RAW_COLUMNS["crm_sales_details"]


def _t(day, hour=0):
    return dt.datetime(2025, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)


# Made-up sales lines for the test: one content delivered again after 20 and
# 40 days (a chain), one again after 31 days, an all-NULL content repeated,
# two copies with the same ingest time, and a late line.
LINE_A = ["SO1", "P-1", "1", "20250101", "20250105", "20250110", "10", "1", "10"]
LINE_B = ["SO2", "P-2", "2", "20250102", "20250106", "20250111", "20", "2", "10"]
LINE_N = [None] * 9
LINE_C = ["SO3", "P-3", "3", "20250101", None, None, None, "2", "5"]
ROWS = [
    (LINE_A, _t(0), "f0.csv"), (LINE_A, _t(20), "f1.csv"), (LINE_A, _t(40), "f2.csv"),
    (LINE_B, _t(0), "f0.csv"), (LINE_B, _t(31), "f3.csv"),
    (LINE_N, _t(1), "f0.csv"), (LINE_N, _t(2), "f1.csv"), (LINE_N, _t(50), "f4.csv"),
    (LINE_C, _t(5), "f1.csv"), (LINE_C, _t(5), "f0.csv"), (LINE_C, _t(60), "f4.csv"),
]


def _land(spark, folder, rows, chunks=3):
    """Write rows as parquet files in ingest-time order, one file per chunk."""
    ordered = sorted(rows, key=lambda r: r[1])
    size = -(-len(ordered) // chunks)
    for i in range(chunks):
        part = ordered[i * size:(i + 1) * size]
        if part:
            df = spark.createDataFrame([(*line, ts, src) for line, ts, src in part], raw_schema("crm_sales_details"))
            df.coalesce(1).write.parquet(f"{folder}/staging-{i}")
            for name in os.listdir(f"{folder}/staging-{i}"):
                if name.endswith(".parquet"):
                    os.rename(f"{folder}/staging-{i}/{name}", f"{folder}/src/{i:03d}-{name}")


def _brute_force_first_copies(rows):
    out, seen = [], {}
    for line, ts, src in sorted(rows, key=lambda r: (r[1], r[2])):
        key = tuple(line)
        times = seen.setdefault(key, [])
        if ts in times:
            continue
        if not any(dt.timedelta(0) < ts - t <= dt.timedelta(days=30) for t in times):
            out.append((*line, src, ts.replace(tzinfo=None)))
        times.append(ts)
    return sorted(out, key=repr)


def test_first_deliveries_follow_the_30_day_rule(spark, scratch):
    os.makedirs(f"{scratch}/src")
    _land(spark, scratch, ROWS)
    store = TableStore(spark, f"{scratch}/tables")
    query = jobs.start_sales_dedup(jobs.raw_stream(spark, f"{scratch}/src", "crm_sales_details", 1), store,
                                   f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    got = sorted((tuple(r) for r in store.read(jobs.FIRST_DELIVERIES).collect()), key=repr)
    assert got == _brute_force_first_copies(ROWS)
    # the chain: A at day 40 follows the day-20 copy, so only day 0 is kept
    assert [r for r in got if r[0] == "SO1"] == [(*LINE_A, "f0.csv", _t(0).replace(tzinfo=None))]


def test_content_of_past_windows_is_forgotten(spark, scratch):
    """A made-up line comes again and again; only contents of the last 30 days are kept to compare with."""
    store = TableStore(spark, f"{scratch}/tables")
    for day in (0, 30, 59, 120, 100, 151):
        batch = spark.createDataFrame([(*LINE_N, _t(day), "f.csv")], raw_schema("crm_sales_details"))
        jobs.add_first_deliveries(store, batch)
    kept = sorted(r["_ingest_ts"] for r in store.read(jobs.FIRST_DELIVERIES).collect())
    assert kept == [_t(day).replace(tzinfo=None) for day in (0, 120, 151)]
    assert store.read(jobs.DELIVERED).count() == 1


def _silences(rows, hours=48):
    """Silences of (feed, hour) rows, one by one."""
    found, end = [], max(hour for _, hour in rows)
    for feed in {feed for feed, _ in rows}:
        times = sorted({hour for f, hour in rows if f == feed})
        for time, following in zip(times, [*times[1:], None]):
            if (end if following is None else following) - time > hours:
                found.append((feed, time, following))
    return sorted(found, key=repr)


def test_silent_feeds_are_noted_at_once_and_closed_later(spark, scratch):
    """Made-up hours of delivery in four batches; an empty one changes nothing."""
    def hour(ts):
        return None if ts is None else int((ts - _t(0).replace(tzinfo=None)).total_seconds() // 3600)

    store, rows = TableStore(spark, f"{scratch}/tables"), []
    batches = [[("a", 0), ("b", 0), ("a", 0), ("a", 48)], [("a", 49), ("c", 97)], [], [("b", 200), ("a", 97), ("b", 249)]]
    for batch in batches:
        rows += batch
        jobs.note_silences(store, spark.createDataFrame([(feed, _t(0, 0) + dt.timedelta(hours=h)) for feed, h in batch],
                                                        "feed string, _ingest_ts timestamp"), dt.timedelta(hours=48))
        found = [(r.feed, hour(r.silent_since), hour(r.resumed_at)) for r in store.read(jobs.SILENCES).collect()]
        assert sorted(found, key=repr) == _silences(rows)


def test_late_lines_and_daily_revenue(spark, scratch):
    os.makedirs(f"{scratch}/src")
    _land(spark, scratch, ROWS)
    stream = jobs.raw_stream(spark, f"{scratch}/src", "crm_sales_details", 1)
    jobs.start_late_line_alerts(stream, f"{scratch}/alerts", f"{scratch}/ck1", available_now=True).awaitTermination()
    alerts = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    expected = []
    for line, ts, src in ROWS:
        order = dt.datetime.strptime(line[3], "%Y%m%d").date() if line[3] else None
        if order is not None and (ts.date() - order).days > 7:
            expected.append((line[0], line[1], line[3], (ts.date() - order).days, src))
    assert alerts == sorted(expected)

    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.start_daily_revenue(jobs.raw_stream(spark, f"{scratch}/src", "crm_sales_details", 1), wh,
                             f"{scratch}/ck2", available_now=True).awaitTermination()
    typed = silver.sales_from_raw(spark.read.parquet(f"{scratch}/src"), carry=("_ingest_ts",))
    expected = (typed.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_order_dt")
                .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long"), F.count(F.lit(1)), F.max("_ingest_ts")))
    assert sorted(tuple(r) for r in wh.read("gold", "daily_revenue").collect()) == sorted(
        tuple(r) for r in expected.collect())


def test_totals_take_few_files_however_many_shuffle_partitions(spark, scratch):
    os.makedirs(f"{scratch}/src")
    _land(spark, scratch, ROWS, 2)
    wh, name = Warehouse(spark, f"{scratch}/wh"), "spark.sql.shuffle.partitions"
    with session_setting(spark, name, "50"):
        for query in jobs.start_ingest_volume({"crm_sales_details": jobs.raw_stream(spark, f"{scratch}/src", "crm_sales_details", 1)},
                                              wh, f"{scratch}/cp", available_now=True):
            query.awaitTermination()
        assert spark.conf.get(name) == "50"
    assert len(os.listdir(f"{scratch}/cp/crm_sales_details/state/0")) <= 9  # 8 partitions and the operator's metadata
    table = jobs.read_ingest_volume(wh, ["crm_sales_details"])
    assert len(table.inputFiles()) == 1
    assert sum(r["rows"] for r in table.collect()) == len(ROWS)


def test_customer_merge_is_idempotent(spark, scratch):
    # Made-up customer rows for the test, including an id that does not parse.
    cols = RAW_COLUMNS["crm_cust_info"]
    rows = [("1", "K1", " Ann ", "X", "M", "F", "2025-01-01", _t(0), "a.csv"),
            ("1", "K1", "Ann", "Y", "S", "F", "2025-02-01", _t(1), "b.csv"),
            ("x", "K2", "Bo", "Z", "M", "M", "2025-01-01", _t(1), "b.csv"),
            ("2", "K3", "Cy", "W", None, None, None, _t(2), "c.csv")]
    raw = spark.createDataFrame(rows, raw_schema("crm_cust_info")).select(*cols, "_ingest_ts", "_source_file")
    store = TableStore(spark, f"{scratch}/tables", buckets=64)
    incremental.upsert_customers(store, raw.where(F.col("_ingest_ts") < _t(1)))
    before = {bucket: [*entries] for bucket, entries in store.parts(incremental.CUSTOMERS).items()}
    incremental.upsert_customers(store, raw)
    assert not incremental.upsert_customers(store, raw)
    touched = store.buckets_of(silver.customer_fields(raw.where(F.col("_ingest_ts") >= _t(1))), "cst_id")
    after = store.parts(incremental.CUSTOMERS)
    assert {b for b in after if before.get(b) != after[b]} == {str(b) for b in touched}
    merged = incremental.customers_view(store).drop("dwh_create_date")
    assert sorted(merged.collect(), key=repr) == sorted(silver.customers_from_raw(raw).collect(), key=repr)


def test_customer_merge_adds_to_what_is_there(spark, scratch, monkeypatch):
    """Made-up customers arrive one by one; the table is written anew only when it has many folders."""
    monkeypatch.setattr(incremental, "_MOST_FOLDERS", 3)
    rows = [(str(i % 2), "K", f"name {i}", None, None, None, None, _t(i), "a.csv") for i in range(7)]
    raw = spark.createDataFrame(rows, raw_schema("crm_cust_info"))
    store, folders = TableStore(spark, f"{scratch}/tables", buckets=1), []
    for i in range(7):
        incremental.upsert_customers(store, raw.where(F.col("_ingest_ts") <= _t(i)))
        folders.append(store.parts(incremental.CUSTOMERS)["0"][:])
        names = {r.cst_id: r.cst_firstname for r in store.read(incremental.CUSTOMERS).collect()}
        assert names == {k % 2: f"name {k}" for k in range(max(0, i - 1), i + 1)}
    assert [len(f) for f in folders] == [1, 2, 3, 1, 2, 3, 1]
    assert folders[2][:2] == folders[1] and folders[1][:1] == folders[0]
