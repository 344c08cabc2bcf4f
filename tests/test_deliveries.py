"""Judging sales files on rows made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from strata.plans import deliveries
from strata.plans.snapshots import TableStore
from strata.sources.raw import raw_schema


def line(order, date="20250101"):
    return (order, "P-1", None, date, None, None, "10", "1", "10")


# Files by day of delivery; b and c arrive at the same time.
FILES = {
    ("a.csv", 1): [line("1"), line("1"), line("2"), line(None)],
    ("c.csv", 2): [line("1"), line("5")],
    ("b.csv", 2): [line("1"), line(None), line("5"), line("6", "0")],
    ("d.csv", 3): [line("6", "0"), line("7"), line("8"), line("9")] + [line(str(i)) for i in range(10, 26)],
    ("e.csv", 4): [line("30", None)] + [line(str(i)) for i in range(31, 50)],
    ("f.csv", 5): [line("30", None), line("1"), line("2")],
}


def expected():
    """Each file's verdict, found line by line."""
    seen, found = set(), []
    for (name, _), lines in sorted(FILES.items(), key=lambda item: (item[0][1], item[0][0])):
        repeated = sum(row in seen for row in lines)
        undated = sum(row[3] in (None, "0") for row in lines)
        status = "redelivery" if 2 * repeated > len(lines) else "undated" if 20 * undated > len(lines) else "loaded"
        found.append((name, len(lines), repeated, undated, status, len(lines) if status == "loaded" else 0))
        seen |= {*lines}
    return sorted(found)


@pytest.mark.parametrize("runs", [[5], [1, 3, 5], [2, 5]])
def test_files_are_judged_alike_in_one_run_or_several(spark, scratch, runs):
    store = TableStore(spark, f"{scratch}/tables")
    rows = [(day, (*row, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), name)) for (name, day), lines in FILES.items() for row in lines]
    for last in runs:
        raw = spark.createDataFrame([row for day, row in rows if day <= last], raw_schema("crm_sales_details"))
        assert deliveries.load_deliveries(store, raw)
    assert not deliveries.load_deliveries(store, raw)
    report = sorted(tuple(r) for r in deliveries.delivery_report(store).collect())
    assert report == expected()
    assert {r[4] for r in report} == {"loaded", "redelivery", "undated"}
    held = Counter((r["_source_file"], r["status"]) for r in store.read(deliveries.HELD).collect())
    assert held == {(r[0], r[4]): r[1] for r in report if r[4] != "loaded"}


def test_no_deliveries(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    assert not deliveries.load_deliveries(store, spark.createDataFrame([], raw_schema("crm_sales_details")))
    assert deliveries.delivery_report(store).count() == 0
