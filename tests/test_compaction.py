"""Compaction of tables made up for the tests."""

import os

from strata.plans.compaction import compact_tables
from strata.plans.snapshots import TableStore


def ids(store):
    return sorted(r.id for r in store.read("bronze.t").collect())


def test_small_files_are_merged_and_deleted(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    for start in range(0, 600, 200):
        store.append("bronze.t", spark.range(start, start + 200, 1, 10).union(spark.range(5)))
    store.append("bronze.t", spark.range(10_000, 60_000, 1, 1))
    store.commit()
    large = max(size for entry in store.parts("bronze.t")["all"] for size in store.file_sizes(entry).values())
    expected, old = ids(store), store.read("bronze.t")

    target = int(large * 1.5)
    (before, after), = compact_tables(store, ["bronze.t"], target).values()
    assert before > 30 and after == 2
    assert old.count() == len(expected)  # readers of the old files go on
    assert ids(store) == expected
    store.remove_replaced()
    assert ids(TableStore(spark, store.root)) == expected
    assert sum(name.endswith(".parquet") for _, _, files in os.walk(store.root) for name in files) == 2

    number = store.state["number"]
    assert compact_tables(store, ["bronze.t", "bronze.none"], target) == {"bronze.t": (2, 2), "bronze.none": (0, 0)}
    assert store.state["number"] == number


def test_no_more_than_one_small_file_is_left(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    store.append("bronze.t", spark.range(0, 20_000, 1, 40))
    store.commit()
    target = 20_000
    compact_tables(store, ["bronze.t"], target)
    sizes = [size for entry in store.parts("bronze.t")["all"] for size in store.file_sizes(entry).values()]
    assert len(sizes) > 1 and sum(size < target / 2 for size in sizes) <= 1
    assert ids(store) == [*range(20_000)]
