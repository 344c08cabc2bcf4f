"""Lasting keys on members made up for the tests."""

import pytest

from strata.plans import surrogate_keys as keys
from strata.plans.gold import FACT_COLUMNS
from strata.plans.snapshots import TableStore


def layer(spark, customers, products, sales):
    lines = [(f"SO{i}", product, customer) for i, (customer, product) in enumerate(sales)]
    fact = spark.createDataFrame(lines, "order_number string, product_key string, customer_id int")
    rest = [c for c in FACT_COLUMNS if c not in fact.columns]
    return (spark.createDataFrame([(c, f"name {c}") for c in customers], "customer_id int, first_name string"),
            spark.createDataFrame([(p, 1) for p in products], "product_key string, cost int"),
            fact.selectExpr("*", *[f"cast(null as int) as {c}" for c in rest]))


def members(store):
    return {(r.dimension, r.natural_key): (r.surrogate_key, r.first_refresh, r.inferred) for r in keys.member_report(store).collect()}


def test_keys_last_over_refreshes(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    first = layer(spark, [1, 2], ["P1"], [(1, "P1"), (7, "P1"), (None, None), (7, ""), (7, "p1 ")])
    assert keys.refresh_keyed_layer(store, *first) == 1
    before = members(store)
    assert {k: v[1:] for k, v in before.items()} == {
        ("customer", "1"): (1, False), ("customer", "2"): (1, False), ("customer", "7"): (1, True),
        ("product", "P1"): (1, False), ("product", ""): (1, True), ("product", "p1 "): (1, True)}

    keys.refresh_keyed_layer(store, *first)
    assert members(store) == before

    # Customer 7 is delivered, customer 2 disappears, and others come in.
    keys.refresh_keyed_layer(store, *layer(spark, [1, 3, 7], ["P1", "P2"], [(7, "P1"), (9, "P2"), (7, "P1"), (None, "P2")]))
    after = members(store)
    assert all(after[member][0] == key for member, (key, _, _) in before.items())
    assert after["customer", "7"][1:] == (1, False) and after["customer", "9"][1:] == (3, True)
    for dimension in ("customer", "product"):
        old = [key for (d, _), (key, refresh, _) in after.items() if d == dimension and refresh < 3]
        new = [key for (d, _), (key, refresh, _) in after.items() if d == dimension and refresh == 3]
        assert sorted(old + new) == list(range(1, len(old + new) + 1)) and max(old) < min(new)

    fact = store.read(keys.FACT).select("customer_id", "product_key", "customer_sk", "product_sk").collect()
    assert len(fact) == 4
    for line in fact:
        assert line.customer_sk == (None if line.customer_id is None else after["customer", str(line.customer_id)][0])
        assert line.product_sk == after["product", line.product_key][0]


def test_a_refresh_that_stops_gives_out_no_keys(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/tables")
    tables = layer(spark, [1, 2], ["P1"], [(5, "P1")])

    def stop():
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", stop)
        with pytest.raises(RuntimeError):
            keys.refresh_keyed_layer(store, *tables)
    assert keys.refresh_keyed_layer(store, *tables) == 1
    assert sorted(key for key, _, _ in members(store).values()) == [1, 1, 2, 3]


def test_numbers_have_no_gaps(spark):
    rows = spark.range(0, 1000, 1, 7).where("id % 3 = 0 and (id < 200 or id > 600)")
    found = keys.numbered(rows, "number", 5)
    assert sorted(r.number for r in found.collect()) == list(range(6, 6 + rows.count()))


def test_empty_layer(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    keys.refresh_keyed_layer(store, *layer(spark, [], [], []))
    assert members(store) == {} and store.read(keys.FACT).count() == 0
