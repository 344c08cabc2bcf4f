"""End dates worked out in slices equal those of one window per key."""

import datetime as dt
import random

from strata.operators.validity import end_dates_from_next_start, end_dates_in_slices


def test_slices_equal_one_window_per_key(spark):
    rng = random.Random(3)
    days = [None, *[dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(300)]]
    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice(days)) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, key string, start date")
    sliced = end_dates_in_slices(df, "key", "start", "until", "id", slices=16)
    expected = end_dates_from_next_start(df, "key", "start", "until", "id")
    assert sliced.columns == expected.columns
    assert sorted(map(repr, sliced.collect())) == sorted(map(repr, expected.collect()))
    assert end_dates_in_slices(df.limit(0), "key", "start", "until", "id").count() == 0
