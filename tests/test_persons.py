"""Duplicate customers and linked nodes, against results found pair by pair."""

import random

import pytest
from strata.plans.persons import same_person


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(a) == len(b) and a[start + 1:] == b[start + 1:]) or (len(a) + 1 == len(b) and a[start:] == b[start + 1:])


def groups(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_persons_equal_a_search_over_all_pairs(spark):
    """Made-up short names over few letters, so that many are one edit apart."""
    draw = random.Random(3)
    people = [(f"R{i}", draw.choice([None, "", "a", "Ab", "b A", "É", "ab\t"]), "".join(draw.choices("abB é", k=draw.randint(0, 5))),
               draw.choice([None, "1980-01-01", "1980-01-02", "1990-05-05"])) for i in range(250)]
    people += [(f"S{i}", "Common", "Name", "1970-01-01") for i in range(40)] + [("T1", "Comon", "Name", "1970-01-01"), ("T2", None, None, "1970-01-01")]
    names = {r: ((first or "") + (last or "")).replace(" ", "").replace("\t", "").lower() for r, first, last, _ in people}
    born = {r: date for r, _, _, date in people}
    linked = [(a, b) for a in names for b in names
              if a < b and born[a] and born[a] == born[b] and names[a] and names[b] and one_edit(names[a], names[b])]
    least = groups(names, linked)
    expected = sorted((r, p, [*least.values()].count(p)) for r, p in least.items())

    records = spark.createDataFrame(people, "record_id string, first_name string, last_name string, birthdate string")
    found = same_person(records.withColumn("birthdate", records.birthdate.cast("date")).repartition(7))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert same_person(records.limit(0)).count() == 0
