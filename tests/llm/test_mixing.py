import re
from collections import Counter, defaultdict

import pytest

from strata.llm.mixing import copies_to_take, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, share string"


def targets_by_sharing_again(sizes, weights, share, most):
    """Divide by weight, stop sources at their limits and share the rest, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        opened = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / opened for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture
def rows():
    made = []
    for i in range(3000):
        source = [None, "b", "a", "hot", "hot", "hot", "É", "zz"][i * 7 % 8] if i % 40 else "few"
        made.append((i, "word \t " * (i * i % 37), source, "x", "y"))
    return made + [(4000, None, "a", "x", "y"), (4001, "", "nothing", "x", "y"), (4002, " \n\x0b", None, "x", "y"),
                   (4003, "Ünï  code", "few", "x", "y"), (4004, "w " * 10_000, "hot", "x", "y")]


def test_words_taken_come_near_the_targets(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = copies_to_take(table).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    source = {r[0]: r[2] for r in rows}
    sizes, taken, documents = defaultdict(int), defaultdict(int), Counter(source.values())
    for i, n in size.items():
        sizes[source[i]] += n
    target = targets_by_sharing_again(sizes, (5, 2, 1), 1.5, 2)
    assert len(got) == len(rows)
    for r in got:
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.copies * r["size"]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 3 * sizes[s] / documents[s]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = copies_to_take(table.repartition(5)).collect()
    assert sorted(again) == sorted(got)


def test_mix_holds_each_document_as_often_as_taken(spark, rows):
    table = spark.createDataFrame(rows[:500], SCHEMA)
    copies = copies_to_take(table, seed=3)
    mix = mixed_documents(table, copies)
    assert mix.columns == table.columns
    assert Counter(r.doc_id for r in mix.collect()) == {r.doc_id: r.copies for r in copies.collect() if r.copies}


def test_empty_table_and_repeated_rows(spark, rows):
    assert copies_to_take(spark.createDataFrame([], SCHEMA)).count() == 0
    same = copies_to_take(spark.createDataFrame([rows[3]] * 9, SCHEMA)).collect()
    assert len(same) == 9 and sum(r.copies for r in same) in (13, 14)
