import math
import re
from collections import Counter

import pytest

from strata.llm.lexical_search import best_documents, count_terms

WORDS = "red blue green gold grey pink élan 7up x y z the of a".split()


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranking_by_comparing_all(texts, item, k):
    terms = {i: words_of(t) for i, t in enumerate(texts)}
    terms = {i: t for i, t in terms.items() if t}
    n, total = len(terms), sum(map(len, terms.values()))
    having = Counter(w for t in terms.values() for w in {*t})
    scores = []
    for i, t in terms.items():
        m, tf = 100 - 75 + 75 * len(t) * n // total, Counter(t)
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m))
                    for w in words_of(item) if tf[w])
        scores += [(-score, i)] * (score > 0)
    return [(r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]


@pytest.fixture
def texts():
    mixed = [" ".join(WORDS[(i * i + j * (i % 5 + 1)) % 14] for j in range(1 + i % 23)) for i in range(900)]
    return mixed + [None, "", " .,- ", mixed[5], mixed[5], "RED, red; Élan", "gold " * 3000]


def test_equals_scoring_all(spark, documents, texts):
    items = [(1, "Red gold the the 7up"), (2, "of a élan élan"), (3, "unheard"), (4, None), (5, "..."), (6, "the"),
             (1, "Red gold the the 7up"), (7, " ".join(WORDS))]
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string")
    got = {}
    for r in best_documents(documents(texts).repartition(3), table, 10, block_chars=40).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    expected = {i: ranking_by_comparing_all(texts, t, 10) for i, t in items}
    assert {i: sorted(rows) for i, rows in got.items()} == {i: rows for i, rows in expected.items() if rows}


def test_empty_tables(spark, documents, texts):
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert best_documents(documents([]), items).count() == 0
    assert best_documents(documents(texts), items.limit(0)).count() == 0


def test_long_text_is_counted_in_slices():
    text = b"one two " * 1_300_000
    assert count_terms(text) == (2_600_000, Counter({b"one": 1_300_000, b"two": 1_300_000}))
