import random

import numpy as np

from strata.llm.decontaminate import EDIT_SHARE, _apart, banded_alignment, find_benchmark_items

RNG = random.Random(3)


def _text(n):
    return "".join(RNG.choices("abcdefgh é", k=n))


def _distance(item, text):
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def _edited(text, edits):
    letters = list(text)
    for _ in range(edits):
        at = RNG.randrange(len(letters))
        letters[at] = RNG.choice(["", "zz", "y"])
    return "".join(letters)


def test_finds_all_items_within_the_edit_budget(spark, documents):
    items = [_text(n) for n in (12, 60, 100, 150, 150)] + ["short", None, ""]
    texts = [_text(300) + _edited(items[i % 5], i % 13) + _text(50) for i in range(80)]
    texts += [None, "", items[2].upper().replace(" ", "\n"), items[3] + items[3]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {}
    for r in find_benchmark_items(documents(texts), benchmark).collect():
        found.setdefault((r.doc_id, r.item_id), []).append(r)
    for d, text in enumerate(texts):
        for i, item in enumerate(items[:5]):
            folded = (text or "").replace("\n", " ").replace("É", "é").lower()
            near = _distance(item, folded) <= min(int(len(item) * EDIT_SHARE), (len(item) - 10) // 10)
            if "É" not in (text or ""):
                assert ((d, i) in found) == near, (d, i)
    assert {(r.start, r.end) for r in found[83, 3]} == {(0, 150), (150, 300)}
    assert find_benchmark_items(documents([]), benchmark).count() == 0
    assert find_benchmark_items(documents(texts), benchmark.limit(0)).count() == 0


def test_each_passage_is_found_once(spark, documents):
    items = [_text(150) for _ in range(30)]
    texts = [_text(100) + item[:cut] + "z" + item[cut:] + _text(100) for item in items for cut in (3, 75, 140, 145, 148)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_items(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d, d // 5) for d in range(len(texts))]
    assert all(r.edits <= 1 for r in found)


def test_of_overlapping_places_the_best_stay():
    places = [(0, 10, 20), (1, 19, 30), (1, 20, 30), (2, 0, 10), (2, 5, 11), (3, 30, 31)]
    assert _apart(places) == [(2, 0, 10), (0, 10, 20), (1, 20, 30), (3, 30, 31)]


def test_banded_alignment():
    item, text = (np.array([ord(c) for c in s], np.uint32) for s in ("abcdef", "xxabdefyy"))
    assert banded_alignment(item, text, 0, 6) == (1, 2, 7)
