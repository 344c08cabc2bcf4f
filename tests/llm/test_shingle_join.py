import random

import pytest

from strata.llm.common import word_hashes
from strata.llm.shingle_join import _BOUNDS, bands, near_duplicate_groups


def _sets(texts):
    for text in texts:
        words = (text or "").encode().lower().split()
        yield {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(sets):
    parent = list(range(len(sets)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, x in enumerate(sets):
        for b in range(a):
            common = len(x & sets[b])
            if x and 100 * common >= 80 * (len(x) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return [top(i) for i in range(len(sets))]


def test_equals_comparing_all_pairs(documents):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d", "\u00a0a b", "a b"]
    shared = " ".join(f"s{i}" for i in range(12))
    for size in (6, 9, 14, 30, 60, 200, 500):
        for _ in range(6):
            base = [f"w{rng.randrange(500)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, size // 40, size // 25, size // 12):
                words = list(base)
                for _ in range(edits):
                    words[rng.randrange(len(words))] = f"e{rng.randrange(500)}"
                texts.append(" ".join(words[:len(words) - rng.randrange(3)]))
            texts.append(shared + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(size)))
    rng.shuffle(texts)
    sets = list(_sets(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, _components(sets))]


def test_large_group_of_near_copies(documents):
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base[:i % 140] + [f"x{i}"] + base[i % 140 + 1:]) for i in range(400)]
    assert {r.component_id for r in near_duplicate_groups(documents(texts)).collect()} == {0}
    assert near_duplicate_groups(documents([])).count() == 0


def test_similar_sizes_share_a_band():
    assert all(b > a for a, b in zip(_BOUNDS, _BOUNDS[1:]))
    for x in range(1, 1500):
        for y in range(x, 5 * x // 4 + 1):
            assert {*bands(x)} & {*bands(y)}, (x, y)


@pytest.mark.parametrize("length", [(1 << 17) - 1, 1 << 17, (1 << 17) + 1])
def test_long_words_have_one_hash_anywhere(length):
    word = "y" * length
    alone = word_hashes(word)
    assert len(alone) == 1
    assert word_hashes(f"a {word} b")[1] == word_hashes(f"{word} ")[0] == alone[0]


def test_few_sizes_need_signatures_of_two_bands():
    assert sum(len(bands(size)) for size in range(1, 10_000)) < 1.35 * 10_000
