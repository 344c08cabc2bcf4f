import os
import random

from strata.llm.line_dedup import remove_repeated_lines, word_counts
from strata.session import checkpoint_root


def _expected(texts, least=3):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = {w for w in line.lower().split()}
            if len(words) >= least and any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                seen.append(words)
                continue
            if len(words) >= least:
                seen.append(words)
            kept.append(line)
        out.append(None if text is None else "\n".join(kept))
    return out


def test_equals_comparing_all_lines(documents):
    rng = random.Random(1)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(400)]
    lines = [" ".join(rng.choices(common, k=rng.randint(1, 9)) + rng.choices(rare, k=rng.randint(0, 8))) for _ in range(150)]
    for line in list(lines):
        words = line.split()
        words[rng.randrange(len(words))] = rng.choice(rare)
        lines += [" ".join(words), line.upper()]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, len(lines), 3)] + [None, "", "\n\n", "one", "one", "a b c d\r\nA B C D"]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts)


def test_copies_and_empty_table(documents):
    copies = [f"the same long line of many words here again number {i % 40} end" for i in range(200)]
    result = remove_repeated_lines(documents(copies))
    assert {r.doc_id for r in result.collect() if r.text} == {0}
    assert set(documents([]).columns) < set(result.columns)
    assert remove_repeated_lines(documents([])).count() == 0


def test_clashing_columns(spark):
    rows = [(1, "one two three four", 7, "x", 9), (2, "one two three four\nrest", 8, "y", 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _removed long, lines string, n_lines_removed long")
    got = sorted((r.doc_id, r.text, r._removed, r.lines, r.n_lines_removed) for r in remove_repeated_lines(table).collect())
    assert got == [(1, "one two three four", 7, "x", 0), (2, "rest", 8, "y", 1)]


def test_words_of_all_documents_are_counted(documents):
    counts = word_counts(documents([f"Same w{i}\nsame" for i in range(50)] + [None, ""]))
    assert sum(counts) == 150 and max(counts) >= 100


def test_only_the_lines_to_remove_stay_on_disk(documents, spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    result = remove_repeated_lines(documents(["one two three four\nrest", "Four three two one", "one two three four five"]))
    assert [name.split("-")[0] for name in set(os.listdir(root)) - before] == ["removed"]
    assert sorted(r.n_lines_removed for r in result.collect()) == [0, 1, 1]


def test_words_of_few_lines_do_not_share_counts_with_frequent_ones(documents):
    counts = word_counts(documents([" ".join(f"w{i}" for i in range(20_000))] + ["often"] * 500))
    assert (counts >= 500).sum() == 1 and (counts == 1).sum() > 15_000
