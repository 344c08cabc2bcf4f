import random

from strata.llm.ordinal_quality import fit_quality, grader


def _texts(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        grade = i % 3
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 60))]
        if grade < 2:
            words.insert(rng.randrange(len(words)), ["awful", "###"][grade])
        rows.append((" ".join(words), grade))
    return rows


def test_held_out_grades(spark, documents):
    rows = _texts(900, 1)
    docs = documents([t for t, _ in rows] + [None, "", "x" * 100_000])
    ratings = spark.createDataFrame([(i, g if i < 600 else None) for i, (_, g) in enumerate(rows)], "doc_id long, grade int")
    grade = grader(fit_quality(docs, ratings), 2)
    got = {r.doc_id: r.g for r in docs.select("doc_id", grade("text").alias("g")).collect()}
    right = sum(round(got[i].expected_grade) == rows[i][1] for i in range(600, 900))
    assert right >= 285 and len(got) == 903
    assert sum((got[i].probability >= 0.5) == (rows[i][1] == 2) for i in range(600, 900)) >= 290


def test_without_ratings(spark, documents):
    docs = documents(["a b", None])
    grade = grader(fit_quality(docs, spark.createDataFrame([], "doc_id long, grade int")), 1)
    assert len({r.g for r in docs.select(grade("text").alias("g")).collect()}) == 1
