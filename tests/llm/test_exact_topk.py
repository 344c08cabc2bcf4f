import numpy as np
from pyspark.sql import functions as F

from strata.llm.exact_topk import top_k


def test_equals_comparing_all(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-90, 90, (12, 8))
    vectors = [[int(x) for x in centres[i % 12] + rng.integers(-3, 4, 8)] for i in range(700)]
    vectors[3] = vectors[10] = vectors[11] = vectors[0]
    vectors[20], vectors[40], vectors[41] = None, [1, None] + [0] * 6, [0] * 8
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(900, [5], "x"), (901, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, score string")
    got = {}
    for r in top_k(table, F.col("vec_id") % 10 == 0, 5, block=100, query_block=30).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    good = {i: np.array(v) for i, v in enumerate(vectors) if v and None not in v}
    for q in range(0, 700, 10):
        if q in good:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
            assert got[q] == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    assert {20, 40, 900} & {*got} == set()
    assert top_k(table.limit(0), F.lit(True), 5).count() == 0
