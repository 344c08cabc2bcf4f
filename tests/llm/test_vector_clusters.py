import hashlib

import numpy as np
import pytest

from strata.llm.vector_clusters import cluster_vectors, hashed_choice


def clusters_by_comparing_all(vectors, centroids, rounds):
    centroids = np.array(centroids)
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn == rounds:
            return cluster, distance.min(axis=1), centroids.tolist()
        for c in {*cluster}:
            own = vectors[cluster == c]
            centroids[c] = [int(x) // len(own) for x in own.sum(axis=0)]


@pytest.mark.parametrize("dims", [8, 5])
def test_equals_comparing_all(spark, dims):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (6, dims))[rng.integers(0, 6, 800)] * 4 + rng.integers(-6, 7, (800, dims))
    vectors[5] = 100_000  # far from all others
    vectors[20:40] = vectors[3]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, vector array<int>, cluster string")
    first = hashed_choice(table, 7, seed=1)
    order = sorted(range(800), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    assert first == [vectors[i].tolist() for i in order[:7]]
    first += [first[0], [-5000] * dims]  # equally near, and never nearest
    found, centroids = cluster_vectors(table, first, 3)
    cluster, distance, moved = clusters_by_comparing_all(vectors, first, 3)
    assert centroids == moved
    assert sorted(found.collect()) == [(i, c, d) for i, (c, d) in enumerate(zip(cluster, distance))]


def test_empty_table_and_few_vectors(spark):
    table = spark.createDataFrame([(7, [1, 2]), (7, [1, 2]), (8, [3, 3])], "vec_id long, vector array<long>")
    found, centroids = cluster_vectors(table, hashed_choice(table, 16, seed=1), 3)
    assert len(centroids) == 3 and sorted(r.distance for r in found.collect()) == [0, 0, 0]
    none = table.limit(0)
    found, centroids = cluster_vectors(none, hashed_choice(none, 16, seed=1), 3)
    assert found.count() == 0 and centroids == []
