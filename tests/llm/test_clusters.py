"""Clusters against a plain search through all centroids."""

import hashlib
import math
import random

import numpy as np
import pytest

from logtide.llm.clusters import Tree, clustered

VECTOR = "vec_id long, embedding array<float>, key string, cluster string"


def by_hand(rows, size, clusters, rounds):
    kept = [(k, [math.floor(64 * float(np.float32(x))) for x in v]) for k, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest()))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for v, (_, i) in zip([v for _, v in kept], map(nearest, [v for _, v in kept])) if i == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(x) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return sorted((k, nearest(v)[1], nearest(v)[0]) for k, v in kept), centroids


@pytest.mark.parametrize("count, clusters", [(300, 16), (5, 16), (40, 1)])
def test_same_as_plain_search(spark, count, clusters):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-0.5, -0.013, 0.0, 0.25, 1.5]) for _ in range(4)]) for i in range(count)]
    rows += [(1000 + i, v) for i, v in enumerate([None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0]])]
    found, centroids = clustered(spark.createDataFrame([(*r, "a", "b") for r in rows], VECTOR), size=4, clusters=clusters)
    expected, means = by_hand(rows, 4, clusters, 3)
    assert sorted(map(tuple, found.collect())) == expected and centroids.tolist() == means


def test_no_vectors(spark):
    found, centroids = clustered(spark.createDataFrame([(1, None, "a", "b")], VECTOR))
    assert found.count() == 0 and len(centroids) == 0


@pytest.mark.parametrize("seed", range(5))
def test_tree_finds_the_first_of_equally_near_centroids(seed):
    rng = np.random.default_rng(seed)
    points, vectors = rng.integers(-3, 4, (40, 3)), rng.integers(-4, 5, (500, 3))
    distances = ((vectors[:, None] - points) ** 2).sum(2)
    number, distance = Tree.over(points).nearest(vectors)
    assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()
