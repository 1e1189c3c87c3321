"""Clusters of vectors against plain Python with whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from nimbus.llm.centroid_clusters import BLOCK_VECTORS, cluster_vectors, hilbert_index, nearest


def lloyd(rows, clusters, rounds, size, scale=64):
    """Assignments and centroids by comparing every vector with every centroid."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in start]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    place = lambda: [min((distance(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = place()
        for k in range(len(centroids)):
            members = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(kept, place())), centroids


@pytest.mark.parametrize("clusters", [1, 7])
def test_clusters_match_plain_python(spark, clusters):
    random = np.random.default_rng(clusters)
    centres = random.standard_normal((5, 8))
    vectors = [(centres[i % 5] + random.standard_normal(8) * 0.2).astype(np.float32).tolist() for i in range(700)]
    vectors += [vectors[0]] * 2 * BLOCK_VECTORS  # many copies of one vector
    vectors += [None, [], [1.0] * 7, [1.0] * 7 + [None], [math.nan] * 8, [math.inf] * 8, [-0.0] * 8, [3e5] * 8]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS cluster").repartition(5)
    assigned, centroids = cluster_vectors(table, clusters, size=8)
    expect, middle = lloyd(rows, clusters, 3, 8)
    assert sorted(map(tuple, assigned.collect())) == expect
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == middle


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(4, [0.5, 1.0]), (4, [0.5, 1.0]), (None, [9.0, 9.0]), (6, None)], "vec_id long, embedding array<float>")
    assigned, centroids = cluster_vectors(table, size=2)
    assert sorted(map(tuple, assigned.collect()), key=str) == [(4, 0, 0), (4, 0, 0), (None, 2, 0)] and centroids.count() == 3
    for part in cluster_vectors(table.limit(0), size=2):
        assert part.count() == 0


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_no_nearest_centroid():
    random = np.random.default_rng(2)
    for spread in (3, 1 << 24):
        for _ in range(50):
            centroids = random.integers(-spread, spread, (9, 4))
            vectors = centroids[random.integers(9)] + random.integers(-spread // 3, spread // 3 + 1, (20, 4))
            cluster, distance = nearest(vectors, vectors.min(axis=0), vectors.max(axis=0), centroids)
            every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
