"""Clusters found on packed cells against plain distances to all centroids."""

import hashlib
import math

import numpy as np
import pytest

from zonecast.llm.centroid_clusters import Cells, candidates, cluster_vectors


def plain(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row))
    x = np.array([v for _, v in kept])
    centroids = x[:k].copy()
    for step in range(rounds + 1):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in range(len(centroids) if step < rounds else 0):
            if (nearest == c).any():
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return sorted((i, int(c), int(d[c])) for (i, _), c, d in zip(kept, nearest, distances)), centroids.tolist()


@pytest.mark.parametrize("n, k, bits", [(600, 5, 4), (600, 16, 2), (3, 5, 6)])
def test_clusters_match_plain_distances(spark, n, k, bits):
    r = np.random.default_rng(n + k)
    middles = r.normal(0, 1, (4, 8))
    rows = [(i, (middles[i % 4] + r.normal(0, 0.2, 8)).tolist()) for i in range(n)]
    rows += [rows[0], (n, rows[1][1]), (n + 1, None), (n + 2, [1.0]), (n + 3, [math.nan] * 8), (n + 4, [None] * 8), (n + 5, [math.inf] * 8)]
    vectors = spark.createDataFrame([(*row, 7, 8) for row in rows], "vec_id long, embedding array<double>, row int, cells int")
    found, centroids = cluster_vectors(vectors, k, rounds=3, components=8, bits=bits)
    assert (sorted(map(tuple, found.collect())), centroids.tolist()) == plain(rows, k, 3)


def test_no_usable_vectors(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and len(centroids) == 0


def test_cells_never_rule_out_the_nearest():
    r = np.random.default_rng(3)
    x = r.integers(-50, 50, (400, 6))
    edges = np.concatenate([x.min(axis=0)[:, None], np.quantile(x, [0.25, 0.5, 0.75], axis=0).astype(int).T, x.max(axis=0)[:, None]], axis=1)
    cells = Cells(edges, bits=2)
    packed, centroids = cells.pack(x), x[:9]
    nearest = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert candidates(cells, packed, centroids)[np.arange(len(x)), nearest].all()
