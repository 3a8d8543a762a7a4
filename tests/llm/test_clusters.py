"""Centroid clustering in integers against plain loops."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from farewise.llm import clusters
from farewise.llm.clusters import cluster_vectors, nearest


def plain_clusters(vectors, k, rounds, seed):
    """(cluster, distance) of each (id, integer vector), and the centroids."""
    def hashed(row):
        return hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    centroids = [v for _, v in sorted((row for row in vectors if row[0] is not None), key=hashed)[:k]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        chosen = [assign(v)[0] for _, v in vectors]
        moved = []
        for i, old in enumerate(centroids):
            mine = [v for (_, v), c in zip(vectors, chosen, strict=True) if c == i]
            moved.append([sum(x) // len(mine) for x in zip(*mine, strict=True)] if mine else old)
        centroids = moved
    return [(key, *assign(v)) for key, v in vectors], centroids


@pytest.mark.parametrize("size", [1, 3, 60])
def test_clusters_equal_plain_loops(spark, size):
    draw = random.Random(size)
    rows = [(i, [draw.choice([draw.gauss(0, 1), 0.5, -1e3]) for _ in range(3)], "x") for i in range(size)]
    rows += [(0, rows[0][1], "x"), (None, [0.1, 0.2, 0.3], None)]
    usable = [(i, [math.floor(16 * x) for x in v]) for i, v, _ in rows]
    odd = [(901, None), (902, []), (903, [1.0, None, 1.0]), (904, [math.nan] * 3), (905, [math.inf, 0.0, 0.0]), (906, [1.0] * 4)]
    table = spark.createDataFrame(rows + [(i, v, "odd") for i, v in odd], "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(table, clusters=4, rounds=3, width=3, scale=16, seed=9).collect()
    wanted, centroids = plain_clusters(usable, 4, 3, 9)
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in found), key=repr) == sorted(wanted, key=repr)
    sums = [sum(d for _, c, d in wanted if c == i) for i in range(len(centroids))]
    for row in found:
        assert row["centroid"] == centroids[row["cluster"]]
        assert (row["cluster_inertia"], row["inertia"]) == (sums[row["cluster"]], sum(sums))


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert cluster_vectors(table).count() == 0
    assert cluster_vectors(table.limit(0)).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def test_ties_and_wide_ranges_take_the_first_centroid():
    block = np.array([[0], [5], [-clusters.LARGEST], [clusters.LARGEST]])
    cluster, distance = nearest(block, np.array([[-5], [5], [5]]))
    assert cluster.tolist() == [0, 1, 0, 1] and distance.tolist() == [25, 0, (clusters.LARGEST - 5) ** 2, (clusters.LARGEST - 5) ** 2]
