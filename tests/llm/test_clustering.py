from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tiffin.llm.clustering import cluster_vectors, nearest, spread_out, _to_pivots

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plainly_clustered(rows, clusters, rounds, dimensions):
    """The same clustering, comparing every vector with every centroid."""
    kept = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = lambda row: (row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1])
    centroids = [v for _, v in sorted(kept, key=order)[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    choose = lambda v: min((apart(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        mine = [choose(v)[1] for _, v in kept]
        for i in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, mine, strict=True) if c == i]
            if members:
                centroids[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return sorted(((i, *reversed(choose(v))) for i, v in kept), key=str), centroids


def test_same_clusters_as_comparing_everything(spark):
    rng = random.Random(8)
    middles = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)], "x") for i in range(300)]
    rows += [(300 + i, [0.5, -0.5, 0.25, 0.0, 1.0], "copies") for i in range(150)]
    rows += [(500, None, ""), (501, [], ""), (502, [1.0] * 4, ""), (503, [1.0, None, 1.0, 1.0, 1.0], ""), (504, [float("nan")] * 5, "")]
    rows += [(505, [float("inf")] * 5, ""), (None, [0.1] * 5, ""), (7, rows[7][1], "again"), (7, rows[7][1], "again"), (8, [9000.0] * 5, "far")]
    assigned, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), 12, 4, 5)
    expected, ends = plainly_clustered(rows, 12, 4, 5)
    assert sorted(map(tuple, assigned.collect()), key=str) == expected
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == ends


def test_ties_go_to_the_first_centroid():
    points = np.array([[0, 0], [5, 5], [10, 0]])
    centroids = np.array([[10, 0], [0, 0], [0, 0], [10, 0]])
    pivots = spread_out(centroids, 3)
    cluster, distance = nearest(points, _to_pivots(points, pivots), centroids, pivots)
    assert (cluster.tolist(), distance.tolist()) == ([1, 0, 0], [0, 50, 0])


def test_few_no_and_too_large_vectors(spark):
    assigned, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert (assigned.count(), centroids.count()) == (0, 0)
    assigned, _ = cluster_vectors(spark.createDataFrame([(1, [0.5], ""), (2, [0.7], "")], SCHEMA), dimensions=1)
    assert {r.distance for r in assigned.collect()} == {0}
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e9], "")], SCHEMA), dimensions=1)
