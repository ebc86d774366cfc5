"""Exact k-means over integer vectors, with a table of distances to fixed pivots.

The distances of every vector to a few pivots are written once beside it.  By the
triangle inequality, a centroid is at least as far from a vector as their
distances to any pivot differ.  In every round, this rules out most centroids
without looking at the vector; the others get exact integer distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import new_run_dir

PIVOTS = 12
#: Larger coordinates could make squared distances exceed 64 bits.
LARGEST = 1 << 27
#: Vectors handled at once.
PIECE = 8192


def _squares(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of ``points`` to ``point``."""
    apart = points - point
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.column_stack([_squares(points, pivot) for pivot in pivots]))


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the ``points`` (or all), each as far as possible from those chosen before."""
    chosen = [0]
    nearest = _squares(points, points[0])
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(points, points[chosen[-1]]))
    return points[chosen]


def nearest(points: np.ndarray, stored: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (ties: the first) and its squared distance.

    ``stored`` has the distances of the points to the pivots.
    """
    bounds = np.zeros((len(centroids), len(points)))
    for mine, theirs in zip(stored.T, _to_pivots(centroids, pivots).T, strict=True):
        # The margin covers rounding, so that no tie is ruled out.
        apart = np.abs(mine - theirs[:, None]) - 1e-9 * (mine + theirs[:, None])
        np.maximum(bounds, apart, out=bounds)
    bounds *= bounds
    cluster = bounds.argmin(0)
    apart = points - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    for i, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[i] <= distance) & (cluster != i))
        found = _squares(points[left], centroid)
        closer = (found < distance[left]) | ((found == distance[left]) & (i < cluster[left]))
        cluster[left[closer]], distance[left[closer]] = i, found[closer]
    return cluster, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Clusters of ``vectors`` (vec_id, embedding): (vec_id, cluster, distance) and (cluster, centroid).

    Coordinates become integers, floor(scale * x).  Vectors of another length
    than ``dimensions``, or with null, infinite or not-a-number coordinates, are
    left out; coordinates too large for exact distances raise an error.  The
    centroids start as the vectors whose vec_id hashes lowest (null last).  In
    each round every vector goes to the nearest centroid (ties: the first),
    then centroids move to the floor of their vectors' mean, or stay if they have none.
    distance is the squared one to the final centroid.  Repeated rows count each
    time.  With fewer vectors than ``clusters`` each starts one; without any both results are empty.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    kept = vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", whole.alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    starts = kept.orderBy(order, "point").limit(clusters).collect()
    centroids = np.array([row.point for row in starts], np.int64).reshape(-1, dimensions)
    pivots = spread_out(centroids, PIVOTS) if len(centroids) else centroids

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), dimensions)
            if len(points) and max(points.max(), -points.min()) > LARGEST:
                raise ValueError(f"coordinates beyond {LARGEST / scale} are too large for exact distances")
            stored = _to_pivots(points, pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(stored.ravel(), len(pivots)).cast(pa.list_(pa.float64()))],
                ["vec_id", "point", "to_pivots"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    folder = new_run_dir(spark, "clusters")
    if len(centroids):
        kept.mapInArrow(measured, f"vec_id {kind}, point array<bigint>, to_pivots array<double>").write.parquet(f"{folder}/table")
        table = spark.read.parquet(f"{folder}/table")
    else:
        table = kept.withColumn("to_pivots", F.array().cast("array<double>"))

    def pieces(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE):
                piece = batch.slice(start, PIECE)
                points = _matrix(piece.column("point"), dimensions)
                yield piece, points, *nearest(points, _matrix(piece.column("to_pivots"), len(pivots)), centroids, pivots)

    names = [f"x{i}" for i in range(dimensions)]

    def moved(centroids: np.ndarray) -> np.ndarray:
        """One round: every task sums up its vectors by cluster, and Spark adds up these sums."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, points, cluster, _ in pieces(batches, centroids):
                np.add.at(sums, cluster, points)
                counts += np.bincount(cluster, minlength=len(centroids))
            used = np.flatnonzero(counts)
            columns = [pa.array(x) for x in (used, counts[used], *sums[used].T)]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", *names])

        schema = ", ".join(f"{name} bigint" for name in ("cluster", "n", *names))
        sums = table.select("point", "to_pivots").mapInArrow(run, schema).groupBy("cluster").agg(*(F.sum(c) for c in ("n", *names)))
        after = centroids.copy()
        for cluster, n, *total in sums.collect():
            after[cluster] = [x // n for x in total]
        return after

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, cluster, distance in pieces(batches, centroids):
            columns = [piece.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    table.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance bigint").write.parquet(f"{folder}/assigned")
    ends = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<bigint>")
    return spark.read.parquet(f"{folder}/assigned"), ends
