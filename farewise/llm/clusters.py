"""Clusters of vectors around centroids, in exact integer arithmetic.

Components become integers. In each round a table holds, for every dimension,
every integer that occurs there and every centroid, the squared difference; a
distance is then a sum of table entries. As nothing is rounded on the way, the
result does not depend on how the vectors are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.storage import bound_batches, materialise
from farewise.sources.tables import read_table

#: Clusters, rounds, vector length, steps for each unit of a component, and seed of the first centroids.
CLUSTERS, ROUNDS, WIDTH, SCALE, SEED = 8, 10, 64, 1024, 3
#: Scaled components beyond this size count as this size, so that sums of squares stay exact.
LARGEST = (1 << 27) - 1
#: Ranges of integers up to this length are tabulated whole, without looking up which occur.
_WHOLE = 1 << 14


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int, scale: int) -> DataFrame:
    """(id, v) for vectors of ``width`` finite components, scaled and rounded down."""
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(v, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return (vectors.where((F.size(vector_col) == width) & finite)
            .select(F.col(id_col).cast("long").alias("id"), scaled.alias("v")))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.where(F.col("id").isNotNull()).orderBy(digest, "v").limit(clusters).select("v").collect()
    return np.array([r["v"] for r in chosen], dtype=np.int64)


def nearest(block: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equally near ones) and squared distance of each row."""
    distance = np.zeros((len(block), len(centroids)), dtype=np.int64)
    for d in range(block.shape[1]):
        column = block[:, d]
        low, high = int(column.min()), int(column.max())
        if high - low < _WHOLE:
            occurring, at = np.arange(low, high + 1), column - low
        else:
            occurring, at = np.unique(column, return_inverse=True)
        table = np.square(occurring[:, None] - centroids[:, d])
        distance += table.take(at, axis=0)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(block)), cluster]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield batch.column(0), batch.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, width)


def next_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assign every vector, and move each centroid that has any to their mean, rounded down.

    Each task adds up its own vectors; the driver gets one row per centroid.
    """
    clusters, width = centroids.shape
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, width + 1), dtype=np.int64)
        for _, block in _blocks(batches, width):
            cluster, _ = nearest(block, shared.value)
            for c in range(clusters):
                mine = block[cluster == c]
                total[c, :width] += mine.sum(axis=0)
                total[c, width] += len(mine)
        yield pa.RecordBatch.from_arrays([pa.array(range(clusters), pa.int32()), pa.array(list(total))], ["cluster", "total"])

    sums = rows.mapInArrow(run, "cluster int, total array<long>").groupBy("cluster").agg(
        F.array(*(F.sum(F.col("total")[i]) for i in range(width + 1))).alias("total"))
    moved = centroids.copy()
    for row in sums.collect():
        *total, count = row["total"]
        if count:
            moved[row["cluster"]] = [t // count for t in total]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE,
                    seed: int = SEED, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, cluster, squared distance, sums of distances, and the centroid.

    ``cluster_inertia`` adds up the distances of the cluster, ``inertia`` all of them.
    Vectors that are null, of another length, or hold null or non-finite components
    are left out. Equal vectors, repeated rows among them, share a cluster. A table
    with fewer usable vectors than ``clusters`` starts with as many centroids as it has,
    an empty one gives no rows. Rows without an id are assigned, but never start a
    centroid. Other columns are ignored.
    """
    bound_batches(vectors.sparkSession)
    rows = materialise(integer_vectors(vectors, id_col, vector_col, width, scale), "integer-vectors")
    centroids = first_centroids(rows, clusters, seed).reshape(-1, width)
    schema = f"{id_col} long, cluster int, distance long"
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        moved = next_centroids(rows, centroids)
        if (moved == centroids).all():
            break  # further rounds change nothing
        centroids = moved
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, width):
            cluster, distance = nearest(block, shared.value)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], [id_col, "cluster", "distance"])

    assigned = materialise(rows.mapInArrow(assign, schema), "assigned-vectors")
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    described = rows.sparkSession.createDataFrame(
        [(c, sums.get(c, 0), sum(sums.values()), centroid.tolist()) for c, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding, with a checksum of its centroid."""
    found = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(numbers, 256)).drop("centroid")
