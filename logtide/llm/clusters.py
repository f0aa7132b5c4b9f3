"""Clusters of embeddings around centroids, in whole numbers.

In each round a vantage-point tree of the centroids is built and broadcast: a
node knows how far its centroid is from those below it. For each vector the most
promising nodes are looked at first, and a node that can't hold a nearer or
equally near centroid is never opened. Components are whole numbers, so
distances and means are exact and don't depend on the order of the vectors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.tables import keep
from logtide.sources.tables import read_table

#: Scaled components may be so large that squared distances still fit a long.
MOST = 1 << 27
#: Vectors that search the tree together.
TOGETHER = 1 << 14
FAR = np.iinfo(np.int64).max


@dataclass
class Tree:
    """Vantage-point tree. Node i holds the centroid number ``centroid[i]``; its
    children ``inner[i]`` and ``outer[i]`` (0: none) hold those between the
    distances ``near`` and ``far`` from it."""

    points: np.ndarray
    centroid: list[int]
    children: list[list[int]]
    near: list[list[float]]
    far: list[list[float]]

    @classmethod
    def over(cls, points: np.ndarray) -> Tree:
        tree, waiting = cls(points, [], [], [], []), [(None, 0, np.arange(len(points)))]
        while waiting:
            above, side, numbers = waiting.pop()
            node = len(tree.centroid)
            if above is not None:
                tree.children[above][side] = node
            centroid, rest = numbers[0], numbers[1:]
            distance = np.sqrt(((points[rest] - points[centroid]) ** 2).sum(1))
            order = np.argsort(distance, kind="stable")
            tree.centroid.append(int(centroid))
            for column in (tree.children, tree.near, tree.far):
                column.append([0, 0])
            for part, half in enumerate((order[: (len(order) + 1) // 2], order[(len(order) + 1) // 2 :])):
                if len(half):
                    tree.near[node][part], tree.far[node][part] = float(distance[half].min()), float(distance[half].max())
                    waiting.append((node, part, rest[half]))
        return tree

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of the nearest centroid of each vector, of
        equally near ones the smallest number.

        ``bound`` holds for each vector and node how near a centroid in it can
        be. Every vector takes its own best open node in each step, and vectors
        that took the same one are compared with its centroid together."""
        rows = np.arange(len(vectors))
        best, number = np.full(len(vectors), FAR), np.full(len(vectors), len(self.points))
        bound = np.full((len(vectors), len(self.centroid)), np.inf)
        bound[:, 0] = 0
        while len(rows):
            node = bound[rows].argmin(1)
            low = bound[rows, node]
            # A centroid exactly as far as the best one may have a smaller number.
            going = (low < np.inf) & (low <= np.sqrt(best[rows].astype(np.float64)) * (1 + 1e-9))
            rows, node = rows[going], node[going]
            bound[rows, node] = np.inf
            for at in np.unique(node):
                own = rows[node == at]
                centroid = self.centroid[at]
                squared = ((vectors[own] - self.points[centroid]) ** 2).sum(1)
                better = (squared < best[own]) | ((squared == best[own]) & (centroid < number[own]))
                best[own[better]], number[own[better]] = squared[better], centroid
                distance = np.sqrt(squared.astype(np.float64))
                for child, near, far in zip(self.children[at], self.near[at], self.far[at]):
                    if child:
                        bound[own, child] = np.maximum(0, np.maximum(near - distance, distance - far)) * (1 - 1e-9)
        return number, best


def whole_vectors(table: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """(key, vector) of the rows with ``size`` finite components, as bytes of the
    components times ``scale``, rounded down to 32-bit whole numbers."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            numbers = np.floor(values * scale).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tobytes() for row in numbers], pa.binary())], names=["key", "vector"])

    fits = (F.size("vector") == size) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < MOST / scale, F.lit(False)))
    return table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(fits) \
        .mapInArrow(scaled, f"key {dict(table.dtypes)[key]}, vector binary")


def components(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(place of the first, vectors) of a batch, in parts that search together."""
    column = batch.column(batch.num_columns - 1)
    for start in range(0, len(batch), TOGETHER):
        part = column.slice(start, TOGETHER).to_pylist()
        yield start, np.frombuffer(b"".join(part), "<i4").reshape(-1, size).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: means of their vectors, rounded down. One
    without vectors stays."""
    size = centroids.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(Tree.over(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        total, count = np.zeros((len(tree.points), size), np.int64), np.zeros(len(tree.points), np.int64)
        for batch in batches:
            for _, part in components(batch, size):
                number, _ = tree.nearest(part)
                np.add.at(total, number, part)
                count += np.bincount(number, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "count", "total"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, count long, total array<long>")
    whole = parts.groupBy("cluster").agg(F.sum("count"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)])
    centroids = centroids.copy()
    for cluster, count, *total in whole.collect():  # a row for each centroid
        centroids[cluster] = [int(t) // count for t in total]
    return centroids


def clustered(table: DataFrame, *, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64, clusters: int = 16,
              rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """((``key``, cluster, distance), centroids): the nearest centroid of every
    vector after ``rounds`` rounds, and the squared distance to it.

    The first centroids are the vectors whose keys, hashed with ``seed``, come
    first. If there are fewer vectors than ``clusters``, each is a centroid. Rows
    are left out if their vector is null, has another number of components than
    ``size``, or has one that is null, not finite or beyond 2**27 when scaled,
    as distances wouldn't fit a long. Repeated rows each count. Other columns are
    not looked at."""
    vectors = keep(whole_vectors(table, key, vector, size, scale), "cluster-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(hashed, "vector").limit(clusters).collect()
    centroids = np.array([np.frombuffer(row["vector"], "<i4") for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        centroids = moved(vectors, centroids)
    shared = table.sparkSession.sparkContext.broadcast(Tree.over(centroids) if first else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in components(batch, size):
                number, distance = shared.value.nearest(part)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), pa.array(number.astype(np.int32)), pa.array(distance)],
                                                 names=["key", "cluster", "distance"])

    found = vectors.mapInArrow(assign, f"key {dict(table.dtypes)[key]}, cluster int, distance long")
    return found.withColumnRenamed("key", key), centroids


def clusters_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's cluster, and how tight the clusters are."""
    found, centroids = clustered(read_table(spark, tables, "embeddings"))
    found = keep(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = {cluster: total for cluster, total in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in digests],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
