"""Clusters of vectors around moving centroids, in exact integer arithmetic.

The nearest of ``k`` centroids is found by a tournament.  The points as near
to centroid ``a`` as to ``b`` form a plane, so the sign of
``v . 2(b - a) - (|b|^2 - |a|^2)`` tells which of the two is nearer to ``v``.
Normals and thresholds of all pairs are computed once per round; ``k - 1``
such tests leave the winner, and only its distance is worked out.  All numbers
are integers, so neither the order of rows nor their partitions change a
result.

Every round reads the vectors once.  Tasks send one row of sums per cluster,
and the driver holds nothing but the centroids, so a lost executor costs only
the tasks it ran.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.storage import stored
from weatherlake.llm.vectors import integer_matrix
from weatherlake.sources.tables import read_table


@dataclass
class Clustering:
    """``assignments`` has the vectors' ids with ``cluster`` and ``distance`` (squared); clusters number ``centroids``."""

    assignments: DataFrame
    centroids: list[list[int]]


class Tournament:
    """Finds nearest centroids by the planes that halve the space between each two of them."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        squares = (self.centroids ** 2).sum(axis=1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid, the smaller one of equally near ones."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("vd,vd->v", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def _integers(width: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, usable = integer_matrix(batch.column(1), width)
            vectors = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), width).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), vectors], ["id", "vector"])

    return run


def _cluster_sums(tournament: Tournament) -> Callable:
    count, width = tournament.centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, totals = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            vectors, _ = integer_matrix(batch.column(1), width)
            winners = tournament.winners(vectors)
            for cluster in np.unique(winners):
                members = vectors[winners == cluster]
                sizes[cluster] += len(members)
                totals[cluster] += members.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(count, dtype=np.int32), "size": sizes, "totals": list(totals)})

    return run


def _assignments(tournament: Tournament) -> Callable:
    width = tournament.centroids.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, usable = integer_matrix(batch.column(1), width)
            winners = tournament.winners(vectors)
            distances = ((vectors - tournament.centroids[winners]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array(winners.astype(np.int32)), pa.array(distances)],
                ["id", "cluster", "distance"],
            )

    return run


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round: each the floored mean of its vectors, or unmoved without any."""
    sums = vectors.mapInArrow(_cluster_sums(Tournament(centroids)), "cluster int, size long, totals array<long>")
    means = (sums.filter("size > 0").select("cluster", "size", F.posexplode("totals").alias("place", "total"))
             .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect())
    moved = [list(c) for c in centroids]
    for row in means:
        moved[row.cluster][row.place] = row.total // row.size
    return moved


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", width: int = 64,
                    clusters: int = 8, rounds: int = 10, seed: int = 3) -> Clustering:
    """Cluster the vectors of exactly ``width`` finite components; others are left out.

    The first centroids are the vectors whose ids, hashed with ``seed``, come
    first.  Fewer vectors than ``clusters`` give that many clusters, an empty
    table gives none.  Equal vectors share a cluster; two equal centroids leave
    the larger number empty.  A vector without an id is clustered but starts no
    cluster unless there are too few others.
    """
    vectors = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    id_type = vectors.schema["id"].dataType.simpleString()
    spread_order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = (vectors.mapInArrow(_integers(width), f"id {id_type}, vector array<long>")
             .orderBy(spread_order.asc_nulls_last(), "vector").limit(clusters).collect())
    centroids = [list(row.vector) for row in first]
    if not centroids:
        empty = vectors.limit(0).select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clustering(empty.withColumnRenamed("id", id_column), [])
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    found = vectors.mapInArrow(_assignments(Tournament(centroids)), f"id {id_type}, cluster int, distance long")
    return Clustering(found.withColumnRenamed("id", id_column), centroids)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its squared distance, the inertia and a digest of its centroid.

    One row per embedding of 64 finite components; no row for an empty table.
    """
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = stored(found.assignments, "vector-clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    clusters = spark.createDataFrame(
        [(n, inertia.get(n, 0), sum(inertia.values()), digest) for n, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
