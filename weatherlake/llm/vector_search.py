"""The vectors with the highest inner products to each query, exactly.

Every Arrow batch of candidates is a shard with a ball tree of its own: nodes
are balls around a part of the vectors, halved down to small leaves.  No vector
in a ball of centre ``c`` and radius ``r`` has a higher product with ``q`` than
``q . c + |q| r``.  All queries go through a tree together; each opens the node
with its highest bound next and stops when that bound is below its k-th best
score so far.  That score is carried from shard to shard in a task, and starts
from a search among the queries themselves, which all tasks share.

Queries are broadcast in blocks of at most ``BLOCK_COMPONENTS`` numbers, each
block searched by a job of its own whose result is stored, so neither the
driver nor a task ever holds all queries.  Scores are integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.llm.storage import stored
from weatherlake.llm.vectors import integer_matrix
from weatherlake.session import new_run_dir
from weatherlake.sources.tables import read_table

BLOCK_COMPONENTS = 2 ** 20
LEAF_SIZE = 128
FOUND = "query_id long, rank int, vec_id long, score long"
#: Below every score, so that it rules out nothing.
NO_SCORE = -2 ** 63


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating-point arithmetic is exact too while no sum can pass 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if largest >= 2 ** 63:
        raise OverflowError("inner products don't fit into 64 bits")
    return a @ b.T


class BallTree:
    """Balls around ever smaller parts of ``vectors``; node 0 holds all."""

    def __init__(self, vectors: np.ndarray):
        self.members, self.children, centers, radii = [], [], [], []
        waiting = [np.arange(len(vectors))]
        while len(self.members) < len(waiting):
            rows = waiting[len(self.members)]
            part = vectors[rows].astype(np.float64)
            center = part.mean(axis=0)
            distances = np.linalg.norm(part - center, axis=1)
            centers.append(center)
            radii.append(distances.max())
            self.members.append(rows)
            if len(rows) <= LEAF_SIZE or radii[-1] == 0:
                self.children.append((-1, -1))
                continue
            far = part[distances.argmax()]
            other = part[np.linalg.norm(part - far, axis=1).argmax()]
            order = np.argsort(part @ (other - far), kind="stable")
            self.children.append((len(waiting), len(waiting) + 1))
            waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        self.children = np.array(self.children)
        self.centers, self.radii = np.array(centers), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no member's product exceeds."""
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        reach = np.linalg.norm(self.centers, axis=1) + self.radii
        return queries @ self.centers.T + lengths * (self.radii + 1e-9 * reach) + 1e-6


class Best:
    """The ``k`` best candidates of every query so far, and ``floor``, the least score that may still enter."""

    def __init__(self, ids: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.floor, self.k = ids, floor.copy(), k
        self.query = self.found = self.score = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        """Count in candidates ``found`` for the queries numbered ``query``; their own ids don't count."""
        other = found != self.ids[query]
        query, found, score = (np.concatenate([old, new[other]]) for old, new in
                               ((self.query, query), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.found, self.score = query[kept], found[order][kept], score[order][kept]
        last = place[kept] == self.k - 1
        self.floor[self.query[last]] = np.maximum(self.floor[self.query[last]], self.score[last])


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Count the candidates of one shard into ``best``."""
    tree = BallTree(vectors)
    bounds = tree.bounds(queries.astype(np.float64))
    frontier = np.full(bounds.shape, -np.inf)
    frontier[:, 0] = bounds[:, 0]
    active = np.arange(len(queries))
    while len(active):
        node = frontier[active].argmax(axis=1)
        bound = frontier[active, node]
        going = (bound > -np.inf) & (bound >= best.floor[active])
        active, node = active[going], node[going]
        frontier[active, node] = -np.inf
        inner = tree.children[node, 0] >= 0
        for child in tree.children[node[inner]].T:
            frontier[active[inner], child] = bounds[active[inner], child]
        hits = []
        for leaf in np.unique(node[~inner]):
            asking, members = active[~inner & (node == leaf)], tree.members[leaf]
            scores = _products(queries[asking], vectors[members])
            row, place = np.nonzero(scores >= best.floor[asking][:, None])
            hits.append((asking[row], ids[members[place]], scores[row, place]))
        if hits:
            best.add(*(np.concatenate(column) for column in zip(*hits)))


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """``vectors`` cut or filled up with zeros to ``width``; components that the other side lacks add nothing."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _best_in_task(block: Broadcast, k: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, floor = block.value
        best = Best(ids, floor, k)
        for batch in batches:
            vectors, usable = integer_matrix(batch.column(1))
            if len(vectors):
                found = batch.column(0).to_numpy(zero_copy_only=False)[usable]
                _search(_fitted(vectors, queries.shape[1]), found, queries, best)
        yield pa.RecordBatch.from_pydict({"query": best.query, "query_id": ids[best.query], "vec_id": best.found, "score": best.score})

    return run


def _ranked(candidates: DataFrame, block: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> DataFrame:
    """The ``k`` best candidates of each query of a block: ``query`` (its number there) and the columns of ``FOUND``."""
    shared = candidates.sparkSession.sparkContext.broadcast(block)
    found = candidates.mapInArrow(_best_in_task(shared, k), "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates (``vec_id``, ``embedding``) with the highest products with each query of the same columns.

    Products are those of components turned into integers.  Equal scores are
    ranked by the smaller ``vec_id``; a query's own id is no candidate for it.
    Vectors that are null, without an id or with components null or not finite
    take no part.  Of vectors of different lengths, the components both have
    count.  A repeated query row is answered once for each copy.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = candidates.sparkSession
    queries, candidates = (t.filter("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding") for t in (queries, candidates))
    asked = stored(queries.filter("embedding is not null").withColumn("number", F.monotonically_increasing_id()), "search-queries")
    count, width = asked.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    blocks = -(-count * max(width or 0, 1) // BLOCK_COMPONENTS)
    path = new_run_dir(spark, "search-results")
    spark.createDataFrame([], FOUND).write.parquet(path)
    for number in range(blocks):
        block = asked.filter(F.col("number") % blocks == number).select("vec_id", "embedding").toArrow().combine_chunks()
        vectors, usable = integer_matrix(block["embedding"].combine_chunks())
        ids = block["vec_id"].to_numpy()[usable]
        floor = np.full(len(ids), NO_SCORE)
        for row in _ranked(asked.select("vec_id", "embedding"), (ids, vectors, floor), k).filter(F.col("rank") == k).collect():
            floor[row.query] = row.score
        found = _ranked(candidates, (ids, vectors, floor), k)
        found.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema(FOUND).parquet(path)


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding by its id, the ten others with the highest inner products."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)
