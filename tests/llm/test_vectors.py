"""Vector clusters and vector search against plain numpy over all pairs. All vectors are made up here."""

import hashlib
import math

import numpy as np
import pytest

from weatherlake.llm import vector_search
from weatherlake.llm.centroid_clusters import Tournament, cluster_vectors
from weatherlake.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<double>, cluster string, id int, query int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1, 2) for i, v in vectors], SCHEMA)


def whole(vector):
    return [math.floor(1024 * x) for x in vector]


def usable(vectors, width=None):
    return {i: whole(v) for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)
            and (width is None or len(v) == width)}


def odd_vectors(seed, count, width):
    pick = np.random.default_rng(seed)
    centers = pick.normal(size=(5, width))
    vectors = [(i, (centers[i % 5] + pick.normal(scale=0.3, size=width)).tolist()) for i in range(count)]
    same = [(count + i, vectors[3][1]) for i in range(40)]
    broken = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.5] * (width + 1)]
    return vectors + same + [(1000 + i, v) for i, v in enumerate(broken)]


def plain_clusters(vectors, clusters, rounds):
    ids, matrix = list(vectors), np.array(list(vectors.values()))
    order = sorted(ids, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        distances = ((matrix[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            centroids = [[int(t) // int((nearest == c).sum()) for t in matrix[nearest == c].sum(axis=0)]
                         if (nearest == c).any() else old for c, old in enumerate(centroids)]
    return {i: (int(c), int(d)) for i, c, d in zip(ids, nearest, distances.min(axis=1))}, centroids


def test_clusters_equal_all_distances(spark):
    vectors = odd_vectors(1, 200, 6)
    found = cluster_vectors(frame(spark, vectors).repartition(3), width=6, clusters=5, rounds=4)
    want, centroids = plain_clusters(usable(vectors, 6), 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.assignments.collect()} == want
    assert found.centroids == centroids


def test_clusters_of_few_or_no_vectors(spark):
    twins = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)]
    found = cluster_vectors(frame(spark, twins), width=2, clusters=5, rounds=3)
    assert sorted(tuple(r) for r in found.assignments.collect()) == [(1, 0, 0), (2, 0, 0)] and len(found.centroids) == 2
    for vectors in ([], [(1, None)]):
        found = cluster_vectors(frame(spark, vectors), width=2)
        assert found.centroids == [] and found.assignments.collect() == []
        assert found.assignments.columns == ["vec_id", "cluster", "distance"]


def test_equally_near_centroids_favour_the_smaller_number():
    tournament = Tournament([[0, 0], [4, 0], [0, 4], [4, 4]])
    assert tournament.winners(np.array([[2, 2], [2, 0], [3, 2], [4, 4]])).tolist() == [0, 0, 1, 3]


def plain_search(queries, vectors, k):
    found = set()
    for q, query in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("block", [2 ** 20, 64])
def test_search_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", block)
    vectors = odd_vectors(2, 500, 6)
    table = frame(spark, vectors + [(None, [1.0] * 6)]).repartition(3)
    got = top_inner_products(table.filter("vec_id % 25 = 0"), table, k=7).collect()
    known = usable(vectors)
    assert {tuple(r) for r in got} == plain_search({i: v for i, v in known.items() if i % 25 == 0}, known, 7)
    assert len(got) == len({(r.query_id, r.rank) for r in got})


def test_search_of_few_or_no_vectors(spark):
    few = frame(spark, [(0, [1.0, -1.0]), (1, [2.0, 0.0]), (2, None)])
    assert [tuple(r) for r in top_inner_products(few, few).orderBy("query_id").collect()] == \
        [(0, 1, 1, 2 * 1024 ** 2), (1, 1, 0, 2 * 1024 ** 2)]
    assert top_inner_products(few.limit(0), few).collect() == [] == top_inner_products(few, few.limit(0)).collect()


def test_ball_tree_opens_few_balls_for_distinct_groups():
    pick = np.random.default_rng(5)
    vectors = np.concatenate([1000 * c + pick.integers(-9, 9, size=(600, 4)) for c in np.eye(4, dtype=int)])
    tree = vector_search.BallTree(vectors)
    best = vector_search.Best(np.array([-1]), np.array([vector_search.NO_SCORE]), 5)
    scored = []
    add = best.add
    best.add = lambda *hits: (scored.append(len(hits[0])), add(*hits))
    vector_search._search(vectors, np.arange(len(vectors)), np.array([[1000, 0, 0, 0]]), best)
    products = vectors @ np.array([1000, 0, 0, 0])
    assert best.score.tolist() == sorted(products.tolist(), reverse=True)[:5]
    assert sum(scored) <= 600 and (tree.bounds(np.array([[1000.0, 0, 0, 0]]))[0, 0] >= products.max())
