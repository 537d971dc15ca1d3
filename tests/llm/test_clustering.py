import hashlib
import math

import numpy as np

from subscope.llm import clustering

VECTOR = "vec_id long, embedding array<double>, v string"


def plain(rows, k, rounds, size):
    """Every distance, in Python integers."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"7:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(place(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    return {i: place(v)[::-1] for i, v in kept.items()}, centroids


def test_same_as_comparing_with_every_centroid(spark):
    rng = np.random.default_rng(3)
    # A coarse grid and repeated vectors give many ties.
    rows = [(i, (rng.integers(-3, 4, 5) / 128).tolist()) for i in range(600)]
    rows += [(1000 + i, [0.25, 0.0, -0.5, 0.0, 1.0]) for i in range(300)]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 4), (-4, [None, 1.0, 1.0, 1.0, 1.0]), (-5, [math.nan] * 5), (-6, [math.inf] * 5), (-7, [0.0] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTOR)
    for k, rounds in ((23, 3), (1, 2), (2000, 1)):
        found, centroids = clustering.cluster(table, k=k, rounds=rounds, size=5, seed=7)
        got = {r.id: (r.cluster, r.distance) for r in found.collect()}
        assert (got, centroids) == plain(rows + odd, k, rounds, 5)


def test_tree_finds_the_nearest_of_far_and_equal_centroids():
    rng = np.random.default_rng(5)
    limit = clustering.component_limit(8)
    for spread in (2, 50, limit):
        centroids = rng.integers(-spread, spread, (61, 8))
        centroids[40:] = centroids[:21]
        vectors = np.r_[rng.integers(-spread, spread, (500, 8)), centroids]
        squares = ((vectors[:, None] - centroids) ** 2).sum(2)
        cluster, best = clustering.nearest(vectors, centroids, clustering.build_tree(centroids))
        assert (cluster == squares.argmin(1)).all() and (best == squares.min(1)).all()


def test_no_vectors(spark):
    found, centroids = clustering.cluster(spark.createDataFrame([], VECTOR), k=3, rounds=2, size=5)
    assert found.collect() == [] and centroids == []
