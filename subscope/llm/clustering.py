"""Centroid clustering in exact integer arithmetic.

Every round arranges the centroids in a vantage-point tree and sends it to the
tasks.  A vector visits the tree's nodes in the order of the smallest distance
they could hold and stops when none can match its best centroid; a node that
could still tie is visited.  Distances are squared integers, so equal ones are
equal on every machine and the smaller centroid number wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.tables import materialise

# Centroids in a leaf of the tree.
LEAF = 4
# Vectors searched at once.
BLOCK = 4096


@dataclass
class Node:
    """The centroids ``held`` are compared here.  Each child comes with the
    least and the greatest distance of its centroids from the first of them."""

    held: list[int]
    children: list[tuple[int, float, float]]


def build_tree(centroids: np.ndarray) -> list[Node]:
    """Vantage-point tree: the nearer half of the centroids goes to one child,
    the farther half to the other."""
    nodes: list[Node] = []

    def add(members: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(Node(members.tolist(), []))
        if len(members) > LEAF:
            # The centroid farthest from the middle tells the others apart best.
            spread = centroids[members].astype(float)
            first = int(np.argmax(((spread - spread.mean(0)) ** 2).sum(1)))
            rest = np.delete(members, first)
            far = np.sqrt(_squares(centroids[rest], centroids[members[first]]).astype(float))
            order = np.argsort(far, kind="stable")
            nodes[at].held = [int(members[first])]
            for half in np.array_split(order, 2):
                nodes[at].children.append((add(rest[half]), far[half].min(), far[half].max()))
        return at

    if len(centroids):
        add(np.arange(len(centroids)))
    return nodes


def _squares(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid.

    Each vector has its own queue of nodes: a row of ``bound`` with the least
    distance that every discovered node could hold.
    """
    cluster = np.full(len(vectors), len(centroids), np.int64)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    bound = np.full((len(vectors), len(nodes)), np.inf)
    bound[:, 0] = 0
    active = np.arange(len(vectors))
    while True:
        node = bound[active].argmin(1)
        # Inclusive: a node that could hold a tie is visited.
        open_ = bound[active, node] <= np.sqrt(best[active].astype(float))
        active, node = active[open_], node[open_]
        if not len(active):
            return cluster, best
        for n in np.unique(node):
            rows = active[node == n]
            least = bound[rows, n]
            bound[rows, n] = np.inf
            for c in nodes[n].held:
                square = _squares(vectors[rows], centroids[c])
                closer = (square < best[rows]) | ((square == best[rows]) & (c < cluster[rows]))
                best[rows[closer]], cluster[rows[closer]] = square[closer], c
            if nodes[n].children:
                apart = np.sqrt(square.astype(float))
                for child, low, high in nodes[n].children:
                    # Less what rounding may have added.
                    reach = np.maximum(apart - high, low - apart) - 1e-9 * (apart + high)
                    bound[rows, child] = np.maximum(least, reach)


def component_limit(size: int) -> int:
    """Components below this size keep squared distances within 64 bits."""
    return int((2.0**60 / max(size, 1)) ** 0.5)


def whole_vectors(vectors: DataFrame, size: int, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v``: each component x as the integer floor(scale * x)."""
    limit = component_limit(size)
    x = F.transform(F.col(vector), lambda c: F.floor(scale * c.cast("double")))
    fits = F.forall(F.col(vector), lambda c: F.coalesce(F.abs(scale * c.cast("double")) < limit, F.lit(False)))
    return vectors.where((F.size(vector) == size) & fits).select(F.col(key).alias("id"), x.cast("array<int>").alias("v"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, part.column("v").flatten().to_numpy().reshape(-1, size).astype(np.int64)


def cluster_sums(table: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per cluster and component (``at``; -1 counts vectors) the ``total`` of
    its vectors.  Every task sends one sum for each."""
    shared = table.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))

    def add(batches):
        centroids, tree = shared.value
        k, size = centroids.shape
        totals = np.zeros((k, size + 1), np.int64)
        for _, v in _blocks(batches, size):
            cluster, _ = nearest(v, centroids, tree)
            np.add.at(totals, cluster, np.c_[np.ones(len(v), np.int64), v])
        held = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(held, size + 1)), pa.array(np.tile(np.arange(-1, size), len(held))), pa.array(totals[held].ravel())],
            names=["cluster", "at", "total"],
        )

    sums = table.select("v").mapInArrow(add, "cluster long, at long, total long")
    return sums.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total"))


def assign(table: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id, cluster, distance`` (squared) of every vector."""
    shared = table.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))

    def work(batches):
        centroids, tree = shared.value
        for part, v in _blocks(batches, centroids.shape[1]):
            cluster, square = nearest(v, centroids, tree)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster), pa.array(square)], names=["id", "cluster", "distance"])

    kind = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(work, f"id {kind}, cluster long, distance long")


def cluster(
    vectors: DataFrame,
    k: int,
    rounds: int,
    size: int,
    scale: int = 256,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """``id, cluster, distance`` of every vector, and the final centroids.

    Components become integers, floor(scale * x).  The first centroids are the
    ``k`` vectors with the smallest SHA-256 of ``<seed>:<key>``.  A round moves
    every centroid that has vectors to the floor of their mean.  Vectors of
    another size than ``size``, and those with a component that is null, not
    finite or beyond :func:`component_limit` after scaling, take no part.  Rows that share a key
    are vectors of their own.  With fewer than ``k`` vectors each one starts a
    centroid.  Only the centroids and their sums reach the driver.
    """
    table = materialise(whole_vectors(vectors, size, scale, key, vector), "whole-vectors")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = table.orderBy(start, "v").limit(k).select("v").collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(len(first), size)
    for _ in range(rounds if len(first) else 0):
        sums = np.zeros((len(centroids), size + 1), object)
        for r in cluster_sums(table, centroids).collect():
            sums[r.cluster, r["at"] + 1] = int(r.total)
        for c in np.flatnonzero(sums[:, 0]):
            centroids[c] = sums[c, 1:] // sums[c, 0]
    return assign(table, centroids), centroids.tolist()


def centroid_digest(centroid: list[int]) -> str:
    """SHA-256 of the components as decimal integers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
