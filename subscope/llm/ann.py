"""Nearest neighbours from one-bit codes with error bounds.

Vectors are centred, rotated at random and reduced to the sign of each
coordinate.  From the packed signs and two numbers per vector, the inner
product with a query, and so the distance, is estimated within a known error.
A vector is compared exactly only if its lower bound is below what the nearest
ones found so far can promise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of vectors and of queries that meet in one task.
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 512

# Standard deviations of the estimate that the bounds allow for.
ERRORS = 4.0


def usable(vector: Column) -> Column:
    """Whether a vector has values only, all finite, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their distance from the centre, and
    the inner product of each unit vector with its own code."""
    moved = (vectors - centre) @ turn
    norm = np.linalg.norm(moved, axis=1)
    own = np.abs(moved).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.where(norm > 0, norm, 1)
    return np.packbits(moved > 0, axis=1), norm, np.where(norm > 0, own, 1.0)


def bounds(codes: tuple[np.ndarray, np.ndarray, np.ndarray], query: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distance of each code to a query."""
    bits, norm, own = codes
    size = len(query)
    moved = (query - centre) @ turn
    length = np.linalg.norm(moved)
    unit = moved / (length or 1.0)
    # Per byte of the code: the sum of the query's coordinates with its signs.
    padded = np.zeros(bits.shape[1] * 8)
    padded[:size] = unit
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    sums = signs @ padded.reshape(-1, 8).T
    inner = sums[bits, np.arange(bits.shape[1])].sum(axis=1) / np.sqrt(size) / own
    error = ERRORS * np.sqrt(np.maximum(1 - own**2, 0)) / own / np.sqrt(max(size - 1, 1))
    around = norm**2 + length**2
    reach = 2 * norm * length
    return around - reach * np.minimum(inner + error, 1), around - reach * np.maximum(inner - error, -1)


def _nearest(ids: np.ndarray, vectors: np.ndarray, codes: tuple, query_id: int, query: np.ndarray, k: int, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low, high = bounds(codes, query, centre, turn)
    other = ids != query_id
    high = np.where(other, high, np.inf)
    promised = np.partition(high, k - 1)[k - 1] if len(high) > k else np.inf
    at = np.flatnonzero(other & (low <= promised * (1 + 1e-9)))
    exact = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
    order = np.lexsort((ids[at], exact))[:k]
    return ids[at[order]], exact[order]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the distance in double
    precision); ties go to the smaller id, and a query never finds its own id.

    Vectors that are null, zero or hold null or non-finite values take no part,
    nor do those of another length than most.  A result can miss a neighbour
    whose estimate is off by more than :data:`ERRORS` standard deviations.
    """
    pick = lambda rows: rows.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    vectors, queries = pick(vectors), pick(queries)
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = lengths["size"]
    vectors, queries = (rows.where(F.size("vector") == size) for rows in (vectors, queries))
    means = vectors.agg(*(F.avg(F.col("vector")[i]) for i in range(size))).first()
    centre, turn = np.array(means, float), rotation(size, seed)
    vector_blocks = lengths["count"] // VECTOR_BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    # Every block of queries meets every block of vectors in a task of its own.
    vectors = vectors.withColumn("block", block(vector_blocks)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = queries.withColumn("part", block(query_blocks)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("vector").combine_chunks()
        values = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([c.flatten() for c in values.chunks])
        return table.column("id").to_numpy(), values.to_numpy(zero_copy_only=False).reshape(-1, size)

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, rows = matrix(left)
            codes = encode(rows, centre, turn)
            for query_id, query in zip(*matrix(right)):
                near, score = _nearest(ids, rows, codes, query_id, query, k, centre, turn)
                found.append((np.full(len(near), query_id), near, score))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    near = vectors.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(work, result)
    # One row per query: at most k candidates from each block of vectors.
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
