"""Exact nearest binary codes by multi-index hashing.

A 64-bit code is cut into segments, and an index lists the codes by the value
of each segment.  Two codes that differ in fewer than ``segments * (r + 1)``
bits agree in some segment up to ``r`` bits.  The search therefore looks up all
segment values within radius 0, 1, 2, ... of a query's own and ends for a query
as soon as its k-th verified distance lies within what the radius covers.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.llm.tables import materialise

SEGMENTS = 4
BITS = 64 // SEGMENTS


def sign_code(vector: Column) -> Column:
    """64-bit code of the signs of a vector's first 64 values: a set bit is a
    positive value.  Null for a null vector; null values count as not positive."""
    bits = F.transform(F.slice(vector, 1, 64), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _segments(code: Column) -> Column:
    part = lambda i: F.shiftrightunsigned(code, i * BITS).bitwiseAND(F.lit(2**BITS - 1)).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("segment"), part(i).alias("value")) for i in range(SEGMENTS)))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query by Hamming distance: ``query_id``,
    ``rank`` from 1, ``id``, ``distance``; ties go to the smaller id.

    Both tables have ``id`` and ``code``, 64 bits as a long; null codes take no
    part, and a query never finds its own id.  Equal codes are one entry of the
    index with their ``k + 1`` smallest ids, which is all that any answer can
    use, so a code shared by a third of all rows costs no more than others.
    """
    spark = codes.sparkSession
    codes = codes.where("code IS NOT NULL").select("id", "code").distinct()
    order = Window.partitionBy("code", "salt").orderBy("id")
    few = lambda rows, w: rows.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k + 1).drop("place")
    salted = few(codes.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64))), order).drop("salt")
    entries = few(salted, Window.partitionBy("code").orderBy("id")).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    entries = materialise(entries, "codes")
    index = entries.select("code", "ids", F.explode(_segments(F.col("code"))).alias("at")).select("code", "ids", "at.*")
    total = codes.count()
    asked = queries.where("code IS NOT NULL").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    own = codes.select(F.col("id").alias("query_id"), F.lit(1).alias("own")).distinct()
    others = F.lit(total) - F.coalesce("own", F.lit(0))
    open_queries = materialise(asked.join(own, "query_id", "left").select("query_id", "query", others.alias("others")).where("others > 0"), "queries")
    found = [spark.createDataFrame([], "query_id long, rank int, id long, distance int")]
    earlier = None
    for radius in range(BITS + 1):
        flips = ",".join(str(sum(1 << b for b in bits)) for bits in combinations(range(BITS), radius))
        probes = open_queries.select("query_id", "query", F.explode(_segments(F.col("query"))).alias("at"))
        probes = probes.withColumn("flip", F.explode(F.split(F.lit(flips), ",").cast("array<int>"))).select("query_id", "query", F.col("at.segment").alias("segment"), F.col("at.value").bitwiseXOR(F.col("flip")).alias("value"))
        # The probes grow with every radius, beyond what Spark expects and could
        # broadcast.
        near = probes.join(index.hint("merge"), ["segment", "value"]).select("query_id", "query", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"), "code", "ids").distinct()
        near = near.select("query_id", "query", "distance", F.explode("ids").alias("id")).where("id <> query_id")
        if earlier is not None:
            near = near.unionByName(earlier.join(open_queries.select("query_id"), "query_id", "left_semi")).distinct()
        best = Window.partitionBy("query_id").orderBy("distance", "id")
        earlier = materialise(near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank"), "nearest")
        # A query is complete when k are found and the last is surely covered.
        covered = SEGMENTS * (radius + 1)
        state = earlier.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("last")).join(open_queries, "query_id")
        done = state.where((F.col("n") >= F.col("others")) | (F.col("n") >= k) & (F.col("last") < covered))
        ranked = earlier.join(done, "query_id", "left_semi").select("query_id", F.row_number().over(best).alias("rank"), "id", "distance")
        found.append(materialise(ranked, "found"))
        open_queries = materialise(open_queries.join(done, "query_id", "left_anti"), "queries")
        if open_queries.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)
