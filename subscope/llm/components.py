"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.llm.tables import materialise


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``),
    where ``root`` is the smallest node of its component.

    Each round ties the neighbours of every node to the smallest of them, first
    the larger neighbours and then the smaller ones, until all links are stars.
    A node's links are never gathered into one value.
    """
    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    smallest = F.least("a", F.min("b").over(Window.partitionBy("a")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.withColumn("least", smallest).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        held = large.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        small = held.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        after = materialise(small.select("e.*").where("a <> b").distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
