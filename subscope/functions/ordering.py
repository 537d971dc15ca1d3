"""Distributed global ordering: positions and prefix sums without a
single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row to one
task.  Here rows fall into blocks of neighbouring values instead.  The blocks
are summed first; a row's position is the total of all earlier blocks plus its
place inside its own.  A block follows from the row's values alone, never from
the partition that a row happens to be in, so the result is the same however
often Spark computes a branch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A block spans 2 ** 12 neighbouring integers.
_BLOCK_BITS = 12


def with_prefix_sum(df: DataFrame, value: str, weight: str) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` over all rows with a larger
    ``value``, and ``_total``: the sum over all rows.

    ``value`` is an integer column without repeats; a null comes last.
    """
    rows = df.withColumn("_block", F.shiftright(value, _BLOCK_BITS))
    blocks = rows.groupBy("_block").agg(F.sum(weight).alias("_w"))
    earlier = Window.orderBy(F.desc_nulls_last("_block")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("_block").alias("_of"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_w").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    inside = (
        Window.partitionBy("_block")
        .orderBy(F.desc_nulls_last(value))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(offsets, F.col("_block").eqNullSafe(F.col("_of")))
        .withColumn("_before", F.col("_offset") + F.col("_inside"))
        .drop("_block", "_of", "_inside", "_offset")
    )


def with_global_position(df: DataFrame, value: str, key: str) -> DataFrame:
    """Add ``_pos``, the 1-based position by ``value`` descending (null last)
    then ``key`` ascending, and ``_total``, the number of rows.

    Both are integer columns and ``key`` has no repeats, so a window holds at
    most one block of keys, however many rows share a value.
    """
    rows = df.withColumn("_keys", F.shiftright(key, _BLOCK_BITS))
    values = with_prefix_sum(df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")), value, "_n")
    values = values.select(F.col(value).alias("_value"), "_before", "_total")
    earlier = Window.partitionBy(value).orderBy("_keys").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(value, "_keys").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(value).alias("_of_value"),
        F.col("_keys").alias("_of_keys"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"),
    )
    offsets = cells.join(values, F.col("_of_value").eqNullSafe(F.col("_value")))
    inside = Window.partitionBy(value, "_keys").orderBy(key)
    return (
        rows.withColumn("_inside", F.row_number().over(inside))
        .join(
            offsets,
            F.col(value).eqNullSafe(F.col("_of_value")) & F.col("_keys").eqNullSafe(F.col("_of_keys")),
        )
        .withColumn("_pos", F.col("_before") + F.col("_earlier") + F.col("_inside"))
        .select(*df.columns, "_pos", "_total")
    )
