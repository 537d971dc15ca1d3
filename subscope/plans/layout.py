"""Rewrite tables in physical layouts that make later queries cheaper.

* :func:`bucket_by_key` — hash buckets on a join key, registered in the
  catalog so joins between tables bucketed alike skip the shuffle.
* :func:`partition_by_month` — one folder per calendar month, so a filter on
  the month column reads only matching folders.
* :func:`cluster_by_filter` — files range-split and sorted on a filter
  column, so Parquet min/max statistics let scans skip row groups.
* :func:`cluster_composite` — buckets on a key, sorted on the key and a
  second column, the replacement for a two-column index.
* :func:`optimize_layout` — every table in its default layout.

All writers take an explicit location and never overwrite it; rows and
values are written unchanged.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.exprs import month_of
from subscope.model import SCHEMAS, Tables


def _table_name(prefix: str) -> str:
    return f"{re.sub(r'[^A-Za-z0-9_]', '_', prefix)}_{uuid.uuid4().hex[:12]}"


# Aim for output files of about this size when the caller gives no count.
TARGET_FILE_BYTES = 256 << 20

# Rows that one write task sorts.  Repeated values take little room in a file
# but their full width in a sort, so the size of the files does not bound it.
TASK_ROWS = 4_000_000


def planned_partitions(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of write tasks that gives files of about ``target_bytes``.

    Uses the optimizer's size estimate of ``df`` (for a scan, the stored
    bytes), so no data is read to decide it.
    """
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except AttributeError:
        # No JVM plan handle (a Spark Connect session): use the session's
        # shuffle width instead.
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-size // target_bytes))


def write_tasks(df: DataFrame) -> int:
    """Number of write tasks that gives files of :data:`TARGET_FILE_BYTES` at
    most and leaves each task about :data:`TASK_ROWS` rows to sort.

    Counts the rows; for a stored table that reads footers only.
    """
    return max(planned_partitions(df), -(-df.count() // TASK_ROWS))


def month_column(date_col: str) -> str:
    """Name of the month column derived from a date column
    (``payment_date`` gives ``payment_month``)."""
    return month_of(date_col)


def _write_buckets(df: DataFrame, key: str, sort: list[str], n: int, location: str, name: str) -> DataFrame:
    """Write ``df`` as ``n`` buckets on ``key``, each file sorted on ``sort``,
    and return the table read back through the catalog.

    Rows are first hash-partitioned on the key with the same hash the bucket
    writer uses, so each task writes exactly one bucket file instead of one
    file per bucket.  If a bucket has more than :data:`TASK_ROWS` rows, tasks
    take ranges of (bucket, ``sort``) instead, so that a large bucket, or a
    key with very many rows, becomes several files of one bucket.
    """
    bucket = F.pmod(F.hash(key), F.lit(n))
    sizes = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    found = sizes.agg(F.max("rows").alias("largest"), F.sum("rows").alias("rows")).first()
    if (found.largest or 0) <= TASK_ROWS:
        placed = df.repartition(n, key)
    else:
        placed = df.repartitionByRange(-(-found.rows // TASK_ROWS), bucket, *sort, df.columns[0])
    (
        placed.write.bucketBy(n, key)
        .sortBy(*sort)
        .option("path", location)
        .mode("errorifexists")
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)


def bucket_by_key(
    df: DataFrame, key: str, n: int, location: str, name: str | None = None
) -> DataFrame:
    """Write ``df`` as ``n`` buckets on ``key``, sorted by ``key``, and return
    the table read back through the catalog.

    The table is registered under a unique name with its bucket spec, so a
    join of two tables bucketed alike on the join key reads them without an
    exchange.
    """
    return _write_buckets(df, key, [key], n, location, name or _table_name("bucketed"))


def partition_by_month(
    df: DataFrame,
    date_col: str,
    location: str,
    tiebreak: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Write ``df`` with one folder per calendar month of ``date_col`` and
    return it read back, with the month's first day as a date column.

    Rows are range-partitioned on the date (then on ``tiebreak``, default the
    first column) before writing: each task holds a contiguous date range and
    writes one or two month folders, and a large month is spread over several
    tasks instead of landing in one.  Without ``num_partitions`` the task
    count follows the input (:func:`write_tasks`).
    """
    spark = df.sparkSession
    month = month_column(date_col)
    tiebreak = tiebreak or [df.columns[0]]
    n = num_partitions or write_tasks(df)
    out = df.withColumn(month, F.trunc(date_col, "month"))
    (
        out.repartitionByRange(n, F.col(date_col), *[F.col(c) for c in tiebreak])
        .write.partitionBy(month)
        .mode("errorifexists")
        .parquet(location)
    )
    return spark.read.schema(out.schema).parquet(location)


def cluster_by_filter(
    df: DataFrame,
    col: str,
    location: str,
    tiebreak: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Write ``df`` range-split and sorted on ``col`` and return it read back.

    Each output file holds a contiguous range of ``col`` values in sorted
    order, so its row groups carry narrow min/max statistics and a scan with
    a filter on ``col`` skips the others.  A tiebreak column in the range key
    (default the first column) lets a value shared by most rows spread over
    several files.  Nulls sort first and are kept.  Without
    ``num_partitions`` the file count follows the input (:func:`write_tasks`).
    """
    spark = df.sparkSession
    tiebreak = tiebreak or [df.columns[0]]
    n = num_partitions or write_tasks(df)
    order: list[Column] = [F.col(col).asc_nulls_first()] + [F.col(c) for c in tiebreak]
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .parquet(location)
    )
    return spark.read.schema(df.schema).parquet(location)


def cluster_composite(
    df: DataFrame, key: str, col: str, n: int, location: str, name: str | None = None
) -> DataFrame:
    """Write ``df`` as ``n`` buckets on ``key`` sorted on ``key`` then ``col``,
    registered in the catalog, and return it read back.

    All rows of one key share a bucket, and within a bucket file they are
    ordered by ``col``, which serves the lookups a (key, col) index served.
    Files of a large bucket hold successive ranges of (key, col).
    """
    return _write_buckets(df, key, [key, col], n, location, name or _table_name("clustered"))


# Default layouts, replacing the secondary indexes: month folders for the
# dated activity tables, a common bucket count on subscription_id for the
# subscription family, buckets on user_id for users and usage, and a sort on
# the columns that reports filter on.
DEFAULT_LAYOUTS = {
    "plans": {},
    "users": {"bucket": "user_id", "sort": ["country"]},
    "subscriptions": {"bucket": "subscription_id", "sort": ["subscription_status"]},
    "payments": {
        "month": "payment_date",
        "bucket": "subscription_id",
        "sort": ["payment_status"],
    },
    "cancellations": {"month": "cancellation_date", "bucket": "subscription_id"},
    "plan_changes": {"bucket": "subscription_id"},
    "usage_logs": {"month": "activity_date", "bucket": "user_id"},
    "support_tickets": {},
}


def write_default_layout(
    df: DataFrame, table: str, location: str, buckets: int, balanced: bool = True
) -> DataFrame:
    """Write one table in its default layout and return it read back.

    Month-partitioned tables are shuffled on (month, bucket number), so each
    task writes whole (month, bucket) files.  With ``balanced`` the shuffle is
    a rebalance: AQE splits a bucket that holds a hot key into several
    sorted files of one bucket instead of leaving it to one task.
    """
    spec = DEFAULT_LAYOUTS[table]
    spark = df.sparkSession
    if not spec:
        df.write.mode("errorifexists").parquet(location)
        return spark.read.schema(df.schema).parquet(location)
    out = df
    months = []
    if "month" in spec:
        month = month_column(spec["month"])
        out = out.withColumn(month, F.trunc(spec["month"], "month"))
        months = [month]
    key = spec["bucket"]
    # The filter column leads, so that filters on it skip row groups.
    sort = [*spec.get("sort", []), key]
    out = out.withColumn("_bucket", F.expr(f"pmod(hash({key}), {buckets})"))
    shuffle_cols = [*months, "_bucket"]
    if balanced:
        shuffled = out.hint("rebalance", *shuffle_cols).drop("_bucket")
    else:
        shuffled = out.repartition(*shuffle_cols).drop("_bucket")
    name = _table_name(f"layout_{table}")
    writer = (
        shuffled.write.bucketBy(buckets, key)
        .sortBy(*sort)
        .option("path", location)
        .mode("errorifexists")
    )
    if months:
        writer = writer.partitionBy(*months)
    writer.saveAsTable(name)
    return spark.table(name).select(*df.columns)


def choose_buckets(t: Tables, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """One bucket count for the subscription family, sized so that a month of
    payments splits into files of about ``target_bytes``.

    Counts the payment months with one aggregate over the date column; the
    rewrite reads every table in full anyway.
    """
    months = t.payments.agg(F.countDistinct(F.trunc("payment_date", "month"))).first()[0] or 1
    return max(1, -(-planned_partitions(t.payments, target_bytes) // months))


def optimize_layout(t: Tables, location: str, buckets: int | None = None) -> DataFrame:
    """Rewrite all eight tables in their default layouts under ``location``.

    ``buckets`` is the common bucket count of the subscription family and of
    users and usage; by default it follows the size of payments per month
    (:func:`choose_buckets`).  Returns (table_name, row_count) of each
    rewritten table, counted by reading it back; contents are unchanged row
    for row.
    """
    buckets = buckets or choose_buckets(t)
    # Readers must declare the same bucket count, so it is recorded.
    t.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{location}/_layout")
    counts = []
    for table in DEFAULT_LAYOUTS:
        rewritten = write_default_layout(t.table(table), table, f"{location}/{table}", buckets)
        counts.append(
            rewritten.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def register_layout_tables(
    spark: SparkSession, location: str, buckets: int | None = None, prefix: str | None = None
) -> Tables:
    """Register the tables that :func:`optimize_layout` wrote under
    ``location`` in the catalog, with their partitioning and bucket specs,
    and return them as :class:`Tables`.

    Reading through the catalog keeps the bucket spec, so joins and
    aggregations on the bucket key between tables written with the same
    ``buckets`` need no shuffle; month-partitioned tables keep their month
    column, so date filters written with :func:`~subscope.functions.exprs.since`
    skip other months.  ``buckets`` defaults to the count that
    :func:`optimize_layout` recorded.
    """
    if buckets is None:
        buckets = spark.read.schema("buckets int").json(f"{location}/_layout").first()[0]
    prefix = prefix or _table_name("layout")
    given = {}
    for table, spec in DEFAULT_LAYOUTS.items():
        name = f"{prefix}_{table}"
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table].fields]
        clauses = []
        if "month" in spec:
            columns.append(f"`{month_column(spec['month'])}` date")
            clauses.append(f"PARTITIONED BY (`{month_column(spec['month'])}`)")
        if "bucket" in spec:
            sort = ", ".join(f"`{c}`" for c in [spec["bucket"], *spec.get("sort", [])])
            clauses.append(f"CLUSTERED BY (`{spec['bucket']}`) SORTED BY ({sort}) INTO {buckets} BUCKETS")
        spark.sql(
            f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet "
            f"{' '.join(clauses)} LOCATION '{location}/{table}'"
        )
        if "month" in spec:
            # The catalog tracks partitions; register the month folders found.
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        given[table] = spark.table(name)
    return Tables(spark, None, given)
