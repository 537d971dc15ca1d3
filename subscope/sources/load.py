"""Loading INSERT dumps into a table store, once or in increments.

A *store* is a folder of committed load batches::

    <store>/batches/<batch>-<attempt>/<table>/        accepted rows, declared types
    <store>/batches/<batch>-<attempt>/_rejected/<table>/   (table_name, line_id, reject_reason)
    <store>/batches/<batch>-<attempt>/_counts/        accepted and rejected per table
    <store>/commits/<batch>-<attempt>/                 one-row commit record

Every run of a batch writes a new attempt folder and commits it last, so a
run that stops part-way leaves nothing that readers see, and the rerun writes
complete, identical tables.  A batch that is already committed is not loaded
again, which makes appends idempotent.  Nothing is ever deleted or
overwritten.

Within a batch the steps follow the constraints of the schema: split the
lines, convert types, check foreign keys against the accepted parent rows,
parents first, then keep the first line per primary key among those that are
left, rejecting keys that earlier batches already hold.  A rejected line takes
no key.  Each accepted table is written before
its children read it back, which cuts the lineage between tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.storagelevel import StorageLevel

from subscope.model import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, SCHEMAS, Tables
from subscope.sources.dump import conform_types, ingest_insert_dump
from subscope.sources.keys import DUPLICATE_KEY

REJECT_SCHEMA = "table_name string, line_id bigint, reject_reason string"
COUNT_SCHEMA = "table_name string, accepted bigint, rejected bigint"


def _commits(spark: SparkSession, store: str) -> list[tuple[str, str]]:
    """Committed (batch, attempt folder) pairs, the earliest commit per batch.

    The commit log has one tiny record per batch, so reading it to the driver
    is bounded by the number of batches, not by the data.
    """
    try:
        log = (
            spark.read.schema("batch string, attempt string, committed_at timestamp")
            .option("recursiveFileLookup", "true")
            .json(f"{store}/commits")
        )
        rows = log.orderBy("committed_at").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    first: dict[str, str] = {}
    for r in rows:
        first.setdefault(r["batch"], r["attempt"])
    return sorted(first.items())


def read_store_table(
    spark: SparkSession,
    store: str,
    table: str,
    commits: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """All committed rows of ``table`` in a store, under its declared schema."""
    if commits is None:
        commits = _commits(spark, store)
    paths = [f"{attempt}/{table}" for _batch, attempt in commits]
    if not paths:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)


def read_store_rejects(spark: SparkSession, store: str) -> DataFrame:
    """All committed rejected lines of a store."""
    paths = [f"{attempt}/_rejected/*" for _batch, attempt in _commits(spark, store)]
    if not paths:
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).parquet(*paths)


def _batch_counts(spark: SparkSession, attempt: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{attempt}/_counts")


def _rejects(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "line_id", "reject_reason")


def _load_table(
    spark: SparkSession,
    store: str,
    attempt: str,
    parsed: DataFrame,
    table: str,
    commits: list[tuple[str, str]],
) -> None:
    key = PRIMARY_KEYS[table]
    columns = SCHEMAS[table].fieldNames()
    raw = parsed.where(F.col("table_name") == table)
    malformed = raw.where(F.col("reject_reason").isNotNull())
    typed = conform_types(
        raw.where(F.col("reject_reason").isNull()), table, keep=("line_no",)
    )
    bad_values = typed.where(F.col("reject_reason").isNotNull())
    valid = typed.where(F.col("reject_reason").isNull()).drop("reject_reason")

    # Foreign keys, checked against accepted parents: earlier batches plus the
    # parents this attempt has already written.  The first failing link in
    # declared order gives the reason.
    reason = F.lit(None).cast("string")
    checked = valid
    for child, column, parent, why in FOREIGN_KEYS:
        if child != table:
            continue
        pk = PRIMARY_KEYS[parent]
        parents = read_store_table(spark, store, parent, commits).select(pk).unionByName(
            spark.read.schema(SCHEMAS[parent]).parquet(f"{attempt}/{parent}").select(pk)
        )
        flag = f"_has_{column}"
        parents = parents.select(F.col(pk).alias(column), F.lit(True).alias(flag)).distinct()
        checked = checked.join(parents, column, "left")
        reason = F.when(reason.isNotNull(), reason).when(F.col(flag).isNull(), F.lit(why))
    # Several steps read the typed and the checked rows; keep them instead of
    # converting and joining again.  Lost blocks are recomputed from the staged
    # lines.
    typed.persist(StorageLevel.MEMORY_AND_DISK)
    checked = checked.withColumn("reject_reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    orphans = checked.where(F.col("reject_reason").isNotNull())

    # Only a line that is fine otherwise takes its key.  Keys that committed
    # batches hold are taken already.
    sound = checked.where(F.col("reject_reason").isNull())
    earlier = read_store_table(spark, store, table, commits).select(F.col(key).alias("_taken"))
    fresh = sound.join(earlier, sound[key] == earlier["_taken"], "left_anti")
    first = fresh.groupBy(key).agg(F.min(F.struct("line_no", "line_id")).alias("_first"))
    first_ids = first.select(F.col("_first.line_id").alias("line_id"))
    accepted = sound.join(first_ids, "line_id", "left_semi").select(*columns)
    duplicates = sound.join(first_ids, "line_id", "left_anti").withColumn("reject_reason", F.lit(DUPLICATE_KEY))

    accepted.write.mode("errorifexists").parquet(f"{attempt}/{table}")
    rejected = (
        _rejects(malformed, table)
        .unionByName(_rejects(bad_values, table))
        .unionByName(_rejects(duplicates, table))
        .unionByName(_rejects(orphans, table))
    )
    rejected.write.mode("errorifexists").parquet(f"{attempt}/_rejected/{table}")
    checked.unpersist()
    typed.unpersist()


def load_batch(spark: SparkSession, seed_lines: DataFrame, store: str, batch: str) -> DataFrame:
    """Load one batch of dump lines into ``store``; return its counts.

    Returns (table_name, accepted, rejected) with one row for each of the
    eight tables.  Rerunning a committed batch returns its recorded counts
    without loading again.
    """
    commits = _commits(spark, store)
    for done_batch, attempt in commits:
        if done_batch == batch:
            return _batch_counts(spark, attempt)
    attempt = f"{store}/batches/{batch}-{uuid.uuid4().hex}"
    split = ingest_insert_dump(seed_lines, keep=("line_no",))
    split.write.partitionBy("table_name").parquet(f"{attempt}/_parsed")
    parsed = spark.read.schema(split.schema).parquet(f"{attempt}/_parsed")
    for table in LOAD_ORDER:
        _load_table(spark, store, attempt, parsed, table, commits)

    rejects = spark.read.schema(REJECT_SCHEMA).parquet(f"{attempt}/_rejected/*")
    counts = None
    for table in LOAD_ORDER:
        accepted = spark.read.schema(SCHEMAS[table]).parquet(f"{attempt}/{table}").agg(
            F.count(F.lit(1)).alias("accepted")
        )
        rejected = rejects.where(F.col("table_name") == table).agg(
            F.count(F.lit(1)).alias("rejected")
        )
        row = accepted.select(
            F.lit(table).alias("table_name"), "accepted", rejected.scalar().alias("rejected")
        )
        counts = row if counts is None else counts.unionByName(row)
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{attempt}/_counts")

    commit = spark.createDataFrame(
        [(batch, attempt, dt.datetime.now(dt.timezone.utc))],
        "batch string, attempt string, committed_at timestamp",
    )
    commit.coalesce(1).write.mode("errorifexists").json(
        f"{store}/commits/{batch}-{attempt.rsplit('-', 1)[-1]}"
    )
    return _batch_counts(spark, attempt)


def load_dataset(spark: SparkSession, seed_lines: DataFrame, store: str) -> DataFrame:
    """Load the eight tables from dump lines into a new store.

    Parses, types, enforces foreign keys, parents first, and primary keys
    (smaller ``line_no`` wins), writes accepted and rejected rows, and returns
    (table_name, accepted, rejected).  Accepted plus rejected equals the
    lines that are not blank, comments or ``GO``.
    """
    return load_batch(spark, seed_lines, store, "initial")


def incremental_load(
    spark: SparkSession, seed_lines: DataFrame, store: str, batch: str
) -> DataFrame:
    """Append a later batch of dump lines to a store with insert semantics.

    Keys that committed batches already hold are rejected as duplicates, and
    children may reference parents from any committed batch.  Rerunning a
    batch after a stop completes it once; rerunning a committed batch is a
    no-op that returns its counts.
    """
    return load_batch(spark, seed_lines, store, batch)


def load_batches(spark: SparkSession, seed_lines: DataFrame, later_lines: DataFrame, store: str) -> DataFrame:
    """Load a dump and then its later batches in the order of ``batch_no``.

    Returns (batch, table_name, accepted, rejected), the first batch being
    ``initial``.  Called again after a stop, it goes on with the first batch
    that is not committed.
    """
    counts = load_dataset(spark, seed_lines, store).select(F.lit("initial").alias("batch"), "*")
    # One number per delivery.
    numbers = sorted(r.batch_no for r in later_lines.select("batch_no").distinct().collect())
    for number in numbers:
        lines = later_lines.where(F.col("batch_no") == number).drop("batch_no")
        batch = f"later-{number}"
        counts = counts.unionByName(incremental_load(spark, lines, store, batch).select(F.lit(batch).alias("batch"), "*"))
    return counts


def store_tables(spark: SparkSession, store: str) -> Tables:
    """The committed contents of a store as :class:`Tables`, so every report
    runs on loaded, validated data."""
    commits = _commits(spark, store)
    return Tables(
        spark, None, {name: read_store_table(spark, store, name, commits) for name in SCHEMAS}
    )
