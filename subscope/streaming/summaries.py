"""Continuously maintained summaries over tables that arrive as streams.

Each summary is a Structured Streaming aggregation whose state (one row per
group) lives in the checkpoint, so a stopped query resumes exactly where it
committed: no row is lost or counted twice.  No watermark is set because no
row may be dropped for lateness; the state is bounded by the number of
groups (users, calendar months), not by the number of rows.

Every micro-batch emits only the groups it changed (update mode), appended
under ``<table>/batch_id=<n>/``.  A micro-batch that is replayed after a
failure recomputes the same values from the same committed state, so a
replayed or partial write only repeats rows.  The current summary is the
newest row of each group: :func:`read_summary`.  :func:`snapshot_summary`
writes the summary as of a batch under ``<table>/_snapshots/upto=<n>/``;
readers then start from the newest snapshot and read only later batch
folders, which partition pruning skips to, so reading stays proportional
to the summary rather than to the stream's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from subscope.functions import ym
from subscope.model import SCHEMAS
from subscope.operators.views import SUCCESS


def _append_batch(location: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "append"
        ).partitionBy("batch_id").parquet(location)

    return write


def _snapshots(spark: SparkSession, location: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{schema}, upto bigint").parquet(f"{location}/_snapshots")
    except AnalysisException:
        return None


def _newest(key: str, rows: DataFrame) -> DataFrame:
    value_cols = [c for c in rows.columns if c not in (key, "batch_id")]
    newest = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    )
    return newest.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def read_summary(
    spark: SparkSession,
    location: str,
    key: str,
    schema: str,
    upto: int | None = None,
) -> DataFrame:
    """The current summary: for each ``key``, the row of the newest batch
    (optionally only batches up to ``upto``), starting from the newest
    snapshot when there is one."""
    updates = spark.read.schema(f"{schema}, batch_id bigint").parquet(location)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    snaps = _snapshots(spark, location, schema)
    if snaps is not None:
        if upto is not None:
            snaps = snaps.where(F.col("upto") <= upto)
        latest = snaps.agg(F.max("upto")).scalar()
        base = snaps.where(F.col("upto") == latest).withColumnRenamed("upto", "batch_id")
        updates = updates.where(F.col("batch_id") > F.coalesce(latest, F.lit(-1))).unionByName(
            base
        )
    return _newest(key, updates)


def snapshot_summary(spark: SparkSession, location: str, key: str, schema: str) -> int | None:
    """Write the summary as of the newest written batch as a snapshot and
    return that batch id (None when nothing has been written).

    Batches written later are not included, so this can run while the
    stream is running.  An existing snapshot of the same batch is kept.
    """
    try:
        newest = (
            spark.read.schema(f"{schema}, batch_id bigint")
            .parquet(location)
            .agg(F.max("batch_id"))
            .first()[0]
        )
    except AnalysisException:
        return None
    if newest is None:
        return None
    target = f"{location}/_snapshots/upto={newest}"
    try:
        read_summary(spark, location, key, schema, upto=newest).write.mode(
            "errorifexists"
        ).parquet(target)
    except AnalysisException:
        pass
    return newest


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    checkpoint folder) instead of executor memory: the right choice when a
    summary holds one state row per user for many millions of users.  Set
    it before a checkpoint's first run; the provider is fixed per
    checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(
    aggregated: DataFrame, location: str, checkpoint: str, name: str, available_now: bool
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(location))
        .queryName(name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None) -> DataFrame:
    """The arriving rows of ``table``; a micro-batch takes all new files unless
    ``files_per_trigger`` limits them."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


ENGAGEMENT_SCHEMA = (
    "user_id bigint, total_sessions bigint, total_minutes bigint, last_activity_date date"
)
REVENUE_SCHEMA = "revenue_month string, total_revenue bigint"


def engagement_aggregate(sessions: DataFrame) -> DataFrame:
    """Per-user sessions, minutes and last activity date of a session stream."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("session_duration_minutes").alias("total_minutes"),
        F.max("activity_date").alias("last_activity_date"),
    )


def revenue_aggregate(payments: DataFrame) -> DataFrame:
    """Successful revenue per ``yyyy-MM`` month of a payment stream."""
    month: Column = ym("payment_date")
    return (
        payments.where(F.col("payment_status") == SUCCESS)
        .groupBy(month.alias("revenue_month"))
        .agg(F.sum("amount").alias("total_revenue"))
    )


def start_usage_engagement_stream(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the per-user engagement summary of the usage rows
    arriving under ``source``; the summary is written under ``location``."""
    sessions = _stream(spark, source, "usage_logs", files_per_trigger)
    return _start(
        engagement_aggregate(sessions), location, checkpoint, "usage_engagement", available_now
    )


def start_payments_revenue_stream(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining successful revenue per month of the payment rows
    arriving under ``source``; the summary is written under ``location``."""
    payments = _stream(spark, source, "payments", files_per_trigger)
    return _start(
        revenue_aggregate(payments), location, checkpoint, "payments_revenue", available_now
    )


def usage_engagement_stream(
    spark: SparkSession, source: str, location: str, checkpoint: str
) -> DataFrame:
    """Consume everything available under ``source`` and return the summary."""
    query = start_usage_engagement_stream(spark, source, location, checkpoint)
    query.awaitTermination()
    return read_summary(spark, location, "user_id", ENGAGEMENT_SCHEMA)


def payments_revenue_stream(
    spark: SparkSession, source: str, location: str, checkpoint: str
) -> DataFrame:
    """Consume everything available under ``source`` and return the summary."""
    query = start_payments_revenue_stream(spark, source, location, checkpoint)
    query.awaitTermination()
    return read_summary(spark, location, "revenue_month", REVENUE_SCHEMA)
