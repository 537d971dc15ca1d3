"""Session helpers: building a session, the run date and the shared work
folder for jobs that write."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Run date used when neither the caller nor the session setting names one:
# the day after the last full year the bundled reports cover.
DEFAULT_AS_OF = "2026-01-01"

AS_OF_SETTING = "subscope.as_of"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    input_partition_bytes: int = 128 << 20,
    shuffle_partition_bytes: int = 64 << 20,
) -> SparkSession:
    """A session configured the way the library expects: UTC dates, AQE with
    partition coalescing and skew-join splitting, and no web UI.

    On a cluster, set ``shuffle_partitions`` for the largest shuffle (its
    bytes divided by ``shuffle_partition_bytes``); AQE coalesces smaller
    shuffles toward ``shuffle_partition_bytes`` and splits skewed partitions,
    and scans split files into tasks of ``input_partition_bytes``.
    """
    return (
        SparkSession.builder.master(master)
        .appName("subscope")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", str(input_partition_bytes))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(shuffle_partition_bytes))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def run_date(spark: SparkSession, as_of: str | dt.date | None = None) -> str | dt.date:
    """The run date: the argument, else the ``subscope.as_of`` setting, else
    :data:`DEFAULT_AS_OF`."""
    if as_of is not None:
        return as_of
    return spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF


def _checkpoint_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        # One machine: a local folder is shared by every task.
        base = tempfile.mkdtemp(prefix="subscope-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write need a folder shared by "
        "the whole cluster"
    )


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint folder.

    Writing jobs put their output here when the caller gives no location, so
    outputs live on storage every executor can reach and never collide
    between runs.
    """
    return f"{_checkpoint_base(spark)}/subscope/{purpose}-{uuid.uuid4().hex}"
