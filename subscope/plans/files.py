"""File-level views of stored tables: inventories and small-file compaction.

Both work from the hidden ``_metadata`` columns of a Parquet scan (file path
and size), so the listing is itself a distributed job and needs no catalog.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Below a table's location: one folder per compaction, and their log.
RUNS = "_compacted-"
LOG = "_compactions"

# A partition folder ``name=value/`` of a path below the table's location.
_PARTITION_SEGMENT = r"[^/=]+=([^/]*)/"


def file_inventory(spark: SparkSession, location: str) -> DataFrame:
    """One row per data file of a Parquet table holding rows:
    (partition, folder, file_path, rows, bytes).

    ``partition`` is the partition folder value as text (several levels are
    joined with ``/``), or the empty string for an unpartitioned table.
    """
    scan = spark.read.parquet(location)
    # Folders above the table may look like partitions too.
    name = quote(location.rstrip("/").rsplit("/", 1)[-1], safe="=:,+$&@!~*'()")
    below = F.regexp_replace("file_path", f"^.*/{re.escape(name)}(/|$)", "")
    files = scan.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("_size"),
    )
    return (
        files.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_size").alias("bytes"))
        .select(
            F.array_join(
                F.regexp_extract_all(below, F.lit(_PARTITION_SEGMENT), 1), "/"
            ).alias("partition"),
            F.regexp_replace("file_path", "/[^/]*$", "").alias("folder"),
            "file_path",
            F.col("rows").cast("long").alias("rows"),
            F.col("bytes").cast("long").alias("bytes"),
        )
    )


def layout_inventory(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """How each table's rows are spread over partitions and files.

    ``tables`` maps a table name to its location.  Returns (table_name,
    partition, files, rows, bytes) with one row per table and partition.
    """
    parts = []
    for name, location in tables.items():
        parts.append(
            file_inventory(spark, location)
            .groupBy("partition")
            .agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("rows").alias("rows"),
                F.sum("bytes").alias("bytes"),
            )
            .select(
                F.lit(name).alias("table_name"),
                "partition",
                F.col("files").cast("long"),
                F.col("rows").cast("long"),
                F.col("bytes").cast("long"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


COMPACTION = "run string, committed_at timestamp, folders array<string>"


def compactions(spark: SparkSession, location: str) -> dict[str, str]:
    """Which compaction holds each partition folder: ``{folder: run}``.

    Reads the compaction log, a short record per run.  Folders are named below
    the table's location, as the writer spelled them.
    """
    try:
        log = spark.read.schema(COMPACTION).option("recursiveFileLookup", "true").json(f"{location}/{LOG}")
        runs = log.orderBy("committed_at").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {folder: r.run for r in runs for folder in r.folders}


def _folder_pattern(location: str) -> str:
    """Matches a decoded file path; its group holds the partition folders below
    the table or one of its compactions."""
    return rf"^.*/{re.escape(location.rsplit('/', 1)[-1])}/(?:{RUNS}[0-9a-f]+/)?(.+=.*)/[^/]*$"


def _folder(location: str, file: str) -> Column:
    """Partition folders of the path in column ``file``."""
    # Paths are percent-encoded, but a plus sign stands for itself.
    path = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, _folder_pattern(location), 1)


def _scans(spark: SparkSession, location: str, text_partitions: bool) -> list[DataFrame]:
    """One scan of the partitions never compacted and one of each compaction's.

    Only a scan knows the files of its rows (``_metadata``); their union does not.
    """
    plain = spark.read.parquet(location)
    pattern = re.compile(_folder_pattern(location))
    stored = {m[1] for m in map(pattern.match, map(unquote, plain.inputFiles())) if m}
    schema = plain.schema
    if text_partitions and stored:
        names = {part.split("=")[0] for part in next(iter(stored)).split("/")}
        schema = StructType([StructField(f.name, StringType() if f.name in names else f.dataType) for f in schema])
    replaced = compactions(spark, location)
    places = {"": sorted(stored - set(replaced))}
    for folder, run in sorted(replaced.items()):
        places.setdefault(f"/{RUNS}{run}", []).append(folder)
    scans = [
        spark.read.schema(schema).option("basePath", location + place).parquet(*(f"{location}{place}/{f}" for f in folders))
        for place, folders in places.items()
        if folders
    ]
    return scans or [plain]


def read_compacted(spark: SparkSession, location: str, text_partitions: bool = False) -> DataFrame:
    """The table at ``location`` with each compacted partition in its new files.

    Partition columns and their filters work as in a plain read; with
    ``text_partitions`` they hold the text of the folder's name.
    """
    return reduce(DataFrame.unionByName, _scans(spark, location.rstrip("/"), text_partitions))


def _files(scans: list[DataFrame], location: str) -> DataFrame:
    """(folder, file, rows, bytes) of every data file that holds rows."""
    columns = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
    found = reduce(DataFrame.unionByName, [scan.select(columns) for scan in scans])
    counted = found.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("bytes"))
    return counted.select(_folder(location, "file").alias("folder"), "file", "rows", "bytes")


def compact_small_files(
    spark: SparkSession,
    location: str,
    target_bytes: int,
    threshold_pct: int = 20,
) -> DataFrame:
    """Rewrite the partitions of a table where too many files are undersized.

    A file is undersized below ``target_bytes``; a partition is compacted when
    more than ``threshold_pct`` percent of its files are.  Its rows are dealt
    over ``min(files, ceil(bytes / target_bytes))`` new files in a folder of
    this run.  One record in the compaction log then switches all partitions at
    once: :func:`read_compacted` reads the new files from there on.  Nothing is
    moved or deleted, so a plain read of ``location`` returns the old files, and
    a run that stops leaves no trace that readers see.

    For tables with partitions and without buckets: the new files carry no
    bucket numbers.  Rows that arrive later for a compacted partition belong in
    its new folder.

    Returns (partition, files_before, files_after, rows) per partition, the
    partition being the folder's value as text.
    """
    location = location.rstrip("/")
    scans = _scans(spark, location, text_partitions=True)
    small = F.count_if(F.col("bytes") < target_bytes) * 100 > F.count(F.lit(1)) * threshold_pct
    before = _files(scans, location).groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"), small.alias("chosen")
    )
    # One row per partition folder.
    before = before.collect()
    slots = {r.folder: min(r.files, -(-r.bytes // target_bytes)) for r in before if r.chosen}
    if slots:
        run = uuid.uuid4().hex
        counts = spark.createDataFrame(list(slots.items()), "folder string, _slots int")
        chosen = _files(scans, location).join(F.broadcast(counts), "folder").select(F.col("folder").alias("_folder"), F.col("file").alias("_file"), "_slots")
        partition_columns = [part.split("=")[0] for part in next(iter(slots)).split("/")]
        placed = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
        rows = reduce(DataFrame.unionByName, [scan.withColumns(placed) for scan in scans])
        dealt = rows.join(F.broadcast(chosen), "_file").withColumn("_slot", F.pmod(F.xxhash64("_file", "_row"), "_slots"))
        (
            dealt.repartition("_folder", "_slot")
            .select(scans[0].columns)
            .write.partitionBy(*partition_columns)
            .mode("errorifexists")
            .parquet(f"{location}/{RUNS}{run}")
        )
        done = spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc), list(slots))], COMPACTION)
        done.coalesce(1).write.mode("errorifexists").json(f"{location}/{LOG}/{run}")
    after = {r.folder: r["count"] for r in _files(_scans(spark, location, text_partitions=False), location).groupBy("folder").count().collect()}
    value = lambda folder: "/".join(unquote(part.split("=", 1)[1]) for part in folder.split("/"))
    return spark.createDataFrame(
        [(value(r.folder), r.files, after[r.folder], r.rows) for r in before],
        "partition string, files_before long, files_after long, rows long",
    )
