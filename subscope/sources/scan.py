"""Typed scans: read a stored table under its declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from subscope.model import LATER_LINES_SCHEMA, SCHEMAS, SEED_LINES_SCHEMA

_NARROW_INTEGERS = (ByteType, ShortType, IntegerType)


def _compatible(stored: DataType, declared: DataType) -> bool:
    """A stored type reads as the declared one without loss."""
    if stored == declared:
        return True
    return isinstance(declared, LongType) and isinstance(stored, _NARROW_INTEGERS)


def declared_schema(table: str) -> StructType:
    return {"seed_lines": SEED_LINES_SCHEMA, "later_lines": LATER_LINES_SCHEMA, **SCHEMAS}[table]


def check_stored_schema(stored: StructType, declared: StructType, table: str) -> None:
    """Raise if a declared column is missing or stored in an incompatible type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif not _compatible(by_name[f.name], f.dataType):
            problems.append(
                f"column {f.name} is stored as {by_name[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))


def _improbable(data_type: DataType) -> str:
    """SQL of a value beyond those that a table holds, unlike any other."""
    number = uuid.uuid4().int
    if isinstance(data_type, LongType):
        return f"{2**63 - 1 - number % 2**40}L"
    if isinstance(data_type, DateType):
        return f"DATE'9999-{number % 12 + 1:02}-{number % 28 + 1:02}'"
    return f"'\U0010FFFD{number}'"


def _with_default(fields: list[StructField], defaults: dict[str, str]) -> StructType:
    """A schema under which a file without a column reads as its default."""
    return StructType([StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": defaults[f.name], "CURRENT_DEFAULT": defaults[f.name]}) for f in fields])


def columns_missing_somewhere(spark: SparkSession, path: str, declared: StructType) -> list[str]:
    """Declared columns that some non-empty Parquet file under ``path`` lacks.

    Spark reads a missing column as its default, so each column gets a default
    outside the range of real values and the scan asks for it.  The footer's
    minimum and maximum rule out every file that has the column, so that tasks
    read footers and no data.  A flag has no such value; a file lacks it if all
    its rows follow the default, whichever it is.
    """
    missing = []
    plain = [f for f in declared.fields if not isinstance(f.dataType, BooleanType)]
    for f in plain:
        value = _improbable(f.dataType)
        found = spark.read.schema(_with_default([f], {f.name: value})).parquet(path)
        if not found.where(F.col(f.name) == F.expr(value)).isEmpty():
            missing.append(f.name)
    flags = [f for f in declared.fields if isinstance(f.dataType, BooleanType)]
    for f in flags:
        followed = [
            spark.read.schema(_with_default([f], {f.name: value})).parquet(path)
            .groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.every(F.coalesce(F.col(f.name) == F.expr(value), F.lit(False))).alias("all"))
            .where("all").select("file")
            for value in ("true", "false")
        ]
        if not followed[0].join(followed[1], "file").isEmpty():
            missing.append(f.name)
    return missing


def typed_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``table`` at ``path`` with exactly its declared columns, in order.

    The stored schema comes from a Parquet footer and is checked first: a
    missing declared column or an incompatible type fails the call instead of
    yielding nulls or wrong values.  If there are several files, each one's
    footer is checked for missing columns, by :func:`columns_missing_somewhere`;
    a file that stores a column in another type fails when it is read.  Columns
    that are stored but not declared are not returned, and values are passed
    through unchanged (narrow integers widen to 64 bits).  The projection prunes
    columns and filters still reach the Parquet reader.
    """
    declared = declared_schema(table)
    raw = spark.read.parquet(path)
    check_stored_schema(raw.schema, declared, table)
    if len(raw.inputFiles()) > 1:
        missing = columns_missing_somewhere(spark, path, declared)
        if missing:
            raise ValueError(f"{table}: some files lack " + ", ".join(missing))
    stored = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        [
            raw[f.name] if stored[f.name] == f.dataType else raw[f.name].cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )
