"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from subscope.session import work_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps start from files that
    outlive any executor instead of computing it again."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
