import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from subscope.model import SCHEMAS, Tables


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("subscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="subscope-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="subscope-scratch-")


def nullable(schema):
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def make_tables(spark, **rows):
    """Tables built from small row lists; every table not given is empty."""
    given = {
        name: spark.createDataFrame(rows.get(name, []), nullable(schema))
        for name, schema in SCHEMAS.items()
    }
    return Tables(spark, None, given)
