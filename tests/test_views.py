"""Registered views equal the DataFrame views and follow the stored tables."""

import pytest

from conftest import make_tables
from subscope.model import SCHEMAS, read_tables, table_path
from subscope.operators.views import VIEWS, register_tables, register_views
from subscope.plans.files import file_inventory


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_sql_view_equals_the_dataframe_view(spark, data_root, name):
    t = read_tables(spark, f"{data_root}/odd")
    register_views(t)
    expected, got = VIEWS[name](t), spark.table(name)
    assert got.dtypes == expected.dtypes
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_views_show_rows_added_after_registration(spark, data_root, scratch):
    for name, df in make_tables(spark).given.items():
        df.write.parquet(table_path(scratch, name))
    t = read_tables(spark, scratch)
    register_tables(t)
    assert {r.row_count for r in register_views(t).collect()} == {0}
    for name in SCHEMAS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.mode("append").parquet(table_path(scratch, name))
    assert all(spark.table(name).count() > 0 for name in [*VIEWS, *SCHEMAS])


def test_folders_above_a_table_are_no_partitions(spark, scratch):
    rows = spark.range(4).selectExpr("id", "id % 2 AS part")
    rows.write.parquet(f"{scratch}/env=prod/plain table")
    rows.write.partitionBy("part").parquet(f"{scratch}/env=prod/parted")
    found = lambda name: {r.partition for r in file_inventory(spark, f"{scratch}/env=prod/{name}").collect()}
    assert found("plain table") == {""}
    assert found("parted") == {"0", "1"}
