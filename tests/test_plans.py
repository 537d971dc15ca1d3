"""Plan properties of every read-only query: no Python in the plan, no
Cartesian products, scans read only the columns used, and no window over
all user-level rows in one partition."""

import pytest

from subscope import jobs
from subscope.expected_sql import expected_sql

# Jobs that write files or run streams are checked by their own tests.
WRITERS = {
    "bucket_by_key",
    "partition_by_month",
    "cluster_by_filter",
    "cluster_composite",
    "optimize_layout",
    "load_dataset",
    "usage_engagement_stream",
    "payments_revenue_stream",
}
READ_ONLY = sorted(set(expected_sql()) - WRITERS) + ["recently_active_users_approx"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_cartesian_product(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString() + executed_plan(df)
    for op in FORBIDDEN:
        assert op not in plan


def test_country_revenue_prunes_columns_and_pushes_the_status_filter(spark, data_root):
    plan = executed_plan(jobs.country_revenue_unsorted(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<subscription_id:bigint,amount:bigint,payment_status:string>" in plan
    assert "EqualTo(payment_status,Success)" in plan


@pytest.mark.parametrize("name", ["power_users", "user_time_rank", "latest_plan", "usage_drop"])
def test_user_level_rows_are_never_windowed_in_one_partition(spark, data_root, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = executed_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The only single-partition exchanges allowed feed the table of offsets,
    # whose input is one row per block of values.
    for chunk in plan.split("Exchange SinglePartition")[1:]:
        below = chunk.split("\n")[1]
        assert "HashAggregate(keys=[_block" in below
