"""Streaming summaries equal the batch views, across batch boundaries, late
rows and a stop and restart."""

from datetime import date

from pyspark.sql import functions as F

from subscope.model import SCHEMAS, Tables
from subscope.operators.views import vw_monthly_revenue, vw_user_engagement
from subscope.streaming import summaries
from conftest import nullable


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_engagement_stream_survives_restart(spark, scratch):
    schema = nullable(SCHEMAS["usage_logs"])
    batches = [
        [(1, 1, date(2024, 3, 1), "API", 5), (2, 2, date(2024, 3, 2), "API", None)],
        [(3, 1, date(2024, 1, 1), "API", 7), (3, 1, date(2024, 1, 1), "API", 7)],  # late repeats
        [(4, 3, date(2024, 2, 1), None, -1), (5, 2, date(2024, 4, 1), "API", None)],
    ]
    source = f"{scratch}/source"
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part{i}")
    location, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    q = summaries.start_usage_engagement_stream(spark, f"{source}/*", location, checkpoint)
    q.awaitTermination()
    spark.createDataFrame(batches[2], schema).coalesce(1).write.parquet(f"{source}/part2")
    q = summaries.start_usage_engagement_stream(spark, f"{source}/*", location, checkpoint)
    q.awaitTermination()
    got = summaries.read_summary(spark, location, "user_id", summaries.ENGAGEMENT_SCHEMA)
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    t = Tables(spark, None, {"usage_logs": everything})
    assert sorted_rows(got) == sorted_rows(vw_user_engagement(t))


def test_revenue_stream_equals_monthly_view(spark, scratch):
    schema = nullable(SCHEMAS["payments"])
    rows = [
        (1, 1, date(2024, 3, 1), 5, "Success", "Card"),
        (2, 1, date(2024, 3, 1), 5, "Success ", "Card"),
        (3, 1, date(2023, 1, 9), -2, "Success", None),
        (3, 1, date(2023, 1, 9), -2, "Success", None),
        (4, 1, date(2024, 3, 9), 9, None, "Card"),
    ]
    source = f"{scratch}/pay"
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{source}/part{i}")
    got = summaries.payments_revenue_stream(
        spark, f"{source}/*", f"{scratch}/rev", f"{scratch}/rev-checkpoint"
    )
    t = Tables(spark, None, {"payments": spark.createDataFrame(rows, schema)})
    assert sorted_rows(got) == sorted_rows(vw_monthly_revenue(t))
    assert got.where(F.col("revenue_month") == "2023-01").first().total_revenue == -4


def test_snapshots_keep_the_summary_and_later_batches_apply(spark, scratch):
    schema = nullable(SCHEMAS["usage_logs"])
    rows = [
        (1, 1, date(2024, 3, 1), "API", 5),
        (2, 2, date(2024, 3, 2), "API", None),
        (3, 1, date(2024, 1, 1), "API", 7),
        (4, 3, date(2024, 2, 1), None, -1),
    ]
    source = f"{scratch}/source"
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.parquet(f"{source}/part0")
    location, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    summaries.start_usage_engagement_stream(spark, f"{source}/*", location, checkpoint).awaitTermination()
    upto = summaries.snapshot_summary(spark, location, "user_id", summaries.ENGAGEMENT_SCHEMA)
    assert upto is not None
    spark.createDataFrame(rows[2:], schema).coalesce(1).write.parquet(f"{source}/part1")
    summaries.start_usage_engagement_stream(spark, f"{source}/*", location, checkpoint).awaitTermination()
    got = summaries.read_summary(spark, location, "user_id", summaries.ENGAGEMENT_SCHEMA)
    t = Tables(spark, None, {"usage_logs": spark.createDataFrame(rows, schema)})
    assert sorted_rows(got) == sorted_rows(vw_user_engagement(t))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan


def test_engagement_stream_with_rocksdb_state(spark, scratch):
    schema = nullable(SCHEMAS["usage_logs"])
    rows = [(1, 1, date(2024, 3, 1), "API", 5), (2, 1, date(2024, 1, 1), "API", 7), (3, 2, date(2024, 2, 1), None, None)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/src/part0")
    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key, None)
    try:
        summaries.use_rocksdb_state(spark)
        got = summaries.usage_engagement_stream(spark, f"{scratch}/src/*", f"{scratch}/t", f"{scratch}/c")
        t = Tables(spark, None, {"usage_logs": spark.createDataFrame(rows, schema)})
        assert sorted_rows(got) == sorted_rows(vw_user_engagement(t))
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
