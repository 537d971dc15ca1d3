"""Layout jobs keep rows unchanged and produce the physical properties they
promise: bucketed joins without a shuffle, month pruning, sorted ranges,
co-located keys and fewer small files."""

from datetime import date

from pyspark.sql import functions as F

from subscope.model import SCHEMAS, read_tables, table_path
from subscope.plans import files, layout
from subscope.sources.scan import typed_scan


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def payments(spark, data_root):
    return typed_scan(spark, table_path(f"{data_root}/odd", "payments"), "payments")


def test_bucketed_tables_join_without_exchange(spark, data_root, scratch):
    t = read_tables(spark, f"{data_root}/odd")
    pay = layout.bucket_by_key(t.payments, "subscription_id", 8, f"{scratch}/p")
    subs = layout.bucket_by_key(t.subscriptions, "subscription_id", 8, f"{scratch}/s")
    assert rows_of(pay) == rows_of(t.payments)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = pay.join(subs, "subscription_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == t.payments.join(t.subscriptions, "subscription_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_month_partitions_prune(spark, data_root, scratch):
    src = payments(spark, data_root)
    out = layout.partition_by_month(src, "payment_date", f"{scratch}/m")
    assert rows_of(out.drop("payment_month")) == rows_of(src)
    assert out.where(F.trunc("payment_date", "month") != F.col("payment_month")).count() == 0
    one_month = out.where(F.col("payment_month") == F.lit(date(2024, 1, 1)))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_month" in plan
    assert "(payment_month#" in plan.split("PartitionFilters:")[1].split("]")[0]
    read = one_month.select("_metadata.file_path").distinct().collect()
    assert read and all("payment_month=2024-01-01" in r.file_path for r in read)


def test_filter_clustering_sorts_contiguous_ranges(spark, data_root, scratch):
    src = payments(spark, data_root)
    out = layout.cluster_by_filter(src, "payment_status", f"{scratch}/c", num_partitions=6)
    assert rows_of(out) == rows_of(src)
    per_file = (
        spark.read.parquet(f"{scratch}/c")
        .select("_metadata.file_path", "_metadata.row_index", "payment_status")
        .collect()
    )
    by_file = {}
    for r in per_file:
        by_file.setdefault(r.file_path, []).append((r.row_index, r.payment_status))
    ranges = []
    for values in by_file.values():
        statuses = [s for _, s in sorted(values)]
        keyed = [(s is not None, s or "") for s in statuses]
        assert keyed == sorted(keyed)
        ranges.append((keyed[0], keyed[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_composite_keeps_each_user_in_one_sorted_bucket(spark, data_root, scratch):
    usage = typed_scan(spark, table_path(f"{data_root}/odd", "usage_logs"), "usage_logs")
    out = layout.cluster_composite(usage, "user_id", "activity_date", 4, f"{scratch}/u")
    assert rows_of(out) == rows_of(usage)
    stored = spark.read.parquet(f"{scratch}/u").select(
        "_metadata.file_path", "_metadata.row_index", "user_id", "activity_date"
    )
    assert stored.groupBy("user_id").agg(F.countDistinct("file_path").alias("n")).where("n > 1").count() == 0
    by_file = {}
    for r in stored.collect():
        by_file.setdefault(r.file_path, []).append((r.row_index, r.user_id, r.activity_date))
    for values in by_file.values():
        keys = [(u, a) for _, u, a in sorted(values)]
        assert keys == sorted(keys)


def rows_per_file(spark, location):
    return [r["count"] for r in spark.read.parquet(location).groupBy("_metadata.file_path").count().collect()]


def test_month_tasks_hold_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 1000)
    days = spark.range(8000).withColumn("day", F.lit(date(2024, 1, 1)))
    out = layout.partition_by_month(days, "day", f"{scratch}/m")
    assert max(rows_per_file(spark, f"{scratch}/m")) < 2000
    assert rows_of(out.drop(layout.month_column("day"))) == rows_of(days)


def test_clustering_tasks_hold_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 1000)
    same = spark.range(8000).withColumn("status", F.lit("paid"))
    out = layout.cluster_by_filter(same, "status", f"{scratch}/c")
    assert max(rows_per_file(spark, f"{scratch}/c")) < 2000
    assert rows_of(out) == rows_of(same)


def test_large_buckets_become_several_sorted_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 1000)
    # Half of the rows have one key.
    rows = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 100).alias("key"), (F.col("id") * 37 % 1000).alias("at"))
    out = layout.cluster_composite(rows, "key", "at", 4, f"{scratch}/b")
    assert rows_of(out) == rows_of(rows)
    assert max(rows_per_file(spark, f"{scratch}/b")) < 2000
    stored = spark.read.parquet(f"{scratch}/b").select("_metadata.file_name", "_metadata.row_index", "key", "at").collect()
    by_file, buckets = {}, {}
    for r in sorted(stored):
        by_file.setdefault(r.file_name, []).append((r.key, r.at))
        buckets.setdefault(r.key, set()).add(r.file_name.split("_")[-1].split(".")[0])
    assert all(found == sorted(found) for found in by_file.values())
    assert all(len(found) == 1 for found in buckets.values())
    assert "Exchange" not in out.groupBy("key").count()._jdf.queryExecution().executedPlan().toString()


def test_compaction_rewrites_only_fragmented_months(spark, data_root, scratch):
    month = F.when(F.col("payment_id") % 9 > 0, F.trunc("payment_date", "month"))
    src = payments(spark, data_root).withColumn("payment_month", month)
    location = f"{scratch}/some table/frag +1"
    src.repartition(5, "payment_month", "payment_id").write.partitionBy("payment_month").parquet(location)
    before = rows_of(spark.read.parquet(location))
    untouched = files.compact_small_files(spark, location, 1, 20).collect()
    assert all(r.files_after == r.files_before for r in untouched)
    report = files.compact_small_files(spark, location, 1 << 20, 20).collect()
    assert any(r.partition == "__HIVE_DEFAULT_PARTITION__" for r in report)
    assert all(r.files_after == 1 < r.files_before for r in report if r.files_before > 1)
    assert sum(r.rows for r in report) == len(before)
    compacted = files.read_compacted(spark, location)
    assert rows_of(compacted) == before and compacted.schema == spark.read.parquet(location).schema
    assert len(compacted.inputFiles()) == len(report)
    # The old files stay for readers that started earlier.
    assert rows_of(spark.read.parquet(location)) == before
    # Nothing is left to do.
    assert all(r.files_after == r.files_before == 1 for r in files.compact_small_files(spark, location, 1 << 20, 100).collect())


def test_compaction_of_some_partitions_leaves_the_others(spark, scratch):
    location = f"{scratch}/uneven"
    rows = spark.range(40_000).withColumn("part", F.when(F.col("id") < 39_000, 1).otherwise(2))
    rows.repartition(4).write.partitionBy("part").parquet(location)
    for target, after in ((20_000, {"1": 4, "2": 1}), (1 << 20, {"1": 1, "2": 1})):
        report = files.compact_small_files(spark, location, target).collect()
        assert {r.partition: r.files_after for r in report} == after
        assert {r.partition: r.rows for r in report} == {"1": 39_000, "2": 1_000}
        assert rows_of(files.read_compacted(spark, location)) == rows_of(rows)


def test_compaction_that_stops_before_its_record_changes_nothing(spark, scratch):
    # Two folders whose text would change if it were read as a number.
    location = f"{scratch}/stopped"
    rows = spark.range(40).withColumn("part", F.concat(F.lit("0"), F.col("id") % 2))
    rows.repartition(4).write.partitionBy("part").parquet(location)
    spark.range(3).withColumn("part", F.lit("00")).write.partitionBy("part").parquet(f"{location}/{files.RUNS}abc")
    assert files.read_compacted(spark, location).count() == 40
    report = files.compact_small_files(spark, location, 1 << 20).collect()
    assert {(r.partition, r.files_after, r.rows) for r in report} == {("00", 1, 20), ("01", 1, 20)}
    assert sorted(r.id for r in files.read_compacted(spark, location).collect()) == list(range(40))


def test_inventory_and_default_layouts_keep_counts(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    inv = files.layout_inventory(spark, {n: table_path(folder, n) for n in SCHEMAS}).collect()
    t = read_tables(spark, folder)
    for name in SCHEMAS:
        assert sum(r.rows for r in inv if r.table_name == name) == t.table(name).count()
    assert all(r.files > 0 and r.bytes > 0 for r in inv)
    counts = {r.table_name: r.row_count for r in layout.optimize_layout(t, f"{scratch}/opt", 4).collect()}
    assert counts == {name: t.table(name).count() for name in SCHEMAS}
    month_inv = files.layout_inventory(spark, {"payments": f"{scratch}/opt/payments"}).collect()
    assert all(r.partition for r in month_inv)


def test_default_layouts_co_bucket_the_subscription_family(spark, data_root, scratch):
    t = read_tables(spark, f"{data_root}/odd")
    pay = layout.write_default_layout(t.payments, "payments", f"{scratch}/dp", 8)
    subs = layout.write_default_layout(t.subscriptions, "subscriptions", f"{scratch}/ds", 8)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = pay.join(subs, "subscription_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == t.payments.join(t.subscriptions, "subscription_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _table_queries():
    import inspect

    from subscope.operators import accounts, churn, engagement, plan_moves, quality, reports, revenue, views

    found = {}
    for module in (accounts, churn, engagement, plan_moves, quality, reports, revenue, views):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_rows"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if params and params[0].name == "t" and all(p.default is not p.empty for p in params[1:]):
                found[name] = fn
    return found


def test_every_query_gives_the_same_result_on_the_default_layouts(spark, data_root, scratch):
    from subscope.operators.engagement import recently_active_users

    t = read_tables(spark, f"{data_root}/odd")
    layout.optimize_layout(t, f"{scratch}/opt", 4).collect()
    laid_out = layout.register_layout_tables(spark, f"{scratch}/opt", 4)
    queries = _table_queries()
    assert len(queries) > 80
    for name, fn in queries.items():
        if name in ("register_views", "register_tables"):
            continue
        kwargs = {"as_of": "2026-01-01"} if "as_of" in fn.__code__.co_varnames else {}
        before, after = fn(t, **kwargs), fn(laid_out, **kwargs)
        assert after.columns == before.columns, name
        assert rows_of(after) == rows_of(before), name
    recent = recently_active_users(laid_out, "2026-01-01")
    assert "PartitionFilters: [isnotnull(activity_month" in recent._jdf.queryExecution().executedPlan().toString()


def test_bucketed_layout_needs_no_shuffle_to_count_per_subscription(spark, data_root, scratch):
    from subscope.operators import revenue

    t = read_tables(spark, f"{data_root}/odd")
    layout.optimize_layout(t, f"{scratch}/opt2", 4).collect()
    laid_out = layout.register_layout_tables(spark, f"{scratch}/opt2", 4)
    plan = revenue.payments_per_subscription(laid_out)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_inventory_bytes_are_the_file_sizes(spark, data_root, scratch):
    import os

    src = payments(spark, data_root)
    src.repartition(3).write.parquet(f"{scratch}/inv")
    inv = files.file_inventory(spark, f"{scratch}/inv").collect()
    on_disk = {
        os.path.join(f"{scratch}/inv", n): os.path.getsize(os.path.join(f"{scratch}/inv", n))
        for n in os.listdir(f"{scratch}/inv")
        if n.endswith(".parquet")
    }
    assert {r.file_path.replace("file:", ""): r.bytes for r in inv} == on_disk
    assert sum(r.rows for r in inv) == src.count()


def test_layout_records_its_bucket_count(spark, data_root, scratch):
    from subscope.operators import revenue

    t = read_tables(spark, f"{data_root}/odd")
    layout.optimize_layout(t, f"{scratch}/opt3").collect()
    laid_out = layout.register_layout_tables(spark, f"{scratch}/opt3")
    assert rows_of(revenue.revenue_by_plan(laid_out)) == rows_of(revenue.revenue_by_plan(t))
