"""Relations between queries that must hold on any data, and results that
must not depend on the number of partitions."""

import pytest
from pyspark.sql import functions as F

from subscope import jobs
from subscope.model import read_tables
from subscope.operators import churn, quality, revenue
from subscope.sources.load import load_dataset, store_tables
from subscope.sources.scan import typed_scan


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_revenue_views_agree(spark, data_root, folder):
    t = read_tables(spark, f"{data_root}/{folder}")
    total = revenue.total_revenue(t).first()[0]
    assert revenue.monthly_revenue_trend(t).agg(F.sum("monthly_revenue")).first()[0] == total
    by_country = rows(revenue.revenue_by_country(t))
    assert by_country == rows(revenue.country_revenue_unsorted(t))


def test_loaded_data_has_no_orphans_and_restricted_reports_agree(spark, data_root):
    lines = typed_scan(spark, f"{data_root}/sf0.01/seed_lines.parquet", "seed_lines")
    store = f"{spark.sparkContext.getCheckpointDir()}/invariants-store"
    load_dataset(spark, lines, store).collect()
    t = store_tables(spark, store)
    assert quality.dq_orphan_subscriptions(t).first()[0] == 0
    assert quality.dq_orphan_payments(t).first()[0] == 0
    assert rows(revenue.revenue_by_plan(t)) == rows(revenue.plan_revenue_contribution(t))
    assert rows(churn.churn_by_reason(t)) == rows(churn.churn_reason_counts(t))


@pytest.mark.parametrize(
    "name",
    ["power_users", "user_time_rank", "enforce_primary_key", "top_plans_per_country", "mrr_growth"],
)
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    folder = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_registered_views_answer_sql(spark, data_root):
    from subscope.operators import views

    t = read_tables(spark, f"{data_root}/odd")
    counts = {r.view_name: r.row_count for r in views.register_views(t).collect()}
    assert set(counts) == set(views.VIEWS)
    for name, view in views.VIEWS.items():
        assert rows(spark.sql(f"SELECT * FROM {name}")) == rows(view(t))
        assert counts[name] == view(t).count()


def test_tables_answer_sql_next_to_views(spark, data_root):
    from subscope.operators import views

    t = read_tables(spark, f"{data_root}/odd")
    views.register_tables(t)
    views.register_views(t)
    total = spark.sql(
        "SELECT sum(revenue) FROM vw_country_revenue"
    ).first()[0]
    direct = spark.sql(
        "SELECT sum(p.amount) FROM payments p JOIN subscriptions s USING (subscription_id) "
        "JOIN users u USING (user_id) WHERE p.payment_status = 'Success'"
    ).first()[0]
    assert total == direct


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_active_users_is_within_five_percent(spark, data_root, folder):
    from subscope.operators import engagement

    t = read_tables(spark, f"{data_root}/{folder}")
    exact = engagement.recently_active_users(t, "2026-01-01").first()[0]
    approx = engagement.recently_active_users_approx(t, "2026-01-01").first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    assert engagement.recently_active_users_approx(t, "2030-01-01").first()[0] == 0.0
