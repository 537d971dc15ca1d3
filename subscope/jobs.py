"""Runnable jobs: one function per query taking ``(spark, data_dir)``.

Each reads the tables of ``data_dir`` (``<data_dir>/<table>.parquet``) under
their declared schemas and returns the query's lazy DataFrame.  Queries that
depend on the run date use the session setting ``subscope.as_of`` when set,
else :data:`subscope.session.DEFAULT_AS_OF`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.model import SCHEMAS, read_tables, table_path
from subscope.operators import accounts, billing, churn, engagement, plan_moves, quality, reports, revenue, views
from subscope.plans import files, layout
from subscope.session import run_date, work_dir
from subscope.sources import clean, dump, keys, load, scan
from subscope.streaming import summaries


def _report(query: Callable[..., DataFrame], dated: bool = False) -> Callable[[SparkSession, str], DataFrame]:
    """The runner of a report over the tables of a data directory; a ``dated``
    one also takes the run date."""

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return query(read_tables(spark, data_dir), *([run_date(spark)] if dated else []))

    run.__name__, run.__doc__ = query.__name__, query.__doc__
    return run


total_users = _report(accounts.total_users)
users_by_status = _report(accounts.users_by_status)
users_by_country = _report(accounts.users_by_country)
active_subscription_count = _report(accounts.active_subscription_count)
inactive_users_with_active_subscription = _report(accounts.inactive_users_with_active_subscription)
multi_subscription_users = _report(accounts.multi_subscription_users)
top_plans_per_country = _report(accounts.top_plans_per_country)
active_subscriptions_by_plan = _report(accounts.active_subscriptions_by_plan)
avg_subscription_days = _report(accounts.avg_subscription_days, dated=True)
subscription_overlap = _report(accounts.subscription_overlap)

total_revenue = _report(revenue.total_revenue)
revenue_by_plan = _report(revenue.revenue_by_plan)
net_revenue_by_month = _report(revenue.net_revenue_by_month)
monthly_revenue_trend = _report(revenue.monthly_revenue_trend)
mrr = _report(revenue.mrr)
mrr_growth = _report(revenue.mrr_growth)
revenue_by_country = _report(revenue.revenue_by_country)
country_revenue_unsorted = _report(revenue.country_revenue_unsorted)
customer_lifetime_value = _report(revenue.customer_lifetime_value)
top_customers = _report(revenue.top_customers)
arpu = _report(revenue.arpu)
first_payment_date = _report(revenue.first_payment_date)
few_paid_months = _report(revenue.few_paid_months)
failed_only_subscriptions = _report(revenue.failed_only_subscriptions)
unpaid_users = _report(revenue.unpaid_users)
payments_per_subscription = _report(revenue.payments_per_subscription)
recent_payment_trend = _report(revenue.recent_payment_trend)
plan_revenue_contribution = _report(revenue.plan_revenue_contribution)
top_countries = _report(revenue.top_countries)
revenue_by_acquisition_channel = _report(revenue.revenue_by_acquisition_channel)
revenue_by_payment_method = _report(revenue.revenue_by_payment_method)

mrr_movements = _report(billing.mrr_movements, dated=True)
payment_recovery = _report(billing.payment_recovery)
payment_gaps = _report(billing.payment_gaps)
deferred_revenue = _report(billing.deferred_revenue)
billing_reconciliation = _report(billing.billing_reconciliation, dated=True)

churned_subscription_count = _report(churn.churned_subscription_count)
churn_rate = _report(churn.churn_rate)
churn_by_reason = _report(churn.churn_by_reason)
churn_reason_counts = _report(churn.churn_reason_counts)
churn_trend = _report(churn.churn_trend)
avg_days_to_churn = _report(churn.avg_days_to_churn)
plan_retention = _report(churn.plan_retention)
ticket_before_cancellation = _report(churn.ticket_before_cancellation)
top_cancellation_reason_per_plan = _report(churn.top_cancellation_reason_per_plan)
dormant_users = _report(churn.dormant_users, dated=True)
idle_subscriptions = _report(churn.idle_subscriptions, dated=True)
churn_rate_by_channel = _report(churn.churn_rate_by_channel)
subscription_survival = _report(churn.subscription_survival, dated=True)

plan_change_counts = _report(plan_moves.plan_change_counts)
upgrade_paths = _report(plan_moves.upgrade_paths)
expansion_contraction = _report(plan_moves.expansion_contraction)
repeat_upgrades = _report(plan_moves.repeat_upgrades)
latest_plan = _report(plan_moves.latest_plan)
downgrade_after_upgrade = _report(plan_moves.downgrade_after_upgrade)

feature_usage = _report(engagement.feature_usage)
avg_session_minutes = _report(engagement.avg_session_minutes)
total_tickets = _report(engagement.total_tickets)
tickets_by_status = _report(engagement.tickets_by_status)
avg_resolution_days = _report(engagement.avg_resolution_days)
cohort_activity = _report(engagement.cohort_activity)
cohort_retention = _report(engagement.cohort_retention)
power_users = _report(engagement.power_users)
user_time_rank = _report(engagement.user_time_rank)
usage_drop = _report(engagement.usage_drop)
engaged_without_subscription = _report(engagement.engaged_without_subscription)
recently_active_users = _report(engagement.recently_active_users, dated=True)
recently_active_users_approx = _report(engagement.recently_active_users_approx, dated=True)
monthly_active_users = _report(engagement.monthly_active_users)
ticket_stats_by_issue_type = _report(engagement.ticket_stats_by_issue_type)

dq_orphan_subscriptions = _report(quality.dq_orphan_subscriptions)
dq_orphan_payments = _report(quality.dq_orphan_payments)
dq_invalid_subscription_dates = _report(quality.dq_invalid_subscription_dates)
dq_early_payments = _report(quality.dq_early_payments)
dq_missing_cancellations = _report(quality.dq_missing_cancellations)
dq_invalid_cancellation_status = _report(quality.dq_invalid_cancellation_status)
dq_zero_amount_success_payments = _report(quality.dq_zero_amount_success_payments)
dq_negative_payments = _report(quality.dq_negative_payments)
dq_duplicate_payment_groups = _report(quality.dq_duplicate_payment_groups)
dq_inactive_users_with_usage = _report(quality.dq_inactive_users_with_usage)
dq_active_users_without_subscription = _report(quality.dq_active_users_without_subscription)
dq_invalid_plan_changes = _report(quality.dq_invalid_plan_changes)
quality_report = _report(quality.quality_report)
relationship_profile = _report(quality.relationship_profile)

vw_active_subscriptions = _report(views.vw_active_subscriptions)
vw_user_subscription_plan = _report(views.vw_user_subscription_plan)
vw_successful_payments = _report(views.vw_successful_payments)
vw_monthly_revenue = _report(views.vw_monthly_revenue)
vw_churn_details = _report(views.vw_churn_details)
vw_user_engagement = _report(views.vw_user_engagement)
vw_plan_change_history = _report(views.vw_plan_change_history)
vw_country_revenue = _report(views.vw_country_revenue)
register_views = _report(views.register_views)

kpi_summary = _report(reports.kpi_summary, dated=True)
customer_health = _report(reports.customer_health, dated=True)


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments table under its declared schema."""
    return scan.typed_scan(spark, table_path(data_dir, "payments"), "payments")


def _seed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan.typed_scan(spark, table_path(data_dir, "seed_lines"), "seed_lines")


def ingest_insert_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dump lines of ``data_dir`` into raw fields per table."""
    return dump.ingest_insert_dump(_seed_lines(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the well-formed payments dump lines to declared types."""
    raw = dump.ingest_insert_dump(_seed_lines(spark, data_dir)).where(
        (F.col("table_name") == "payments") & F.col("reject_reason").isNull()
    )
    return dump.conform_types(raw, "payments")


def enforce_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark repeated payment ids in the stored payments table."""
    stored = keys.with_row_identity(
        scan.typed_scan(spark, table_path(data_dir, "payments"), "payments")
    )
    return keys.enforce_primary_key(stored, "payment_id", "_row_id").drop("_row_id")


def enforce_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of ``data_dir`` whose declared parent is missing."""
    return keys.enforce_foreign_keys(read_tables(spark, data_dir))


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump lines of ``data_dir`` into a new store under the
    session's checkpoint folder and return the per-table counts."""
    return load.load_dataset(spark, _seed_lines(spark, data_dir), work_dir(spark, "load"))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump lines of ``data_dir`` and then its later batches into a new
    store; counts per batch and table."""
    later = scan.typed_scan(spark, table_path(data_dir, "later_lines"), "later_lines")
    return load.load_batches(spark, _seed_lines(spark, data_dir), later, work_dir(spark, "increments"))


def clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned copies of the tables of ``data_dir`` under the session's
    checkpoint folder and return what changed."""
    return clean.clean_tables(read_tables(spark, data_dir), work_dir(spark, "cleaned"))


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan.typed_scan(spark, table_path(data_dir, "payments"), "payments")


def bucket_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments rewritten as 16 buckets on subscription_id, read back."""
    return layout.bucket_by_key(
        _payments(spark, data_dir), "subscription_id", 16, work_dir(spark, "bucketed")
    )


def partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments rewritten as one folder per month of payment_date, read back."""
    return layout.partition_by_month(
        _payments(spark, data_dir), "payment_date", work_dir(spark, "by-month")
    )


def cluster_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments rewritten range-split and sorted on payment_status, read back."""
    return layout.cluster_by_filter(
        _payments(spark, data_dir), "payment_status", work_dir(spark, "clustered")
    )


def cluster_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage logs rewritten as 16 buckets on user_id sorted by activity_date,
    read back."""
    usage = scan.typed_scan(spark, table_path(data_dir, "usage_logs"), "usage_logs")
    return layout.cluster_composite(
        usage, "user_id", "activity_date", 16, work_dir(spark, "composite")
    )


def layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions, files, rows and bytes of the eight stored tables."""
    return files.layout_inventory(
        spark, {name: table_path(data_dir, name) for name in SCHEMAS}
    )


def optimize_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight tables rewritten in their default layouts; row counts."""
    return layout.optimize_layout(read_tables(spark, data_dir), work_dir(spark, "layout"))


def _stream_source(data_dir: str, table: str) -> str:
    """A glob matching exactly the stored table: a file stream source watches
    a directory or a glob, not a single file."""
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def usage_engagement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the usage rows of ``data_dir`` into the engagement summary."""
    base = work_dir(spark, "engagement-stream")
    return summaries.usage_engagement_stream(
        spark, _stream_source(data_dir, "usage_logs"), f"{base}/table", f"{base}/checkpoint"
    )


def payments_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment rows of ``data_dir`` into revenue per month."""
    base = work_dir(spark, "revenue-stream")
    return summaries.payments_revenue_stream(
        spark, _stream_source(data_dir, "payments"), f"{base}/table", f"{base}/checkpoint"
    )
