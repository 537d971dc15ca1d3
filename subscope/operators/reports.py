"""Reports that combine several tables: the headline figures and the state of
each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions import as_of_date, int_avg, ratio, stale_before
from subscope.functions.exprs import since
from subscope.model import Tables
from subscope.operators.billing import FAILED
from subscope.operators.churn import CANCELLED
from subscope.operators.views import ACTIVE, SUCCESS


def kpi_summary(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """One row with the headline metrics as of ``as_of``.

    Each source table is read by one aggregate: one computes every
    subscription metric, one (via a per-user fold) both usage metrics, one
    both ticket metrics.  They are combined into one row as scalar
    subqueries, each a single value, so no cross join is involved; Spark
    reuses the exchange that two subqueries share.
    """
    sub_days = F.datediff(F.coalesce("end_date", as_of_date(as_of)), "start_date").cast("long")
    sub_stats = t.subscriptions.select("subscription_status", sub_days.alias("_days")).agg(
        F.count_if(F.col("subscription_status") == ACTIVE).alias("active_subscriptions"),
        F.count_if(F.col("subscription_status") == CANCELLED).alias("churned_subscriptions"),
        F.count(F.lit(1)).alias("_subs"),
        int_avg("_days").alias("avg_subscription_days"),
    ).select(
        "active_subscriptions",
        "churned_subscriptions",
        ratio("100 * churned_subscriptions", "_subs").alias("churn_rate_percentage"),
        "avg_subscription_days",
    )
    # One pass over usage: per user the minute sum and count and whether any
    # session is recent, then one global aggregate over the users.
    recent = stale_before(as_of, 30)
    per_user = t.usage_logs.groupBy("user_id").agg(
        F.sum("session_duration_minutes").alias("_s"),
        F.count("session_duration_minutes").alias("_c"),
        F.max(F.col("activity_date") > recent).alias("_recent"),
    )
    usage = per_user.agg(
        F.expr("sum(_s) div sum(_c)").alias("avg"),
        F.count_if(F.col("_recent")).alias("recent"),
    )
    tickets = t.support_tickets.select(
        F.datediff("resolved_date", "created_date").cast("long").alias("_days")
    ).agg(F.count(F.lit(1)).alias("n"), int_avg("_days").alias("avg"))
    revenue = t.payments.where(F.col("payment_status") == SUCCESS).agg(
        F.sum("amount").alias("v")
    )
    users = t.users.agg(F.count(F.lit(1)).alias("v"))
    return sub_stats.select(
        users.scalar().alias("total_users"),
        "active_subscriptions",
        "churned_subscriptions",
        "churn_rate_percentage",
        revenue.scalar().alias("total_revenue"),
        usage.select("avg").scalar().alias("avg_session_minutes"),
        usage.select("recent").scalar().alias("active_users_last_30_days"),
        tickets.select("n").scalar().alias("total_tickets"),
        tickets.select("avg").scalar().alias("avg_resolution_days"),
        "avg_subscription_days",
    )


def customer_health(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """One row per user with the signs of a customer about to leave.

    Active subscriptions, revenue and failed charges of the last 90 days,
    sessions of the last 30 days and of the 30 before, the last day of use and
    the tickets open on ``as_of``.  Rows dated after ``as_of`` don't count;
    where nothing matches, counts and sums are 0.

    Each table is folded to a row per subscription or user before it is joined.
    """
    today = as_of_date(as_of)
    ago = lambda days: F.date_sub(today, days)
    paid = F.col("payment_status") == SUCCESS
    charges = (
        since(t.payments, "payment_date", ago(90), strict=True)
        .where(F.col("payment_date") <= today)
        .groupBy("subscription_id")
        .agg(F.sum(F.when(paid, F.col("amount"))).alias("revenue"), F.count_if(F.col("payment_status") == FAILED).alias("failed"))
    )
    subscribed = (
        t.subscriptions.select("subscription_id", "user_id", "subscription_status")
        .join(charges, "subscription_id", "left")
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("subscription_status") == ACTIVE).alias("active_subscriptions"),
            F.sum("revenue").alias("revenue_90d"),
            F.sum("failed").alias("failed_90d"),
        )
    )
    used = (
        t.usage_logs.where(F.col("activity_date") <= today)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("activity_date") > ago(30)).alias("sessions_30d"),
            F.count_if((F.col("activity_date") > ago(60)) & (F.col("activity_date") <= ago(30))).alias("sessions_prior_30d"),
            F.max("activity_date").alias("last_activity_date"),
        )
    )
    tickets = (
        t.support_tickets.where((F.col("created_date") <= today) & (F.col("resolved_date").isNull() | (F.col("resolved_date") > today)))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("open_tickets"))
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        t.users.select("user_id")
        .join(subscribed, "user_id", "left")
        .join(used, "user_id", "left")
        .join(tickets, "user_id", "left")
        .select(
            "user_id",
            *map(count, ("active_subscriptions", "revenue_90d", "failed_90d", "sessions_30d", "sessions_prior_30d")),
            "last_activity_date",
            count("open_tickets"),
        )
    )
