"""Product-usage and support reports: features, session lengths, recent
activity, cohorts, power users, rankings, usage drops and tickets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import int_avg, ratio, stale_before, ym
from subscope.functions.exprs import since
from subscope.functions.ordering import with_global_position, with_prefix_sum
from subscope.model import Tables
from subscope.operators.views import vw_active_subscriptions, vw_user_engagement


def feature_usage(t: Tables) -> DataFrame:
    """Sessions per stored feature value, most first; null is one feature."""
    return (
        t.usage_logs.groupBy("feature_used")
        .agg(F.count(F.lit(1)).alias("usage_count"))
        .orderBy(F.desc("usage_count"))
    )


def avg_session_minutes(t: Tables) -> DataFrame:
    """Mean of the non-null session lengths, truncated toward zero."""
    return t.usage_logs.agg(int_avg("session_duration_minutes").alias("avg_session_minutes"))


def recently_active_users(
    t: Tables, as_of: str | dt.date | None = None, days: int = 30
) -> DataFrame:
    """Distinct users with a session strictly after ``as_of - days``; there is
    no upper bound, so later dates count."""
    return (
        since(t.usage_logs, "activity_date", stale_before(as_of, days), strict=True)
        .select("user_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("active_users_last_30_days"))
    )


def recently_active_users_approx(
    t: Tables,
    as_of: str | dt.date | None = None,
    days: int = 30,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Estimate of :func:`recently_active_users` in one pass with small state.

    HyperLogLog++ sketches are built per task and merged, so the state is a
    few kilobytes whatever the number of users; with a relative standard
    deviation of 1% the estimate is within 5% far beyond any practical
    confidence level.  0 exactly when no row qualifies.
    """
    recent = since(t.usage_logs, "activity_date", stale_before(as_of, days), strict=True)
    return recent.agg(
        F.approx_count_distinct("user_id", rsd=relative_sd)
        .cast("double")
        .alias("approx_active_users")
    )


def total_tickets(t: Tables) -> DataFrame:
    """Number of stored support tickets."""
    return t.support_tickets.agg(F.count(F.lit(1)).alias("total_tickets"))


def tickets_by_status(t: Tables) -> DataFrame:
    """Tickets per stored status value."""
    return t.support_tickets.groupBy("ticket_status").agg(
        F.count(F.lit(1)).alias("ticket_count")
    )


def avg_resolution_days(t: Tables) -> DataFrame:
    """Mean days from creation to resolution, truncated toward zero, over
    tickets with a resolved date whatever their status."""
    return (
        t.support_tickets.where(F.col("resolved_date").isNotNull())
        .select(F.datediff("resolved_date", "created_date").cast("long").alias("_days"))
        .agg(int_avg("_days").alias("avg_resolution_days"))
    )


def cohort_activity(t: Tables) -> DataFrame:
    """Distinct active users per (cohort month, usage month).

    A user's cohort is the month of their earliest subscription start; users
    without subscriptions are left out, and usage months before the cohort
    began are kept.  Usage is first reduced to distinct (user, month) pairs,
    so a very active user contributes one row per month to the join.
    """
    cohorts = t.subscriptions.groupBy("user_id").agg(
        F.trunc(F.min("start_date"), "month").alias("_cohort")
    )
    months = t.usage_logs.select(
        "user_id", F.trunc("activity_date", "month").alias("_active")
    ).distinct()
    return (
        months.join(cohorts, "user_id")
        .groupBy("_cohort", "_active")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .orderBy("_cohort", "_active")
        .select(
            ym("_cohort").alias("cohort_month"),
            ym("_active").alias("activity_month"),
            "active_users",
        )
    )


def cohort_retention(t: Tables) -> DataFrame:
    """Share of each signup cohort that uses the product some months later.

    Cohorts and active users are those of :func:`cohort_activity`, without
    usage from before the cohort's month.  ``cohort_users`` counts everyone
    with a first subscription in that month, active or not.
    """
    sizes = (
        t.subscriptions.groupBy("user_id")
        .agg(F.min("start_date").alias("_began"))
        .where("user_id IS NOT NULL")
        .groupBy(ym("_began").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("cohort_users"))
    )
    number = lambda month: F.substring(month, 1, 4).cast("long") * 12 + F.substring(month, 6, 2).cast("long")
    return (
        cohort_activity(t)
        .where("activity_month >= cohort_month")
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            (number("activity_month") - number("cohort_month")).alias("months_since"),
            "cohort_users",
            "active_users",
            ratio("active_users * 100", "cohort_users").alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def power_users(t: Tables, buckets: int = 5) -> DataFrame:
    """The first ``ceil(m / buckets)`` of the m users with sessions, ordered by
    sessions descending then user id: the top bucket of ``ntile(buckets)``.

    Positions come from blocks of counts and user ids (see
    :mod:`subscope.functions.ordering`) instead of a single-task window, so a
    crowd of users with equal counts is spread over many tasks.
    """
    sessions = t.usage_logs.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    ordered = with_global_position(sessions, "sessions", "user_id")
    top = F.expr(f"(_total + {buckets - 1}) div {buckets}")
    return ordered.where(F.col("_pos") <= top).select("user_id", "sessions")


def user_time_rank(t: Tables) -> DataFrame:
    """Every user with sessions ranked by total minutes: ``1 +`` the number of
    users with a strictly larger total.  Ties share a rank and leave gaps;
    users whose minutes are all null rank after everyone, together.

    Users are folded into a histogram of distinct totals; a distributed
    prefix sum over it gives each total's rank, which is joined back on the
    total (null-safe).  AQE broadcasts the histogram when it is small and
    splits a hot total otherwise.
    """
    totals = vw_user_engagement(t).select("user_id", "total_minutes")
    hist = totals.groupBy("total_minutes").agg(F.count(F.lit(1)).alias("_n"))
    ranks = with_prefix_sum(hist, "total_minutes", "_n").select(
        F.col("total_minutes").alias("_score"), (F.col("_before") + 1).alias("user_rank")
    )
    return totals.join(
        ranks, totals["total_minutes"].eqNullSafe(ranks["_score"])
    ).select("user_id", "total_minutes", F.col("user_rank").cast("long"))


def usage_drop(t: Tables, factor: float = 0.5) -> DataFrame:
    """User-months whose minutes are strictly below ``factor`` times the
    user's previous month with usage (not necessarily the calendar month
    before).

    Usage is summed per (user, month) first, so each window partition holds
    one row per month of one user, however many sessions that user has.
    """
    monthly = t.usage_logs.groupBy(
        "user_id", F.trunc("activity_date", "month").alias("_m")
    ).agg(F.sum("session_duration_minutes").alias("usage_time"))
    prev = Window.partitionBy("user_id").orderBy("_m")
    return (
        monthly.withColumn("prev_usage", F.lag("usage_time").over(prev))
        .where(F.col("usage_time") < F.col("prev_usage") * F.lit(Decimal(str(factor))))
        .select("user_id", ym("_m").alias("month"), "usage_time", "prev_usage")
    )


def engaged_without_subscription(t: Tables, more_than: int = 10) -> DataFrame:
    """Users with more than ``more_than`` sessions and no ``Active``
    subscription: a conversion target list."""
    active = vw_active_subscriptions(t).select("user_id").distinct()
    return (
        vw_user_engagement(t)
        .where(F.col("total_sessions") > more_than)
        .join(active, "user_id", "left_anti")
        .select("user_id", "total_sessions", "total_minutes")
    )


def monthly_active_users(t: Tables) -> DataFrame:
    """Distinct users with a session in each ``yyyy-MM`` month, in month
    order (users need not exist in users).  Distinct (user, month) pairs are
    formed first, so a very active user is one row per month."""
    return (
        t.usage_logs.select("user_id", F.trunc("activity_date", "month").alias("_m"))
        .distinct()
        .groupBy("_m")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .orderBy("_m")
        .select(ym("_m").alias("month"), "active_users")
    )


def ticket_stats_by_issue_type(t: Tables) -> DataFrame:
    """Per stored issue type: tickets, tickets with a resolved date, and the
    truncated mean days to resolve over those (null when none is
    resolved).  A null issue type is one group."""
    days = F.datediff("resolved_date", "created_date").cast("long")
    return (
        t.support_tickets.select("issue_type", days.alias("_days"))
        .groupBy("issue_type")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count("_days").alias("resolved_tickets"),
            int_avg("_days").alias("avg_resolution_days"),
        )
    )
