"""Churn reports.

Churn has two sources that can disagree: the subscription's status
(``Cancelled``) and cancellation records, which can repeat for one
subscription.  Status-based reports say so; record-based reports count every
record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import as_of_date, ratio, stale_before, ym
from subscope.model import Tables
from subscope.operators.views import ACTIVE, plans_dim, vw_churn_details

CANCELLED = "Cancelled"


def churned_subscription_count(t: Tables) -> DataFrame:
    """Subscriptions whose status is exactly ``Cancelled`` (expired and paused
    ones are not churn)."""
    return t.subscriptions.agg(
        F.count_if(F.col("subscription_status") == CANCELLED).alias("churned_subscriptions")
    )


def churn_rate(t: Tables) -> DataFrame:
    """Cancelled subscriptions as an exact percentage of all subscriptions,
    ``decimal(5,2)``; null on an empty table."""
    return t.subscriptions.agg(
        F.count_if(F.col("subscription_status") == CANCELLED).alias("_c"),
        F.count(F.lit(1)).alias("_n"),
    ).select(ratio("100 * _c", "_n").alias("churn_rate_percentage"))


def churn_by_reason(t: Tables) -> DataFrame:
    """Cancellation records per stored reason, most first; every record
    counts, whatever its subscription."""
    return (
        t.cancellations.groupBy("cancellation_reason")
        .agg(F.count(F.lit(1)).alias("churn_count"))
        .orderBy(F.desc("churn_count"))
    )


def churn_reason_counts(t: Tables) -> DataFrame:
    """Cancellation records per reason over records whose subscription exists
    (the churn-details view), most first."""
    return (
        vw_churn_details(t)
        .groupBy("cancellation_reason")
        .agg(F.count(F.lit(1)).alias("churn_count"))
        .orderBy(F.desc("churn_count"))
    )


def churn_trend(t: Tables) -> DataFrame:
    """Cancellation records per ``yyyy-MM`` month, in month order."""
    return (
        t.cancellations.groupBy(F.trunc("cancellation_date", "month").alias("_m"))
        .agg(F.count(F.lit(1)).alias("churned_subscriptions"))
        .orderBy("_m")
        .select(ym("_m").alias("month"), "churned_subscriptions")
    )


def avg_days_to_churn(t: Tables) -> DataFrame:
    """Mean days from subscription start to each cancellation record,
    truncated toward zero; records before the start count negatively.

    Records are first folded per subscription into a count and a sum of
    day numbers, since the sum over a subscription's records of
    ``cancel - start`` is ``sum(cancel) - count * start``.
    """
    per_sub = t.cancellations.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.unix_date("cancellation_date").cast("long")).alias("_days"),
    )
    subs = t.subscriptions.select("subscription_id", "start_date")
    return (
        per_sub.join(subs, "subscription_id")
        .select(
            "_n",
            (F.col("_days") - F.col("_n") * F.unix_date("start_date").cast("long")).alias(
                "_span"
            ),
        )
        .agg(F.sum("_span").alias("_s"), F.sum("_n").alias("_c"))
        .select(F.expr("_s div _c").alias("avg_days_to_churn"))
    )


def plan_retention(t: Tables) -> DataFrame:
    """Share of each existing plan's subscriptions that are exactly
    ``Active``, an exact percentage with two decimals."""
    per_plan = t.subscriptions.groupBy("plan_id").agg(
        F.count_if(F.col("subscription_status") == ACTIVE).alias("_a"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_plan.join(plans_dim(t), "plan_id").select(
        "plan_name", ratio("100 * _a", "_n").alias("retention_rate_pct")
    )


def last_activity(t: Tables) -> DataFrame:
    """Greatest activity date per user id in usage_logs."""
    return t.usage_logs.groupBy("user_id").agg(F.max("activity_date").alias("last_used"))


def dormant_users(
    t: Tables,
    as_of: str | dt.date | None = None,
    days: int = 60,
    include_never_active: bool = False,
) -> DataFrame:
    """Users whose last session is ``days`` or more before ``as_of``.

    Users with no usage at all are left out unless ``include_never_active``,
    in which case they appear with a null ``last_used``.
    """
    users = t.users.select("user_id", "status")
    cutoff = stale_before(as_of, days)
    if include_never_active:
        joined = users.join(last_activity(t), "user_id", "left")
        keep = F.col("last_used").isNull() | (F.col("last_used") <= cutoff)
    else:
        joined = users.join(last_activity(t), "user_id")
        keep = F.col("last_used") <= cutoff
    return joined.where(keep).select("user_id", "status", "last_used")


def idle_subscriptions(
    t: Tables,
    as_of: str | dt.date | None = None,
    days: int = 90,
    include_never_active: bool = False,
) -> DataFrame:
    """Subscriptions of any status whose existing owner's last session is
    ``days`` or more before ``as_of`` (owners without usage only with
    ``include_never_active``)."""
    owners = dormant_users(t, as_of, days, include_never_active).select("user_id")
    return t.subscriptions.join(owners, "user_id", "left_semi").select("subscription_id")


def ticket_before_cancellation(t: Tables) -> DataFrame:
    """Subscriptions with a cancellation record dated strictly after some
    support ticket of the subscription's user.

    Comparing the user's first ticket with the subscription's last
    cancellation answers "is any ticket before any record" without pairing
    every ticket with every record.
    """
    last_cancel = t.cancellations.groupBy("subscription_id").agg(
        F.max("cancellation_date").alias("_last_cancel")
    )
    first_ticket = t.support_tickets.groupBy("user_id").agg(
        F.min("created_date").alias("_first_ticket")
    )
    subs = t.subscriptions.select("subscription_id", "user_id")
    return (
        subs.join(last_cancel, "subscription_id")
        .join(first_ticket, "user_id")
        .where(F.col("_first_ticket") < F.col("_last_cancel"))
        .select("subscription_id")
    )


def top_cancellation_reason_per_plan(t: Tables) -> DataFrame:
    """The most frequent cancellation reason of each existing plan, with all
    tied reasons; records whose subscription or plan is missing are left
    out."""
    subs = t.subscriptions.select("subscription_id", "plan_id")
    counts = (
        t.cancellations.groupBy("subscription_id", "cancellation_reason")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(subs, "subscription_id")
        .join(plans_dim(t), "plan_id")
        .groupBy("plan_name", "cancellation_reason")
        .agg(F.sum("_n").alias("cnt"))
    )
    by_plan = Window.partitionBy("plan_name").orderBy(F.desc("cnt"))
    return (
        counts.withColumn("rnk", F.rank().over(by_plan).cast("long"))
        .where(F.col("rnk") == 1)
        .select("plan_name", "cancellation_reason", "cnt", "rnk")
    )


def churn_rate_by_channel(t: Tables) -> DataFrame:
    """Per stored acquisition channel of existing users: subscriptions,
    subscriptions whose status is exactly ``Cancelled``, and the cancelled
    share as an exact percentage with two decimals.  Subscriptions are
    folded per user before the join to users; a null channel is one group."""
    per_user = t.subscriptions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("subscription_status") == CANCELLED).alias("_c"),
    )
    users = t.users.select("user_id", "acquisition_channel")
    return (
        per_user.join(users, "user_id")
        .groupBy("acquisition_channel")
        .agg(F.sum("_n").alias("subscriptions"), F.sum("_c").alias("cancelled"))
        .select(
            "acquisition_channel",
            "subscriptions",
            "cancelled",
            ratio("100 * cancelled", "subscriptions").alias("churn_rate_percentage"),
        )
    )


def subscription_survival(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """Share of each plan's subscriptions not yet cancelled at each age in days.

    The Kaplan-Meier estimate: at every age at which some are cancelled, the
    share so far shrinks by the part of those still observed that goes.
    Subscriptions that run on at ``as_of`` or end without a cancellation count
    until then and leave without lowering the share.

    Subscriptions are folded to one row per plan and age before ages are ordered.
    """
    today = as_of_date(as_of)
    ended = F.coalesce(F.col("end_date") <= today, F.lit(False))
    ages = (
        t.subscriptions.where(F.col("start_date") <= today)
        .where("end_date IS NULL OR end_date >= start_date")
        .groupBy("plan_id", F.datediff(F.when(ended, F.col("end_date")).otherwise(today), "start_date").cast("long").alias("days"))
        .agg(F.count(F.lit(1)).alias("left"), F.count_if(ended & (F.col("subscription_status") == CANCELLED)).alias("churned"))
    )
    by_age = Window.partitionBy("plan_id").orderBy("days")
    staying = 1 - F.col("churned") / F.col("at_risk")
    return (
        ages.withColumn("at_risk", F.sum("left").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
        .where("churned > 0")
        .select("plan_id", "days", "at_risk", "churned", F.product(staying).over(by_age).alias("survival"))
    )
