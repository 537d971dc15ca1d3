"""Account and subscription reports: head counts, statuses, countries,
subscription lifetimes and plan popularity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import as_of_date, int_avg
from subscope.model import Tables
from subscope.operators.views import ACTIVE, plans_dim, vw_active_subscriptions

INACTIVE = "Inactive"


def total_users(t: Tables) -> DataFrame:
    """Number of stored user accounts."""
    return t.users.agg(F.count(F.lit(1)).alias("total_users"))


def users_by_status(t: Tables) -> DataFrame:
    """Accounts per stored status value, spellings compared exactly."""
    return t.users.groupBy("status").agg(F.count(F.lit(1)).alias("users_count"))


def users_by_country(t: Tables) -> DataFrame:
    """Accounts per stored country value, most first; null is one country."""
    return (
        t.users.groupBy("country")
        .agg(F.count(F.lit(1)).alias("users_count"))
        .orderBy(F.desc("users_count"))
    )


def active_subscription_count(t: Tables) -> DataFrame:
    """Number of subscriptions whose status is exactly ``Active``."""
    return vw_active_subscriptions(t).agg(F.count(F.lit(1)).alias("active_subscriptions"))


def avg_subscription_days(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """Mean subscription lifetime in whole days, truncated toward zero.

    Open subscriptions (null end date) run to ``as_of``; stored end dates are
    used as they are, so spans can be negative.
    """
    days = F.datediff(F.coalesce("end_date", as_of_date(as_of)), "start_date")
    return t.subscriptions.select(days.cast("long").alias("_days")).agg(
        int_avg("_days").alias("avg_subscription_days")
    )


def inactive_users_with_active_subscription(t: Tables) -> DataFrame:
    """Users whose status is exactly ``Inactive`` and who hold a subscription
    whose status is exactly ``Active``."""
    active = vw_active_subscriptions(t).select("user_id").distinct()
    return (
        t.users.where(F.col("status") == INACTIVE)
        .join(active, "user_id", "left_semi")
        .select("user_id")
    )


def multi_subscription_users(t: Tables) -> DataFrame:
    """Users (existing or not) with more than one ``Active`` subscription;
    dates are not compared."""
    return (
        vw_active_subscriptions(t)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("active_subs"))
        .where(F.col("active_subs") > 1)
    )


def subscription_overlap(t: Tables) -> DataFrame:
    """Users with a day on which two or more ``Active`` subscriptions run.

    A subscription runs from its start to its end date, both included, or
    without end.  ``overlapping_subs`` counts those that share a day with
    another, ``peak_subs`` is the largest number on one day and
    ``first_overlap_date`` the earliest day with two.

    A running count sweeps over the days on which something starts or has
    ended; a user's subscriptions are folded by day first, never compared in
    pairs.
    """
    endless = F.lit("9999-12-31").cast("date")
    spans = t.subscriptions.where((F.col("subscription_status") == ACTIVE) & F.expr("end_date IS NULL OR end_date >= start_date"))
    until = F.coalesce("end_date", endless)
    start = F.struct(F.col("start_date").alias("day"), F.lit(1).alias("starts"), F.lit(1).alias("change"), until.alias("until"))
    over = F.struct(F.date_add("end_date", 1).alias("day"), F.lit(0).alias("starts"), F.lit(-1).alias("change"), F.lit(None).cast("date").alias("until"))
    days = (
        spans.select("user_id", F.inline(F.array(start, over)))
        .where("day IS NOT NULL")
        .groupBy("user_id", "day")
        .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"), F.max("until").alias("until"))
    )
    sweep = Window.partitionBy("user_id").orderBy("day")
    counted = days.select(
        "user_id", "day", "starts", "until",
        F.sum("change").over(sweep).alias("running"),
        F.lead("day").over(sweep).alias("next_day"),
        F.lead("starts").over(sweep).alias("next_starts"),
    )
    # One that starts alone still overlaps if the next event is a start that
    # comes no later than its end.
    joined_later = (F.col("running") == 1) & (F.col("starts") == 1) & (F.col("next_starts") > 0) & (F.col("next_day") <= F.col("until"))
    overlapping = F.when(F.col("running") > 1, F.col("starts")).when(joined_later, 1).otherwise(0)
    return (
        counted.groupBy("user_id")
        .agg(
            F.sum(overlapping).alias("overlapping_subs"),
            F.max("running").alias("peak_subs"),
            F.min(F.when(F.col("running") > 1, F.col("day"))).alias("first_overlap_date"),
        )
        .where("peak_subs > 1")
    )


def top_plans_per_country(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` most subscribed plans in each country, keeping ties.

    Subscriptions of any status whose user and plan exist are counted per
    (country, plan).  They are first folded per (user, plan) so the join to
    users moves one row per pair; the ranking window then runs per country
    over at most one row per plan.
    """
    users = t.users.select("user_id", "country")
    counts = (
        t.subscriptions.groupBy("user_id", "plan_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(plans_dim(t), "plan_id")
        .join(users, "user_id")
        .groupBy("country", "plan_name")
        .agg(F.sum("_n").alias("subs_count"))
    )
    by_country = Window.partitionBy("country").orderBy(F.desc("subs_count"))
    return (
        counts.withColumn("rnk", F.rank().over(by_country).cast("long"))
        .where(F.col("rnk") <= n)
        .select("country", "plan_name", "subs_count", "rnk")
    )


def active_subscriptions_by_plan(t: Tables) -> DataFrame:
    """Active subscriptions per existing plan, most first."""
    return (
        vw_active_subscriptions(t)
        .join(plans_dim(t), "plan_id")
        .groupBy("plan_name")
        .agg(F.count(F.lit(1)).alias("active_subscriptions"))
        .orderBy(F.desc("active_subscriptions"))
    )
