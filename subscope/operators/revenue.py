"""Revenue and payment reports: totals, per plan, per month, per country,
per customer, growth, ARPU and the billing-table tuning queries.

Every report that joins payments to subscriptions first folds successful
payments to one row per subscription (:func:`paid_by_subscription`), so the
joins move at most one row per subscription whatever the payment volume or
skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import ratio, ym
from subscope.functions.exprs import since
from subscope.model import Tables
from subscope.operators.views import (
    SUCCESS,
    monthly_paid,
    paid_by_subscription,
    paid_by_user,
    plans_dim,
    vw_country_revenue,
    vw_successful_payments,
)


def total_revenue(t: Tables) -> DataFrame:
    """Sum of all successful payment amounts; refunds are ignored, not
    subtracted.  Null when there is no successful payment."""
    return vw_successful_payments(t).agg(F.sum("amount").alias("total_revenue"))


def revenue_by_plan(t: Tables) -> DataFrame:
    """Successful revenue per plan named on the subscription row, largest first.

    Payments of missing subscriptions and subscriptions on a missing plan are
    left out; plan changes play no part.
    """
    subs = t.subscriptions.select("subscription_id", "plan_id")
    return (
        paid_by_subscription(t)
        .join(subs, "subscription_id")
        .join(plans_dim(t), "plan_id")
        .groupBy("plan_name")
        .agg(F.sum("_revenue").alias("revenue"))
        .orderBy(F.desc("revenue"))
    )


def monthly_revenue_trend(t: Tables) -> DataFrame:
    """Successful revenue per ``yyyy-MM`` month in month order; empty months
    are absent."""
    return monthly_paid(t).orderBy("_month").select(
        ym("_month").alias("revenue_month"), F.col("_revenue").alias("monthly_revenue")
    )


def net_revenue_by_month(t: Tables) -> DataFrame:
    """Successful minus refunded amounts per ``yyyy-MM`` month, in month order.

    Refunds are stored with either sign, so their absolute amounts count, in
    the month of their own date.
    """
    amount = {
        SUCCESS: F.col("amount"),
        "Refunded": F.abs("amount"),
    }
    total = {
        status: F.coalesce(F.sum(F.when(F.col("payment_status") == status, value)), F.lit(0))
        for status, value in amount.items()
    }
    return (
        t.payments.where(F.col("payment_status").isin(*amount))
        .groupBy(F.trunc("payment_date", "month").alias("_month"))
        .agg(total[SUCCESS].alias("gross_revenue"), total["Refunded"].alias("refunded_amount"))
        .orderBy("_month")
        .select(
            ym("_month").alias("revenue_month"),
            "gross_revenue",
            "refunded_amount",
            (F.col("gross_revenue") - F.col("refunded_amount")).alias("net_revenue"),
        )
    )


def mrr(t: Tables) -> DataFrame:
    """Monthly recurring revenue as cash collected: the rows of
    :func:`monthly_revenue_trend` as (month, mrr).  List prices and billing
    cycles play no part."""
    return monthly_paid(t).orderBy("_month").select(
        ym("_month").alias("month"), F.col("_revenue").alias("mrr")
    )


def mrr_growth(t: Tables) -> DataFrame:
    """Month-over-month change and growth of :func:`mrr`.

    The previous row is the previous month present, not necessarily the
    adjacent calendar month.  Growth is an exact percentage with two decimals,
    null on the first row and after a month of zero.  The window is global
    but runs over one row per calendar month, a set bounded by the calendar.
    """
    prev = Window.orderBy("_month")
    return (
        monthly_paid(t)
        .withColumn("_prev", F.lag("_revenue").over(prev))
        .select(
            "_month",
            ym("_month").alias("month"),
            F.col("_revenue").alias("mrr"),
            (F.col("_revenue") - F.col("_prev")).alias("mom_change"),
            ratio("100 * (_revenue - _prev)", "_prev", 10, 2).alias("mom_growth_pct"),
        )
        .orderBy("_month")
        .drop("_month")
    )


def revenue_by_country(t: Tables) -> DataFrame:
    """Successful revenue per payer country, largest first (null is one
    country; spellings are compared exactly)."""
    return vw_country_revenue(t).orderBy(F.desc("revenue"))


def country_revenue_unsorted(t: Tables) -> DataFrame:
    """Successful revenue per payer country from the payments, subscriptions
    and users join, in no particular order: the headline timing query."""
    return vw_country_revenue(t)


def customer_lifetime_value(t: Tables) -> DataFrame:
    """Successful revenue to date per paying user, largest first.

    Past revenue only, with no projection; payments whose subscription or
    user does not exist are left out, and users who never paid are absent.
    """
    users = t.users.select("user_id")
    return (
        paid_by_user(t)
        .join(users, "user_id", "left_semi")
        .select("user_id", F.col("_revenue").alias("lifetime_value"))
        .orderBy(F.desc("lifetime_value"))
    )


def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` users with the most successful revenue, ties broken by the
    smaller user id.  Spark keeps a top ``n`` per task and merges them."""
    return (
        customer_lifetime_value(t)
        .select("user_id", F.col("lifetime_value").alias("total_spent"))
        .orderBy(F.desc("total_spent"), F.asc("user_id"))
        .limit(n)
    )


def arpu(t: Tables) -> DataFrame:
    """Successful revenue per distinct paying user, exact to two decimals.

    Users are the owners of matched subscriptions (they need not exist in
    users); a user whose only payment is 0 counts.  Null when nothing matches.
    """
    per_user = paid_by_user(t)
    return per_user.agg(
        F.sum("_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_users")
    ).select(ratio("_revenue", "_users", 10, 2).alias("arpu"))


def first_payment_date(t: Tables) -> DataFrame:
    """Each user's earliest successful payment date (subscription and user
    must exist), even if it lies before the subscription's start."""
    subs = t.subscriptions.select("subscription_id", "user_id")
    users = t.users.select("user_id")
    return (
        vw_successful_payments(t)
        .groupBy("subscription_id")
        .agg(F.min("payment_date").alias("_first"))
        .join(subs, "subscription_id")
        .groupBy("user_id")
        .agg(F.min("_first").alias("first_payment_date"))
        .join(users, "user_id", "left_semi")
    )


def few_paid_months(t: Tables, fewer_than: int = 3) -> DataFrame:
    """Subscriptions paid in fewer than ``fewer_than`` distinct calendar months.

    Only subscriptions with a successful payment appear; gaps between months
    are not examined.  Distinct (subscription, month) pairs are formed first,
    so a subscription with very many payments becomes a handful of rows.
    """
    return (
        vw_successful_payments(t)
        .select("subscription_id", F.trunc("payment_date", "month").alias("_m"))
        .distinct()
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("paid_months"))
        .where(F.col("paid_months") < fewer_than)
    )


def failed_only_subscriptions(t: Tables) -> DataFrame:
    """Subscriptions with payment attempts but none whose status is exactly
    ``Success`` (refund-only subscriptions qualify)."""
    subs = t.subscriptions.select("subscription_id")
    return (
        t.payments.groupBy("subscription_id")
        .agg(F.count_if(F.col("payment_status") == SUCCESS).alias("_paid"))
        .where(F.col("_paid") == 0)
        .join(subs, "subscription_id", "left_semi")
        .select("subscription_id")
    )


def unpaid_users(t: Tables, strict: bool = False) -> DataFrame:
    """Users with no subscription, or with an unpaid subscription.

    A subscription is paid when it has a payment with status exactly
    ``Success``.  By default a paying user who also holds one unpaid
    subscription is included; with ``strict=True`` only users none of whose
    subscriptions is paid (including users without subscriptions) are.
    """
    paid_subs = (
        t.payments.where(F.col("payment_status") == SUCCESS)
        .select("subscription_id")
        .distinct()
        .withColumn("_paid", F.lit(1))
    )
    per_user = (
        t.subscriptions.select("subscription_id", "user_id")
        .join(paid_subs, "subscription_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_subs"),
            F.count("_paid").alias("_paid_subs"),
        )
    )
    users = t.users.select("user_id").join(per_user, "user_id", "left")
    if strict:
        keep = F.col("_subs").isNull() | (F.col("_paid_subs") == 0)
    else:
        keep = F.col("_subs").isNull() | (F.col("_paid_subs") < F.col("_subs"))
    return users.where(keep).select("user_id")


def payments_per_subscription(t: Tables) -> DataFrame:
    """Successful payments per subscription id, most first (the id need not
    exist)."""
    return (
        vw_successful_payments(t)
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("payment_count"))
        .orderBy(F.desc("payment_count"))
    )


def recent_payment_trend(t: Tables, months: int = 6) -> DataFrame:
    """Payment attempts of any status per month, from ``months`` calendar
    months before the newest payment (clamped to the month's last day) on.

    The cut-off is an uncorrelated scalar subquery, so it is computed once
    and, on a month-partitioned table, prunes partitions.
    """
    cutoff = t.payments.agg(F.add_months(F.max("payment_date"), -months)).scalar()
    return (
        since(t.payments, "payment_date", cutoff)
        .groupBy(F.trunc("payment_date", "month").alias("_m"))
        .agg(F.count(F.lit(1)).alias("total_payments"))
        .orderBy("_m")
        .select(ym("_m").alias("payment_month"), "total_payments")
    )


def plan_revenue_contribution(t: Tables) -> DataFrame:
    """Successful revenue per plan over subscriptions whose user and plan both
    exist (the payments view matched to the user-subscription-plan view),
    largest first."""
    subs = t.subscriptions.select("subscription_id", "user_id", "plan_id")
    users = t.users.select("user_id")
    return (
        paid_by_subscription(t)
        .join(subs, "subscription_id")
        .join(users, "user_id", "left_semi")
        .join(plans_dim(t), "plan_id")
        .groupBy("plan_name")
        .agg(F.sum("_revenue").alias("revenue"))
        .orderBy(F.desc("revenue"))
    )


def top_countries(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` countries with the most successful revenue, ties broken by
    country with null first."""
    return (
        vw_country_revenue(t)
        .orderBy(F.desc("revenue"), F.asc_nulls_first("country"))
        .limit(n)
    )


def revenue_by_acquisition_channel(t: Tables) -> DataFrame:
    """Successful revenue per stored acquisition channel of the paying user,
    largest first; payments whose subscription or user is missing are left
    out, and a null channel is one group.  Which channels bring paying
    customers, not just sign-ups."""
    users = t.users.select("user_id", "acquisition_channel")
    return (
        paid_by_user(t)
        .join(users, "user_id")
        .groupBy("acquisition_channel")
        .agg(F.sum("_revenue").alias("revenue"))
        .orderBy(F.desc("revenue"))
    )


def revenue_by_payment_method(t: Tables) -> DataFrame:
    """Successful payments and revenue per stored payment method, largest
    first; orphan payments count and a null method is one group.  Shows
    which billing rails carry the money."""
    return (
        t.payments.where(F.col("payment_status") == SUCCESS)
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
        .orderBy(F.desc("revenue"))
    )
