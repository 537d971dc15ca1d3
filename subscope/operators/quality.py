"""Data-quality checks and the foreign-key relationship profile.

Each check is defined twice over: ``*_rows`` returns the offending rows (or
groups) so they can be inspected or exported, and ``dq_*`` counts them in a
one-row DataFrame.  :func:`quality_report` runs all twelve as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.model import FOREIGN_KEYS, PRIMARY_KEYS, Tables
from subscope.operators.accounts import INACTIVE
from subscope.operators.churn import CANCELLED
from subscope.operators.views import ACTIVE, SUCCESS


def orphan_subscriptions_rows(t: Tables) -> DataFrame:
    return t.subscriptions.join(t.users.select("user_id"), "user_id", "left_anti")


def orphan_payments_rows(t: Tables) -> DataFrame:
    subs = t.subscriptions.select("subscription_id")
    return t.payments.join(subs, "subscription_id", "left_anti")


def invalid_subscription_dates_rows(t: Tables) -> DataFrame:
    return t.subscriptions.where(F.col("end_date") < F.col("start_date"))


def early_payments_rows(t: Tables) -> DataFrame:
    subs = t.subscriptions.select("subscription_id", "start_date")
    return t.payments.join(subs, "subscription_id").where(
        F.col("payment_date") < F.col("start_date")
    )


def missing_cancellations_rows(t: Tables) -> DataFrame:
    records = t.cancellations.select("subscription_id").distinct()
    return t.subscriptions.where(F.col("subscription_status") == CANCELLED).join(
        records, "subscription_id", "left_anti"
    )


def invalid_cancellation_status_rows(t: Tables) -> DataFrame:
    not_cancelled = t.subscriptions.where(
        ~F.col("subscription_status").eqNullSafe(F.lit(CANCELLED))
    ).select("subscription_id")
    return t.cancellations.join(not_cancelled, "subscription_id", "left_semi")


def zero_amount_success_payments_rows(t: Tables) -> DataFrame:
    return t.payments.where((F.col("payment_status") == SUCCESS) & (F.col("amount") == 0))


def negative_payments_rows(t: Tables) -> DataFrame:
    return t.payments.where(F.col("amount") < 0)


def duplicate_payment_groups_rows(t: Tables) -> DataFrame:
    return (
        t.payments.groupBy("subscription_id", "payment_date", "amount")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def inactive_users_with_usage_rows(t: Tables) -> DataFrame:
    # Distinct ids first: a user with a huge share of sessions becomes one
    # row before the join instead of one skewed join partition.
    return t.users.where(F.col("status") == INACTIVE).join(
        t.usage_logs.select("user_id").distinct(), "user_id", "left_semi"
    )


def active_users_without_subscription_rows(t: Tables) -> DataFrame:
    return t.users.where(F.col("status") == ACTIVE).join(
        t.subscriptions.select("user_id").distinct(), "user_id", "left_anti"
    )


def invalid_plan_changes_rows(t: Tables) -> DataFrame:
    return t.plan_changes.where(F.col("old_plan_id") == F.col("new_plan_id"))


def _early_payment_count(t: Tables) -> DataFrame:
    """Count of early payments with payments folded per (subscription, date)
    first, so a subscription with a huge share of payments joins as a few
    rows."""
    subs = t.subscriptions.select("subscription_id", "start_date")
    return (
        t.payments.groupBy("subscription_id", "payment_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(subs, "subscription_id")
        .where(F.col("payment_date") < F.col("start_date"))
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("early_payments"))
    )


def _orphan_payment_count(t: Tables) -> DataFrame:
    """Count of orphan payments with payments folded per subscription first."""
    subs = t.subscriptions.select("subscription_id")
    return (
        t.payments.groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(subs, "subscription_id", "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_payments"))
    )


def _count(rows: DataFrame, name: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias(name))


def dq_orphan_subscriptions(t: Tables) -> DataFrame:
    """Subscriptions whose user does not exist."""
    return _count(orphan_subscriptions_rows(t), "orphan_subscriptions")


def dq_orphan_payments(t: Tables) -> DataFrame:
    """Payments (every stored row) whose subscription does not exist."""
    return _orphan_payment_count(t)


def dq_invalid_subscription_dates(t: Tables) -> DataFrame:
    """Subscriptions that end strictly before they start."""
    return _count(invalid_subscription_dates_rows(t), "invalid_subscription_dates")


def dq_early_payments(t: Tables) -> DataFrame:
    """Payments of any status dated before their existing subscription starts."""
    return _early_payment_count(t)


def dq_missing_cancellations(t: Tables) -> DataFrame:
    """``Cancelled`` subscriptions without a cancellation record."""
    return _count(missing_cancellations_rows(t), "missing_cancellations")


def dq_invalid_cancellation_status(t: Tables) -> DataFrame:
    """Cancellation records whose existing subscription is not exactly
    ``Cancelled``."""
    return _count(invalid_cancellation_status_rows(t), "invalid_cancellation_status")


def dq_zero_amount_success_payments(t: Tables) -> DataFrame:
    """Successful payments of zero."""
    return _count(zero_amount_success_payments_rows(t), "zero_amount_success_payments")


def dq_negative_payments(t: Tables) -> DataFrame:
    """Payments of any status below zero."""
    return _count(negative_payments_rows(t), "negative_payments")


def dq_duplicate_payment_groups(t: Tables) -> DataFrame:
    """Groups (not rows) of payments sharing subscription, date and amount."""
    return _count(duplicate_payment_groups_rows(t), "duplicate_payment_groups")


def dq_inactive_users_with_usage(t: Tables) -> DataFrame:
    """``Inactive`` users with any session."""
    return _count(inactive_users_with_usage_rows(t), "inactive_users_with_usage")


def dq_active_users_without_subscription(t: Tables) -> DataFrame:
    """``Active`` users with no subscription of any status."""
    return _count(active_users_without_subscription_rows(t), "active_users_without_subscription")


def dq_invalid_plan_changes(t: Tables) -> DataFrame:
    """Plan changes whose old and new plan are the same."""
    return _count(invalid_plan_changes_rows(t), "invalid_plan_changes")


CHECKS = {
    "orphan_subscriptions": dq_orphan_subscriptions,
    "orphan_payments": dq_orphan_payments,
    "invalid_subscription_dates": dq_invalid_subscription_dates,
    "early_payments": dq_early_payments,
    "missing_cancellations": dq_missing_cancellations,
    "invalid_cancellation_status": dq_invalid_cancellation_status,
    "zero_amount_success_payments": dq_zero_amount_success_payments,
    "negative_payments": dq_negative_payments,
    "duplicate_payment_groups": dq_duplicate_payment_groups,
    "inactive_users_with_usage": dq_inactive_users_with_usage,
    "active_users_without_subscription": dq_active_users_without_subscription,
    "invalid_plan_changes": dq_invalid_plan_changes,
}


def _payment_checks(t: Tables) -> DataFrame:
    """The five payment checks from one pass over payments, as one row.

    Payments are grouped once by (subscription, date, amount); those groups
    are rolled up per (subscription, date), carrying the duplicate-group,
    zero and negative counts along, and joined once to subscriptions for
    orphans and early payments.  One chain means one scan of payments.
    """
    groups = t.payments.groupBy("subscription_id", "payment_date", "amount").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((F.col("payment_status") == SUCCESS) & (F.col("amount") == 0)).alias("_zero"),
    )
    by_day = groups.groupBy("subscription_id", "payment_date").agg(
        F.sum("_n").alias("_n"),
        F.count_if(F.col("_n") > 1).alias("_dup"),
        F.sum("_zero").alias("_zero"),
        F.sum(F.when(F.col("amount") < 0, F.col("_n")).otherwise(0)).alias("_neg"),
    )
    subs = t.subscriptions.select("subscription_id", "start_date", F.lit(True).alias("_exists"))
    return (
        by_day.join(subs, "subscription_id", "left")
        .agg(
            F.sum("_dup").alias("duplicate_payment_groups"),
            F.sum("_zero").alias("zero_amount_success_payments"),
            F.sum("_neg").alias("negative_payments"),
            F.sum(F.when(F.col("_exists").isNull(), F.col("_n"))).alias("orphan_payments"),
            F.sum(F.when(F.col("payment_date") < F.col("start_date"), F.col("_n"))).alias(
                "early_payments"
            ),
        )
        .select(
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in PAYMENT_CHECKS
            ]
        )
    )


PAYMENT_CHECKS = (
    "duplicate_payment_groups",
    "zero_amount_success_payments",
    "negative_payments",
    "orphan_payments",
    "early_payments",
)


def quality_report(t: Tables) -> DataFrame:
    """All twelve checks as one job: (check_name, offending), one row each.

    The five payment checks share one pass over payments (see
    :func:`_payment_checks`), unpivoted into rows; the others are small
    aggregates over the remaining tables.
    """
    payments = _payment_checks(t).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.col(c).alias("offending"))
                    for c in PAYMENT_CHECKS
                ]
            )
        ).alias("_c")
    ).select("_c.check_name", "_c.offending")
    parts = [payments]
    for name, check in CHECKS.items():
        if name not in PAYMENT_CHECKS:
            parts.append(
                check(t).select(F.lit(name).alias("check_name"), F.col(name).alias("offending"))
            )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def relationship_profile(t: Tables) -> DataFrame:
    """Size, orphans and skew of each of the seven declared foreign keys.

    Per link: child rows, child rows whose key has no parent, and the largest
    number of child rows sharing one key that has a parent.  Children are
    folded to one row per key value before the join, so a hot key is one row.
    """
    parts = []
    for child, column, parent, _reason in FOREIGN_KEYS:
        key = PRIMARY_KEYS[parent]
        fanout = t.table(child).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        parents = t.table(parent).select(F.col(key).alias(column), F.lit(True).alias("_has"))
        part = (
            fanout.join(parents, column, "left")
            .agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("_has").isNull(), F.col("_n"))), F.lit(0)).alias(
                    "orphan_rows"
                ),
                F.coalesce(F.max(F.when(F.col("_has"), F.col("_n"))), F.lit(0)).alias(
                    "max_fanout"
                ),
            )
            .select(
                F.lit(child).alias("child_table"),
                F.lit(parent).alias("parent_table"),
                F.col("child_rows").cast("long"),
                F.col("orphan_rows").cast("long"),
                F.col("max_fanout").cast("long"),
            )
        )
        parts.append(part)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
