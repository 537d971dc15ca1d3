"""Plan movement reports: change labels, upgrade paths, expansion against
contraction, repeated upgrades, latest plan and downgrades after upgrades.

Labels are taken as stored: an ``Upgrade`` to a cheaper plan stays an
upgrade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.model import Tables
from subscope.operators.views import plans_dim

UPGRADE = "Upgrade"
DOWNGRADE = "Downgrade"


def plan_change_counts(t: Tables) -> DataFrame:
    """Plan changes per stored label."""
    return t.plan_changes.groupBy("change_type").agg(
        F.count(F.lit(1)).alias("total_changes")
    )


def upgrade_paths(t: Tables) -> DataFrame:
    """Every (old plan, new plan) pair among changes labelled exactly
    ``Upgrade``, most frequent first; same-plan and cheaper moves included."""
    return (
        t.plan_changes.where(F.col("change_type") == UPGRADE)
        .groupBy("old_plan_id", "new_plan_id")
        .agg(F.count(F.lit(1)).alias("change_count"))
        .orderBy(F.desc("change_count"))
    )


def expansion_contraction(t: Tables) -> DataFrame:
    """Net list-price change (new price minus old price) per stored label,
    over changes whose old and new plan both exist."""
    old = plans_dim(t).select(
        F.col("plan_id").alias("old_plan_id"), F.col("price").alias("_old_price")
    )
    new = plans_dim(t).select(
        F.col("plan_id").alias("new_plan_id"), F.col("price").alias("_new_price")
    )
    return (
        t.plan_changes.join(old, "old_plan_id")
        .join(new, "new_plan_id")
        .groupBy("change_type")
        .agg(F.sum(F.col("_new_price") - F.col("_old_price")).alias("revenue_change"))
    )


def repeat_upgrades(t: Tables, more_than: int = 1) -> DataFrame:
    """Subscriptions with more than ``more_than`` changes labelled exactly
    ``Upgrade``."""
    return (
        t.plan_changes.where(F.col("change_type") == UPGRADE)
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("upgrade_count"))
        .where(F.col("upgrade_count") > more_than)
    )


def latest_plan(t: Tables) -> DataFrame:
    """Target plan of each subscription's newest change (latest date, then the
    greatest change id).

    ``max_by`` is an ordinary aggregate, so it is combined map-side: a
    subscription with very many changes never lands whole in one task the way
    a ``row_number`` window would put it.
    """
    return t.plan_changes.groupBy("subscription_id").agg(
        F.max_by("new_plan_id", F.struct("change_date", "change_id")).alias("latest_plan")
    )


def downgrade_after_upgrade(t: Tables) -> DataFrame:
    """Subscriptions with a ``Downgrade`` dated strictly after some
    ``Upgrade``; they need not be adjacent.

    The latest downgrade is compared with the earliest upgrade in one
    aggregate, replacing a self-join of every change pair.
    """
    return (
        t.plan_changes.groupBy("subscription_id")
        .agg(
            F.min(F.when(F.col("change_type") == UPGRADE, F.col("change_date"))).alias("_up"),
            F.max(F.when(F.col("change_type") == DOWNGRADE, F.col("change_date"))).alias(
                "_down"
            ),
        )
        .where(F.col("_down") > F.col("_up"))
        .select("subscription_id")
    )
