"""Key constraints as batch jobs: one row per key, and parents before
children.

Spark's Parquet tables do not enforce primary or foreign keys, so the checks
are DataFrame jobs whose output says, for every stored row, whether it is
kept and why not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.model import FOREIGN_KEYS, PRIMARY_KEYS, Tables

DUPLICATE_KEY = "duplicate_key"


def with_row_identity(scan: DataFrame, name: str = "_row_id") -> DataFrame:
    """Tag each stored row of a Parquet scan with its (file, row index).

    The tag is a property of the stored data, not of the task that reads it,
    so it is the same on every read and after any retry; byte-identical
    copies of a row still get different tags.  ``scan`` must be a file scan
    (the hidden ``_metadata`` column is taken from it).
    """
    return scan.withColumn(
        name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    )


def enforce_primary_key(
    df: DataFrame,
    key: str,
    row_id: str,
    order: list[str] | None = None,
) -> DataFrame:
    """Keep one row per ``key`` and mark every other occurrence.

    Returns all input rows (every occurrence) with ``reject_reason`` null on
    the kept row and ``duplicate_key`` on the others.  The kept row is the
    smallest by ``order`` (default: the remaining columns in schema order,
    nulls first), then by ``row_id``, a column that is unique per stored row.

    Keys that occur once are found by their count and need no comparison.  Only
    rows of repeated keys are compared, by a ``min`` per key that every task
    takes before the shuffle; the choice is then joined back by key.  A null key
    is a key like any other.
    """
    if order is None:
        order = [c for c in df.columns if c not in (key, row_id)]
    repeated = df.groupBy(key).count().where("count > 1").select(F.col(key).alias("_k"))
    kept = (
        df.join(repeated, F.col(key).eqNullSafe(F.col("_k")), "left_semi")
        .groupBy(F.col(key).alias("_k"))
        .agg(F.min(F.struct(*order, row_id)).alias("_kept"))
        .select("_k", F.col(f"_kept.{row_id}").alias("_kept_id"))
    )
    marked = df.join(kept, df[key].eqNullSafe(kept["_k"]), "left")
    return marked.select(
        *[df[c] for c in df.columns],
        F.when(F.col("_kept_id") != F.col(row_id), F.lit(DUPLICATE_KEY)).alias("reject_reason"),
    )


def accepted_subscriptions(subscriptions: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriptions whose user and plan both exist."""
    return subscriptions.join(users.select("user_id"), "user_id", "left_semi").join(
        plans.select("plan_id"), "plan_id", "left_semi"
    )


def without_parent(child: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Rows of ``child`` whose ``column`` names none of ``parents`` (the one
    column of that name), nulls included.

    The keys that have no parent are found among the child's distinct keys, so
    a key with a third of the rows is one row per task.  The rows are then
    picked by that list, which Spark broadcasts if it is small.
    """
    keys = child.select(column).distinct().join(parents, column, "left_anti")
    missing = keys.select(F.col(column).alias("_missing"))
    return child.join(missing, F.col(column).eqNullSafe(F.col("_missing")), "left_semi")


def enforce_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose declared parent is missing, for all seven links.

    Children of subscriptions are checked against accepted subscriptions
    (those whose user and plan exist), so a subscription on a missing plan
    also rejects its payments, cancellations and plan changes.  Returns
    (child_table, child_id, reject_reason), one row per rejected stored row;
    accepted rows do not appear.  A subscription without user and plan counts
    as ``missing_user``.
    """
    users = t.users.select("user_id")
    no_user = without_parent(t.subscriptions, "user_id", users)
    no_plan = without_parent(t.subscriptions, "plan_id", t.plans.select("plan_id")).join(users, "user_id", "left_semi")
    parents = {"users": users, "subscriptions": accepted_subscriptions(t.subscriptions, t.users, t.plans).select("subscription_id")}
    rejected = [("subscriptions", no_user, "missing_user"), ("subscriptions", no_plan, "missing_plan")]
    for child, column, parent, reason in FOREIGN_KEYS:
        if child != "subscriptions":
            rejected.append((child, without_parent(t.table(child), column, parents[parent]), reason))
    parts = [
        rows.select(F.lit(child).alias("child_table"), F.col(PRIMARY_KEYS[child]).alias("child_id"), F.lit(reason).alias("reject_reason"))
        for child, rows, reason in rejected
    ]
    return reduce(DataFrame.unionByName, parts)
