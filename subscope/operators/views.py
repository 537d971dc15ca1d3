"""The eight reusable views, as DataFrame functions and as named SQL views.

Each function returns a lazy DataFrame; :func:`register_views` also registers
them as temporary views so SQL users can query them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions import ym
from subscope.model import SCHEMAS, Tables, table_path

SUCCESS = "Success"
ACTIVE = "Active"


def plans_dim(t: Tables) -> DataFrame:
    """The plan catalogue's join columns.

    Plans are a price list of a handful of rows.  No broadcast is forced:
    Spark broadcasts a join side whose estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (the plan file is a few
    kilobytes) and falls back to a sort-merge join beyond it, so a catalogue
    that grew unexpectedly would still join correctly.
    """
    return t.plans.select("plan_id", "plan_name", "price")


def vw_active_subscriptions(t: Tables) -> DataFrame:
    """Subscriptions whose status is exactly ``Active``."""
    return t.subscriptions.where(F.col("subscription_status") == ACTIVE).select(
        "subscription_id", "user_id", "plan_id", "start_date", "auto_renew"
    )


def vw_user_subscription_plan(t: Tables) -> DataFrame:
    """One wide row per subscription whose user and plan both exist."""
    users = t.users.select("user_id", "signup_date", "country", "acquisition_channel")
    subs = t.subscriptions.select(
        "subscription_id", "user_id", "plan_id", "subscription_status"
    )
    return (
        subs.join(plans_dim(t), "plan_id")
        .join(users, "user_id")
        .select(
            "user_id",
            "signup_date",
            "country",
            "acquisition_channel",
            "subscription_id",
            "subscription_status",
            "plan_name",
            "price",
        )
    )


def vw_successful_payments(t: Tables) -> DataFrame:
    """Payments whose status is exactly ``Success``, repeats and orphans kept."""
    return t.payments.where(F.col("payment_status") == SUCCESS).select(
        "payment_id", "subscription_id", "payment_date", "amount"
    )


def monthly_paid(t: Tables) -> DataFrame:
    """Successful revenue per calendar month as (month date, revenue).

    Grouping on the month's first day keeps the hash key a date; the
    ``yyyy-MM`` text is formatted on the few result rows only.
    """
    return (
        vw_successful_payments(t)
        .groupBy(F.trunc("payment_date", "month").alias("_month"))
        .agg(F.sum("amount").alias("_revenue"))
    )


def vw_monthly_revenue(t: Tables) -> DataFrame:
    """Successful revenue per ``yyyy-MM`` month over all history."""
    return monthly_paid(t).select(
        ym("_month").alias("revenue_month"), F.col("_revenue").alias("total_revenue")
    )


def vw_churn_details(t: Tables) -> DataFrame:
    """One row per cancellation record whose subscription exists."""
    subs = t.subscriptions.select("subscription_id", "user_id")
    return t.cancellations.join(subs, "subscription_id").select(
        "subscription_id", "user_id", "cancellation_date", "cancellation_reason"
    )


def vw_user_engagement(t: Tables) -> DataFrame:
    """Per-user sessions (rows), minutes (non-null sum) and last activity date.

    A single hash aggregate; its map-side partial step folds a hot user's rows
    before the shuffle.
    """
    return t.usage_logs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("session_duration_minutes").alias("total_minutes"),
        F.max("activity_date").alias("last_activity_date"),
    )


def vw_plan_change_history(t: Tables) -> DataFrame:
    """Plan changes whose old and new plan both exist, with both names."""
    old = plans_dim(t).select(
        F.col("plan_id").alias("old_plan_id"), F.col("plan_name").alias("old_plan")
    )
    new = plans_dim(t).select(
        F.col("plan_id").alias("new_plan_id"), F.col("plan_name").alias("new_plan")
    )
    return (
        t.plan_changes.join(old, "old_plan_id")
        .join(new, "new_plan_id")
        .select("subscription_id", "change_date", "change_type", "old_plan", "new_plan")
    )


def paid_by_subscription(t: Tables) -> DataFrame:
    """Successful revenue per subscription id, before any join.

    Aggregating the largest table down to one row per subscription first means
    the joins that follow move at most one row per subscription, and a
    subscription with a huge share of payments is folded map-side instead of
    skewing a join.
    """
    return vw_successful_payments(t).groupBy("subscription_id").agg(
        F.sum("amount").alias("_revenue")
    )


def paid_by_user(t: Tables) -> DataFrame:
    """Successful revenue per user id of existing subscriptions (user may be
    missing from users)."""
    subs = t.subscriptions.select("subscription_id", "user_id")
    return (
        paid_by_subscription(t)
        .join(subs, "subscription_id")
        .groupBy("user_id")
        .agg(F.sum("_revenue").alias("_revenue"))
    )


def vw_country_revenue(t: Tables) -> DataFrame:
    """Successful revenue per payer country (subscription and user must exist)."""
    users = t.users.select("user_id", "country")
    return (
        paid_by_user(t)
        .join(users, "user_id")
        .groupBy("country")
        .agg(F.sum("_revenue").alias("revenue"))
    )


VIEWS = {
    "vw_active_subscriptions": vw_active_subscriptions,
    "vw_user_subscription_plan": vw_user_subscription_plan,
    "vw_successful_payments": vw_successful_payments,
    "vw_monthly_revenue": vw_monthly_revenue,
    "vw_churn_details": vw_churn_details,
    "vw_user_engagement": vw_user_engagement,
    "vw_plan_change_history": vw_plan_change_history,
    "vw_country_revenue": vw_country_revenue,
}


# The same views as SQL text, each ``{table}`` standing for the stored table.
VIEW_SQL = {
    "vw_active_subscriptions": """
        SELECT subscription_id, user_id, plan_id, start_date, auto_renew
        FROM {subscriptions} WHERE subscription_status = 'Active'""",
    "vw_user_subscription_plan": """
        SELECT user_id, signup_date, country, acquisition_channel, subscription_id,
               subscription_status, plan_name, price
        FROM {subscriptions} JOIN {plans} USING (plan_id) JOIN {users} USING (user_id)""",
    "vw_successful_payments": """
        SELECT payment_id, subscription_id, payment_date, amount
        FROM {payments} WHERE payment_status = 'Success'""",
    "vw_monthly_revenue": """
        SELECT date_format(payment_date, 'yyyy-MM') AS revenue_month, sum(amount) AS total_revenue
        FROM {payments} WHERE payment_status = 'Success' GROUP BY 1""",
    "vw_churn_details": """
        SELECT subscription_id, user_id, cancellation_date, cancellation_reason
        FROM {cancellations} JOIN {subscriptions} USING (subscription_id)""",
    "vw_user_engagement": """
        SELECT user_id, count(*) AS total_sessions, sum(session_duration_minutes) AS total_minutes,
               max(activity_date) AS last_activity_date
        FROM {usage_logs} GROUP BY user_id""",
    "vw_plan_change_history": """
        SELECT subscription_id, change_date, change_type, old.plan_name AS old_plan, new.plan_name AS new_plan
        FROM {plan_changes} JOIN {plans} AS old ON old.plan_id = old_plan_id
        JOIN {plans} AS new ON new.plan_id = new_plan_id""",
    "vw_country_revenue": """
        WITH paid AS (
            SELECT subscription_id, sum(amount) AS revenue
            FROM {payments} WHERE payment_status = 'Success' GROUP BY subscription_id)
        SELECT country, sum(revenue) AS revenue
        FROM paid JOIN {subscriptions} USING (subscription_id) JOIN {users} USING (user_id)
        GROUP BY country""",
}


def _stored(t: Tables) -> dict[str, str]:
    """Each table as a subquery of its files under the declared types."""
    found = {}
    for name, schema in SCHEMAS.items():
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
        path = table_path(t.data_dir, name).replace("`", "``")
        found[name] = f"(SELECT {columns} FROM parquet.`{path}`)"
    return found


def register_tables(t: Tables) -> None:
    """Register the eight tables as temp views under their own names, so SQL
    users can join them with the views."""
    stored = _stored(t) if t.data_dir else {}
    for name in SCHEMAS:
        if stored:
            t.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {stored[name]}")
        else:
            t.table(name).createOrReplaceTempView(name)


def register_views(t: Tables) -> DataFrame:
    """Register the eight views as temp views and report each one's row count.

    Views of stored tables are SQL text that Spark resolves at each query, so
    they show files added later.  Tables given as DataFrames stay as they are.
    Returns (view_name, row_count); the counts are computed by querying the
    registered names, so they prove the SQL surface works.
    """
    spark = t.spark
    stored = _stored(t) if t.data_dir else {}
    for name, view in VIEWS.items():
        if stored:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {VIEW_SQL[name].format(**stored)}")
        else:
            view(t).createOrReplaceTempView(name)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        for name in VIEWS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
