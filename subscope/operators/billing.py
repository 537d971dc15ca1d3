"""Billing over time: recurring revenue by its movements, recovered charges,
unpaid months, earned and deferred revenue, and arrears.

Each report turns a subscription's history into a few dated events and reads
them in order.  Events are folded by day or month before they are ordered, so
a subscription that holds a third of all payments is a short list of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import ratio, ym
from subscope.functions.exprs import as_of_date
from subscope.model import Tables
from subscope.operators.views import SUCCESS

FAILED = "Failed"
YEARLY = "Yearly"
MONEY = "decimal(18,2)"


def monthly_rates(t: Tables) -> DataFrame:
    """What each plan brings in a month: (plan_id, rate).

    That is the list price, or for yearly billing a twelfth of it, rounded half
    away from zero.
    """
    yearly = ratio("price", "12", 18, 2)
    return t.plans.select("plan_id", F.when(F.col("billing_cycle") == YEARLY, yearly).otherwise(F.col("price").cast(MONEY)).alias("rate"))


def _rate_changes(t: Tables) -> DataFrame:
    """(subscription_id, month, plan_id, left): the plan at the end of the first
    month and of every month with a change, while the subscription runs.

    ``left`` is the first month at whose end it no longer runs, or null.
    """
    last_day = F.last_day("end_date")
    ended = F.trunc("end_date", "month")
    running = t.subscriptions.select(
        "subscription_id",
        "plan_id",
        F.trunc("start_date", "month").alias("began"),
        # It still runs at the end of its last month only if that is its last day.
        F.when(F.col("end_date") == last_day, F.add_months(ended, 1)).otherwise(ended).alias("left"),
        (F.col("end_date") < F.col("start_date")).alias("never"),
    ).where("NOT coalesce(never, false) AND (left IS NULL OR left > began)")
    changes = (
        t.plan_changes.groupBy("subscription_id", F.trunc("change_date", "month").alias("changed"))
        .agg(F.max(F.struct("change_date", "change_id", "new_plan_id")).alias("change"))
        .join(running.select("subscription_id", "began", "left"), "subscription_id")
        .select("subscription_id", F.greatest("changed", "began").alias("month"), "left", F.col("change.new_plan_id").alias("plan_id"), "change.change_date", "change.change_id")
        .where("left IS NULL OR month < left")
    )
    # The plan of the subscription row counts where no change came earlier.
    first = running.select("subscription_id", F.col("began").alias("month"), "left", "plan_id")
    states = changes.unionByName(first, allowMissingColumns=True)
    latest = F.max(F.struct("change_date", "change_id", "plan_id")).alias("latest")
    return states.groupBy("subscription_id", "month", "left").agg(latest).select("subscription_id", "month", "left", "latest.plan_id")


def mrr_movements(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """Monthly recurring revenue at list prices, and what moved it.

    One row per ``yyyy-MM`` month, from the earliest subscription start to the
    last month that ended before ``as_of``.  The state at the month's end is
    compared with that at the end of the month before: ``new_mrr`` began,
    ``churned_mrr`` ended, ``expansion_mrr`` and ``contraction_mrr`` changed to
    a dearer or cheaper plan.  A subscription of any status runs from its start
    to its end date; its plan is the target of the latest change so far, and a
    plan that does not exist brings nothing.  ``closing_mrr`` is the sum of all
    movements up to that month.

    A subscription is one row per month in which its plan changes, not one per
    month of its life.
    """
    states = _rate_changes(t).join(monthly_rates(t), "plan_id", "left").withColumn("rate", F.coalesce("rate", F.lit(0).cast(MONEY)))
    history = Window.partitionBy("subscription_id").orderBy("month")
    change = F.col("rate") - F.col("before")
    began = F.col("before").isNull()
    states = states.withColumn("before", F.lag("rate").over(history)).withColumn("last", F.lead("month").over(history).isNull())
    nothing = F.lit(0).cast(MONEY)

    def movement(month, new=nothing, expansion=nothing, contraction=nothing, churned=nothing):
        return F.struct(month.alias("month"), new.alias("new_mrr"), expansion.alias("expansion_mrr"), contraction.alias("contraction_mrr"), churned.alias("churned_mrr"))

    amount = lambda cond, value: F.when(cond, value).otherwise(nothing)
    moved = movement(F.col("month"), amount(began, F.col("rate")), amount(change > 0, change), amount(change < 0, -change))
    gone = movement(F.when(F.col("last"), F.col("left")), churned=F.col("rate"))
    names = ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")
    movements = states.select(F.inline(F.array(moved, gone))).where("month IS NOT NULL").groupBy("month").agg(*(F.sum(c).alias(c) for c in names))
    last = F.add_months(F.trunc(as_of_date(as_of), "month"), -1)
    span = t.subscriptions.agg(F.trunc(F.min("start_date"), "month").alias("first")).where(F.col("first") <= last)
    months = span.select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # Ordered over months only, one row each.
    so_far = Window.orderBy("month")
    closing = F.sum(F.expr("new_mrr + expansion_mrr - contraction_mrr - churned_mrr")).over(so_far)
    return (
        months.join(movements, "month", "left")
        .select("month", *(F.coalesce(c, nothing).cast(MONEY).alias(c) for c in names))
        .select(ym("month").alias("month"), *names, closing.cast(MONEY).alias("closing_mrr"))
        .orderBy("month")
    )


def payment_recovery(t: Tables, days: int = 14) -> DataFrame:
    """Failed charges per month, and how many a later success made good.

    A failed payment is recovered if its subscription has a successful one on
    the same day or up to ``days`` days later, whatever the amount; one success
    can recover several failures.  ``unrecovered_amount`` sums the others.
    """
    failed = F.col("payment_status") == FAILED
    by_day = (
        t.payments.where(F.col("payment_status").isin(FAILED, SUCCESS))
        .groupBy("subscription_id", "payment_date")
        .agg(
            F.count_if(failed).alias("failures"),
            F.sum(F.when(failed, F.col("amount"))).alias("amount"),
            F.max(F.when(~failed, F.col("payment_date"))).alias("paid"),
        )
    )
    # Latest day first, so the least date so far is the next success.
    later = Window.partitionBy("subscription_id").orderBy(F.desc("payment_date"))
    recovered = F.coalesce(F.datediff(F.min("paid").over(later), "payment_date") <= days, F.lit(False))
    return (
        by_day.withColumn("recovered", recovered)
        .where("failures > 0")
        .groupBy(ym("payment_date").alias("month"))
        .agg(
            F.sum("failures").alias("failed_payments"),
            F.sum(F.when(F.col("recovered"), F.col("failures")).otherwise(0)).alias("recovered_payments"),
            F.sum(F.when(F.col("recovered"), 0).otherwise(F.col("amount"))).alias("unrecovered_amount"),
        )
        .orderBy("month")
    )


def payment_gaps(t: Tables) -> DataFrame:
    """Runs of months without a successful payment between two paid months.

    (subscription_id, gap_start, gap_end, missing_months), the first and last
    unpaid month as ``yyyy-MM``.  Subscriptions on a yearly plan are left out;
    those that are missing or on a missing plan stay.
    """
    yearly = t.subscriptions.join(t.plans.where(F.col("billing_cycle") == YEARLY), "plan_id", "left_semi").select("subscription_id")
    paid = (
        t.payments.where(F.col("payment_status") == SUCCESS)
        .select("subscription_id", F.trunc("payment_date", "month").alias("month"))
        .distinct()
        .join(yearly, "subscription_id", "left_anti")
    )
    before = F.lag("month").over(Window.partitionBy("subscription_id").orderBy("month"))
    return (
        paid.withColumn("before", before)
        .withColumn("missing_months", (F.months_between("month", "before") - 1).cast("long"))
        .where("missing_months > 0")
        .select(
            "subscription_id",
            ym(F.add_months("before", 1)).alias("gap_start"),
            ym(F.add_months("month", -1)).alias("gap_end"),
            "missing_months",
        )
    )


def _yearly_subscriptions(t: Tables) -> DataFrame:
    """Ids of the subscriptions whose row names a plan billed by the year."""
    yearly = t.plans.where(F.col("billing_cycle") == YEARLY)
    return t.subscriptions.join(yearly, "plan_id", "left_semi").select("subscription_id").distinct()


def deferred_revenue(t: Tables) -> DataFrame:
    """Successful payments per month, what of them is earned in that month and
    what is still owed to customers at its end.

    A payment for a yearly plan is earned over twelve months, its own the first:
    after n months n twelfths, rounded half away from zero.  Any other payment is
    earned at once.  Months run without gaps to the last in which a payment is
    being earned.

    The twelfths of an amount are whole units and those of its remainder, so
    payments are folded to one row per month and remainder before they are spread.
    """
    paid = (
        t.payments.where(F.col("payment_status") == SUCCESS)
        .groupBy("subscription_id", F.trunc("payment_date", "month").alias("month"), F.expr("amount % 12").alias("odd"))
        .agg(F.sum("amount").alias("collected"), F.expr("sum(amount div 12)").alias("whole"), F.count("*").alias("payments"))
        .join(_yearly_subscriptions(t).withColumn("yearly", F.lit(True)), "subscription_id", "left")
        .groupBy("month", "odd", "yearly")
        .agg(*(F.sum(c).alias(c) for c in ("collected", "whole", "payments")))
    )
    part = F.explode(F.when(F.col("yearly"), F.sequence(F.lit(0), F.lit(11))).otherwise(F.array(F.lit(0)))).alias("part")
    twelfths = F.col("whole") + F.col("payments") * (ratio("odd * (part + 1)", "12", 18, 2) - ratio("odd * part", "12", 18, 2))
    sums = (
        paid.select("*", part)
        .groupBy(F.expr("add_months(month, part)").alias("month"))
        .agg(
            F.sum(F.when(F.col("part") == 0, F.col("collected"))).alias("collected"),
            F.sum(F.when(F.col("yearly"), twelfths).otherwise(F.col("collected"))).alias("earned"),
        )
    )
    # Ordered over months only, one row each.
    in_order = Window.orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month")
    months = sums.withColumn("until", until).select("*", F.posexplode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("gap", "day"))
    amount = lambda name: F.when(F.col("gap") == 0, F.coalesce(name, F.lit(0))).otherwise(0).cast(MONEY).alias(name)
    balance = F.sum(F.col("collected") - F.col("earned")).over(in_order)
    return (
        months.select(F.col("day").alias("month"), amount("collected"), amount("earned"))
        .select(ym("month").alias("month"), "collected", "earned", balance.cast(MONEY).alias("deferred_balance"))
        .orderBy("month")
    )


def _due_days(last: str) -> Column:
    """How many due days there are up to the day ``last``: ``start_date`` and
    the same day of every later month, or that month's last day if it is shorter."""
    months = f"(year({last}) - year(start_date)) * 12 + month({last}) - month(start_date)"
    return F.expr(f"greatest(0, {months} + if(add_months(start_date, {months}) <= {last}, 1, 0))")


def billing_reconciliation(t: Tables, as_of: str | dt.date | None = None) -> DataFrame:
    """What each subscription should have paid by ``as_of``, what it paid, and
    since when it is behind.

    A charge at list price falls due on the start date and on the same day of
    every later month (yearly plans: every twelfth), before the end date.  The
    plan is that of the latest change up to the due day; a missing plan costs
    nothing.  Copies of a payment count once.  ``unpaid_since`` is the first due
    day on which the charges so far exceed all that was paid, or null.

    A subscription is one row per change of plan, not one per due day: between
    two changes the price is fixed, so sums and the day they pass an amount
    follow from it.  List prices are not negative.
    """
    today = as_of_date(as_of)
    subs = t.subscriptions.withColumn("_last", F.least(F.date_sub("end_date", 1), today)).select(
        "subscription_id", "start_date", "plan_id", F.coalesce(_due_days("_last"), F.lit(0)).alias("dues")
    )
    changes = (
        t.plan_changes.groupBy("subscription_id", "change_date")
        .agg(F.max(F.struct("change_id", "new_plan_id")).alias("change"))
        .join(subs.drop("plan_id"), "subscription_id")
        # A change counts from the first due day that is not before it.
        .withColumn("_before", F.date_sub("change_date", 1))
        .select("subscription_id", "start_date", "dues", _due_days("_before").alias("number"), "change_date", F.col("change.new_plan_id").alias("plan_id"))
        .where("number < dues")
    )
    latest = F.max(F.struct("change_date", "plan_id")).alias("latest")
    states = (
        changes.unionByName(subs.withColumn("number", F.lit(0)), allowMissingColumns=True)
        .groupBy("subscription_id", "start_date", "dues", "number")
        .agg(latest)
        .select("subscription_id", "start_date", "dues", "number", "latest.plan_id")
        .join(t.plans.select("plan_id", F.col("price"), F.when(F.col("billing_cycle") == YEARLY, 12).otherwise(1).alias("every")), "plan_id", "left")
        .fillna({"price": 0, "every": 1})
    )
    paid = (
        t.payments.where((F.col("payment_status") == SUCCESS) & (F.col("payment_date") <= today))
        .select("payment_id", "subscription_id", "amount")
        .dropDuplicates(["payment_id"])
        .groupBy("subscription_id")
        .agg(F.sum("amount").alias("paid_amount"))
    )
    history = Window.partitionBy("subscription_id").orderBy("number")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    # Charges are numbered from the first due day at or after the change that bears one.
    charged = (
        states.withColumn("until", F.coalesce(F.lead("number").over(history), "dues"))
        .withColumn("first", F.expr("(number + every - 1) div every"))
        .withColumn("cost", F.expr("price * ((until + every - 1) div every - first)"))
        .withColumn("before", F.coalesce(F.sum("cost").over(earlier), F.lit(0)))
        .join(paid, "subscription_id", "left")
        .fillna({"paid_amount": 0})
    )
    behind = F.expr(
        "CASE WHEN number >= until THEN NULL WHEN before > paid_amount THEN number"
        " WHEN before + cost > paid_amount THEN (first + (paid_amount - before) div price) * every END"
    )
    return (
        charged.withColumn("behind", behind.cast("int"))
        .groupBy("subscription_id", "start_date")
        .agg(F.sum("cost").alias("due_amount"), F.first("paid_amount").alias("paid_amount"), F.min("behind").alias("behind"))
        .select("subscription_id", "due_amount", "paid_amount", F.expr("add_months(start_date, behind)").alias("unpaid_since"))
    )
