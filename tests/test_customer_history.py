"""Retention, survival, deferred revenue, arrears and customer health on small
made-up histories."""

from datetime import date
from decimal import Decimal

import pytest

from conftest import make_tables
from subscope.model import read_tables
from subscope.operators import billing, churn, engagement, reports, revenue

PLANS = [(1, "Free", "Monthly", 0, True), (2, "Basic", "Monthly", 500, True), (3, "Pro", "Monthly", 1500, True), (4, "Year", "Yearly", 1000, True)]
day = date.fromisoformat


def sub(key, plan, start, end=None, user=1, status="Active"):
    return (key, user, plan, day(start), end and day(end), status, True)


def pay(key, s, on, amount, status="Success"):
    return (key, s, day(on), amount, status, "Card")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_every_report_takes_empty_tables(spark):
    t = make_tables(spark)
    for report in (engagement.cohort_retention, churn.subscription_survival, billing.deferred_revenue, billing.billing_reconciliation, reports.customer_health):
        assert report(t).collect() == []


def test_retention_counts_silent_users_and_skips_earlier_usage(spark):
    use = lambda user, on: (1, user, day(on), "API", 5)
    t = make_tables(
        spark,
        subscriptions=[sub(1, 2, "2023-12-31", user=1), sub(2, 2, "2024-06-01", user=1), sub(3, 2, "2023-12-01", user=2), sub(4, 2, "2023-12-05", user=3)],
        usage_logs=[use(1, "2023-12-01"), use(1, "2024-01-01"), use(1, "2024-01-09"), use(2, "2024-01-31"), use(2, "2023-11-30"), use(9, "2024-01-01")],
    )
    assert rows(engagement.cohort_retention(t)) == [("2023-12", 0, 3, 1, Decimal("33.33")), ("2023-12", 1, 3, 2, Decimal("66.67"))]


def test_survival_of_cancelled_and_running_subscriptions(spark):
    ended = lambda key, plan, end, status: sub(key, plan, "2024-01-01", end, status=status)
    t = make_tables(
        spark,
        subscriptions=[
            ended(1, 1, "2024-01-11", "Cancelled"), ended(2, 1, "2024-01-21", "Expired"), ended(3, 1, "2024-01-31", "Cancelled"),
            ended(4, 2, "2024-01-11", "Cancelled"), ended(5, 2, "2024-06-01", "Cancelled"), ended(6, 2, None, "Cancelled"),  # both still run
            ended(7, 2, "2023-12-31", "Cancelled"), sub(8, 2, "2024-02-11"),  # never ran, not begun
        ],
    )
    got = {(r.plan_id, r.days): (r.at_risk, r.churned, round(r.survival, 4)) for r in churn.subscription_survival(t, "2024-02-10").collect()}
    assert got == {(1, 10): (3, 1, 0.6667), (1, 30): (1, 1, 0), (2, 10): (3, 1, 0.6667)}


@pytest.mark.parametrize("amount", [100, -100, 7, 14990])
def test_a_yearly_payment_is_earned_in_twelfths(spark, amount):
    t = make_tables(spark, plans=PLANS, subscriptions=[sub(1, 4, "2024-01-31")], payments=[pay(1, 1, "2024-01-31", amount)] * 3)
    got = billing.deferred_revenue(t).collect()
    twelfth = lambda n: round(Decimal(amount) * n / 12, 2)
    assert [r.month for r in got] == [f"2024-{m:02}" for m in range(1, 13)]
    assert [r.earned for r in got] == [3 * (twelfth(n + 1) - twelfth(n)) for n in range(12)]
    assert got[0].collected == 3 * amount and got[-1].deferred_balance == 0


def test_other_payments_are_earned_at_once(spark):
    t = make_tables(spark, plans=PLANS, subscriptions=[sub(1, 2, "2024-01-01"), sub(2, 9, "2024-01-01")],
                    payments=[pay(1, 1, "2024-01-05", 5), pay(2, 2, "2024-03-05", 6), pay(3, 77, "2024-03-31", -1), pay(4, 1, "2024-05-01", 9, "Failed")])
    got = [(r.month, int(r.collected), int(r.earned), int(r.deferred_balance)) for r in billing.deferred_revenue(t).collect()]
    assert got == [("2024-01", 5, 5, 0), ("2024-02", 0, 0, 0), ("2024-03", 5, 5, 0)]


def test_collected_equals_the_revenue_trend(spark, data_root):
    t = read_tables(spark, f"{data_root}/sf0.01")
    got = billing.deferred_revenue(t).collect()
    assert got[-1].deferred_balance == 0
    assert {r.month: int(r.collected) for r in got if r.collected} == {m: v for m, v in rows(revenue.monthly_revenue_trend(t)) if v}


def test_arrears_by_hand(spark):
    change = lambda key, s, new, on: (key, s, 1, new, day(on), "Upgrade")
    t = make_tables(
        spark,
        plans=PLANS,
        subscriptions=[
            sub(1, 2, "2024-01-31"),  # due on Jan 31, Feb 29, Mar 31 and Apr 30
            sub(2, 2, "2024-01-31", "2024-03-31"),  # not on its last day
            sub(3, 4, "2023-02-10"),  # two yearly charges
            sub(4, 2, "2024-01-10"),  # Basic twice, then Pro
            sub(5, 9, "2024-01-10"), sub(6, 2, "2024-07-01"), sub(7, 2, "2024-02-01", "2024-01-01"),
            sub(8, 1, "2024-01-10"),  # refunded more than it paid
            sub(9, 1, "2023-01-10"),  # to yearly on number 3: charged on number 12
        ],
        plan_changes=[change(1, 4, 1, "2024-03-10"), change(2, 4, 3, "2024-03-10"), change(3, 4, 1, "2024-05-01"), change(4, 9, 4, "2023-03-11"), change(5, 6, 3, "2024-01-01")],
        payments=[pay(1, 1, "2024-01-31", 1000), pay(2, 2, "2024-02-01", 1000), pay(2, 2, "2024-02-01", 1000), pay(3, 3, "2023-02-10", 1999),
                  pay(4, 4, "2024-01-10", 2499), pay(5, 4, "2024-05-01", 5000), pay(6, 8, "2024-01-10", -5), pay(7, 1, "2024-02-01", 9, "Failed")],
    )
    assert sorted(rows(billing.billing_reconciliation(t, "2024-04-30"))) == [
        (1, 2000, 1000, day("2024-03-31")),
        (2, 1000, 1000, None),
        (3, 2000, 1999, day("2024-02-10")),
        (4, 4000, 2499, day("2024-03-10")),
        (5, 0, 0, None),
        (6, 0, 0, None),
        (7, 0, 0, None),
        (8, 0, -5, day("2024-01-10")),
        (9, 1000, 0, day("2024-01-10")),
    ]


def test_health_looks_at_set_spans_of_days(spark):
    user = lambda key: (key, day("2020-01-01"), None, None, "Individual", "Active")
    use = lambda on, who=1: (1, who, day(on), None, None)
    ticket = lambda created, resolved, who=1: (1, who, None, day(created), resolved and day(resolved), "Closed")
    t = make_tables(
        spark,
        users=[user(1), user(2)],
        subscriptions=[sub(1, 2, "2020-01-01"), sub(2, 2, "2020-01-01", status="Paused"), sub(3, 2, "2027-01-01"), sub(4, 2, "2020-01-01", user=9)],
        payments=[pay(1, 1, "2025-10-03", 1), pay(2, 1, "2025-10-04", 2), pay(3, 2, "2026-01-01", 4), pay(4, 2, "2026-01-02", 8),
                  pay(5, 2, "2026-01-01", 16, "Failed"), pay(6, 4, "2026-01-01", 32), pay(7, 1, "2026-01-01", 64, "Refunded")],
        usage_logs=[use("2025-11-02"), use("2025-11-03"), use("2025-12-02"), use("2025-12-03"), use("2026-01-02"), use("2026-01-02", 2)],
        support_tickets=[ticket("2026-01-01", None), ticket("2025-01-01", "2026-01-02"), ticket("2025-01-01", "2026-01-01"), ticket("2026-01-02", None)],
    )
    assert sorted(rows(reports.customer_health(t, "2026-01-01"))) == [(1, 2, 6, 1, 1, 2, day("2025-12-03"), 2), (2, 0, 0, 0, 0, 0, None, 0)]
