"""Hand-built tables pinning the library's semantic rules: truncating
averages, exact ratios, run-date boundaries, tie handling, label exactness,
null handling and the cases where a report's title and its definition
differ."""

from datetime import date as d
from decimal import Decimal

from conftest import make_tables

from subscope.operators import accounts, churn, engagement, plan_moves, quality, revenue, views
from subscope.operators.reports import kpi_summary

PLANS = [
    (1, "Free", "Monthly", 0, False),
    (2, "Basic", "Monthly", 30, True),
    (3, "Pro", "Monthly", 10, True),
]
AS_OF = "2026-01-01"


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def sessions(*specs):
    """usage rows (user, date, minutes), ids assigned in order."""
    return [(i, u, day, "API", m) for i, (u, day, m) in enumerate(specs, 1)]


def test_average_session_truncates(spark):
    t = make_tables(spark, usage_logs=sessions((1, d(2025, 1, 1), 1), (1, d(2025, 1, 2), 2)))
    assert one(engagement.avg_session_minutes(t)) == 1
    t = make_tables(spark, usage_logs=sessions((1, d(2025, 1, 1), -3), (1, d(2025, 1, 2), -4)))
    assert one(engagement.avg_session_minutes(t)) == -3


def test_average_ignores_null_minutes_and_is_null_when_empty(spark):
    t = make_tables(spark, usage_logs=sessions((1, d(2025, 1, 1), None), (2, d(2025, 1, 2), 5)))
    assert one(engagement.avg_session_minutes(t)) == 5
    assert one(engagement.avg_session_minutes(make_tables(spark))) is None


def test_days_to_churn_truncates_toward_zero(spark):
    t = make_tables(
        spark,
        subscriptions=[(1, 1, 2, d(2025, 1, 10), None, "Cancelled", False)],
        cancellations=[
            (1, 1, d(2025, 1, 7), "Price", True),
            (2, 1, d(2025, 1, 6), "Price", True),
            (3, 99, d(2020, 1, 1), "Price", True),
        ],
    )
    assert one(churn.avg_days_to_churn(t)) == -3


def test_arpu_is_exact_and_rounds_half_away_from_zero(spark):
    subs = [(i, i, 2, d(2025, 1, 1), None, "Active", True) for i in range(1, 201)]
    pays = [(i, i, d(2025, 1, 2), 0, "Success", "Card") for i in range(1, 201)]
    pays[0] = (1, 1, d(2025, 1, 2), 201, "Success", "Card")
    t = make_tables(spark, plans=PLANS, subscriptions=subs, payments=pays)
    assert one(revenue.arpu(t)) == Decimal("1.01")


def test_arpu_counts_users_missing_from_users_and_orphans_are_left_out(spark):
    t = make_tables(
        spark,
        subscriptions=[(1, 77, 2, d(2025, 1, 1), None, "Active", True)],
        payments=[
            (1, 1, d(2025, 1, 2), 100, "Success", "Card"),
            (2, 5, d(2025, 1, 2), 900, "Success", "Card"),
        ],
    )
    assert one(revenue.arpu(t)) == Decimal("100.00")
    assert one(revenue.arpu(make_tables(spark))) is None


def test_recent_and_stale_boundaries(spark):
    usage = sessions(
        (1, d(2025, 12, 2), 5),  # exactly 30 days before: not recent
        (2, d(2025, 12, 3), 5),  # 29 days before: recent
        (3, d(2027, 1, 1), 5),  # after the run date: recent
        (4, d(2025, 11, 2), 5),  # exactly 60 days before: dormant
        (5, d(2025, 10, 3), 5),  # exactly 90 days before: idle
    )
    users = [(u, d(2020, 1, 1), "X", "Organic", "Individual", "Active") for u in range(1, 7)]
    subs = [(u, u, 2, d(2024, 1, 1), None, "Active", True) for u in range(1, 7)]
    t = make_tables(spark, users=users, subscriptions=subs, usage_logs=usage, plans=PLANS)
    assert one(engagement.recently_active_users(t, AS_OF)) == 2
    dormant = {r.user_id for r in churn.dormant_users(t, AS_OF).collect()}
    assert dormant == {4, 5}
    with_never = {r.user_id for r in churn.dormant_users(t, AS_OF, include_never_active=True).collect()}
    assert with_never == {4, 5, 6}
    idle = {r.subscription_id for r in churn.idle_subscriptions(t, AS_OF).collect()}
    assert idle == {5}
    idle_all = {
        r.subscription_id
        for r in churn.idle_subscriptions(t, AS_OF, include_never_active=True).collect()
    }
    assert idle_all == {5, 6}


def test_unpaid_users_default_and_strict(spark):
    users = [(u, d(2020, 1, 1), "X", "Organic", "Individual", "Active") for u in (1, 2, 3)]
    subs = [
        (10, 1, 2, d(2024, 1, 1), None, "Active", True),
        (11, 1, 2, d(2024, 1, 1), None, "Active", True),
        (12, 2, 2, d(2024, 1, 1), None, "Active", True),
    ]
    pays = [(1, 10, d(2024, 2, 1), 5, "Success", "Card"), (2, 12, d(2024, 2, 1), 5, "Failed", "Card")]
    t = make_tables(spark, users=users, subscriptions=subs, payments=pays)
    assert {r.user_id for r in revenue.unpaid_users(t).collect()} == {1, 2, 3}
    assert {r.user_id for r in revenue.unpaid_users(t, strict=True).collect()} == {2, 3}


def test_failed_only_and_few_paid_months(spark):
    subs = [
        (1, 1, 2, d(2024, 1, 1), None, "Active", True),
        (2, 1, 2, d(2024, 1, 1), None, "Active", True),
        (3, 1, 2, d(2024, 1, 1), None, "Active", True),
    ]
    pays = [
        (1, 1, d(2024, 2, 1), -5, "Refunded", "Card"),
        (2, 3, d(2024, 2, 1), 5, "success", "Card"),
        (3, 3, d(2024, 3, 1), 5, None, "Card"),
    ]
    t = make_tables(spark, subscriptions=subs, payments=pays)
    assert {r.subscription_id for r in revenue.failed_only_subscriptions(t).collect()} == {1, 3}
    assert revenue.few_paid_months(t).count() == 0


def test_growth_after_zero_month_is_null(spark):
    pays = [
        (1, 1, d(2024, 1, 5), 0, "Success", "Card"),
        (2, 1, d(2024, 2, 5), 100, "Success", "Card"),
        (3, 1, d(2024, 5, 5), 150, "Success", "Card"),
    ]
    rows = revenue.mrr_growth(make_tables(spark, payments=pays)).collect()
    assert [(r.month, r.mrr, r.mom_change, r.mom_growth_pct) for r in rows] == [
        ("2024-01", 0, None, None),
        ("2024-02", 100, 100, None),
        ("2024-05", 150, 50, Decimal("50.00")),
    ]


def test_usage_drop_compares_with_previous_active_month(spark):
    usage = sessions((1, d(2024, 1, 3), 100), (1, d(2024, 2, 3), 50), (1, d(2024, 6, 3), 24))
    rows = engagement.usage_drop(make_tables(spark, usage_logs=usage)).collect()
    assert [(r.month, r.usage_time, r.prev_usage) for r in rows] == [("2024-06", 24, 50)]


def test_power_users_break_ties_by_user_id(spark):
    usage = sessions(*[(u, d(2024, 1, 1), 1) for u in (7, 3, 9, 1, 5, 2, 8)])
    rows = engagement.power_users(make_tables(spark, usage_logs=usage)).collect()
    assert sorted(r.user_id for r in rows) == [1, 2]


def test_power_users_matches_brute_force_with_a_crowded_count(spark):
    specs = []
    for u in range(1, 300):
        n = 1 if u % 3 else (u % 7) + 2  # most users share one count
        specs += [(u, d(2024, 1, 1), 1)] * n
    t = make_tables(spark, usage_logs=sessions(*specs))
    counts = {}
    for u, _, _ in specs:
        counts[u] = counts.get(u, 0) + 1
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    top = -(-len(ordered) // 5)
    expected = set(ordered[:top])
    got = {(r.user_id, r.sessions) for r in engagement.power_users(t).collect()}
    assert got == expected


def test_user_time_rank_shares_ranks_and_puts_nulls_last(spark):
    usage = sessions((1, d(2024, 1, 1), 9), (2, d(2024, 1, 1), 9), (3, d(2024, 1, 1), 5), (4, d(2024, 1, 1), None))
    rows = engagement.user_time_rank(make_tables(spark, usage_logs=usage)).collect()
    assert sorted((r.user_id, r.user_rank) for r in rows) == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_top_plans_per_country_keeps_ties(spark):
    users = [(1, d(2020, 1, 1), "X", "Organic", "Individual", "Active")]
    plans = PLANS + [(4, "Enterprise", "Monthly", 50, True)]
    subs = []
    sid = 0
    for plan, n in ((1, 5), (2, 4), (3, 3), (4, 3)):
        for _ in range(n):
            sid += 1
            subs.append((sid, 1, plan, d(2024, 1, 1), None, "Active", True))
    t = make_tables(spark, users=users, plans=plans, subscriptions=subs)
    rows = accounts.top_plans_per_country(t).collect()
    assert sorted((r.plan_name, r.rnk) for r in rows) == [
        ("Basic", 2),
        ("Enterprise", 3),
        ("Free", 1),
        ("Pro", 3),
    ]


def test_same_day_changes(spark):
    changes = [
        (1, 1, 2, 3, d(2024, 1, 1), "Upgrade"),
        (2, 1, 3, 2, d(2024, 1, 1), "Downgrade"),
    ]
    t = make_tables(spark, plan_changes=changes, plans=PLANS)
    assert plan_moves.downgrade_after_upgrade(t).count() == 0
    assert [tuple(r) for r in plan_moves.latest_plan(t).collect()] == [(1, 2)]


def test_ticket_on_cancellation_day_does_not_count(spark):
    t = make_tables(
        spark,
        subscriptions=[(1, 1, 2, d(2024, 1, 1), None, "Cancelled", False)],
        cancellations=[(1, 1, d(2024, 3, 1), "Price", True)],
        support_tickets=[(1, 1, "Billing", d(2024, 3, 1), None, "Open")],
    )
    assert churn.ticket_before_cancellation(t).count() == 0


def test_two_records_of_a_paused_subscription(spark):
    t = make_tables(
        spark,
        subscriptions=[(1, 1, 2, d(2024, 1, 1), None, "Paused", False)],
        cancellations=[(1, 1, d(2024, 3, 1), "Price", True), (2, 1, d(2024, 3, 2), "Price", True)],
    )
    assert one(churn.churned_subscription_count(t)) == 0
    assert one(quality.dq_invalid_cancellation_status(t)) == 2
    assert views.vw_churn_details(t).count() == 2


def test_duplicate_groups_count_groups(spark):
    pays = [(i, 1, d(2024, 1, 1), 5, s, "Card") for i, s in ((1, "Success"), (2, "Failed"), (3, None))]
    assert one(quality.dq_duplicate_payment_groups(make_tables(spark, payments=pays))) == 1


def test_expansion_uses_stored_labels(spark):
    changes = [(1, 1, 2, 3, d(2024, 1, 1), "Upgrade")]
    t = make_tables(spark, plan_changes=changes, plans=PLANS)
    assert [tuple(r) for r in plan_moves.expansion_contraction(t).collect()] == [("Upgrade", -20)]
    assert [tuple(r) for r in plan_moves.upgrade_paths(t).collect()] == [(2, 3, 1)]


def test_cohort_keeps_months_before_the_first_subscription(spark):
    t = make_tables(
        spark,
        subscriptions=[(1, 1, 2, d(2024, 3, 10), None, "Active", True)],
        usage_logs=sessions((1, d(2024, 2, 1), 5), (1, d(2024, 2, 9), 5), (2, d(2024, 2, 1), 5)),
    )
    rows = [tuple(r) for r in engagement.cohort_activity(t).collect()]
    assert rows == [("2024-03", "2024-02", 1)]


def test_recent_payment_trend_clamps_to_month_end(spark):
    pays = [
        (1, 1, d(2024, 8, 31), 1, "Failed", "Card"),
        (2, 1, d(2024, 2, 29), 1, "Success", "Card"),
        (3, 1, d(2024, 2, 28), 1, "Success", "Card"),
    ]
    rows = [tuple(r) for r in revenue.recent_payment_trend(make_tables(spark, payments=pays)).collect()]
    assert rows == [("2024-02", 1), ("2024-08", 1)]


def test_missing_user_keeps_revenue_by_plan_but_not_user_views(spark):
    t = make_tables(
        spark,
        plans=PLANS,
        subscriptions=[(1, 99, 2, d(2024, 1, 1), None, "Active", True)],
        payments=[(1, 1, d(2024, 1, 2), 7, "Success", "Card")],
    )
    assert [tuple(r) for r in revenue.revenue_by_plan(t).collect()] == [("Basic", 7)]
    assert one(revenue.arpu(t)) == Decimal("7.00")
    assert revenue.plan_revenue_contribution(t).count() == 0
    assert views.vw_country_revenue(t).count() == 0
    assert revenue.customer_lifetime_value(t).count() == 0


def test_sums_do_not_overflow_32_bits(spark):
    pays = [(i, 1, d(2024, 1, 2), 2_000_000_000, "Success", "Card") for i in (1, 2)]
    assert one(revenue.total_revenue(make_tables(spark, payments=pays))) == 4_000_000_000


def test_labels_are_compared_exactly(spark):
    subs = [
        (1, 1, 2, d(2024, 1, 1), None, "Active", True),
        (2, 1, 2, d(2024, 1, 1), None, "active", True),
        (3, 1, 2, d(2024, 1, 1), None, "Cancelled ", True),
    ]
    t = make_tables(spark, subscriptions=subs)
    assert one(accounts.active_subscription_count(t)) == 1
    assert one(churn.churned_subscription_count(t)) == 0
    assert one(churn.churn_rate(t)) == Decimal("0.00")


def test_empty_tables(spark):
    t = make_tables(spark)
    row = kpi_summary(t, AS_OF).collect()[0]
    assert row.total_users == 0 and row.total_tickets == 0
    assert row.total_revenue is None and row.churn_rate_percentage is None
    assert row.avg_session_minutes is None and row.avg_subscription_days is None
    assert revenue.revenue_by_plan(t).count() == 0
    assert {tuple(r) for r in quality.quality_report(t).collect()} == {
        (name, 0) for name in quality.CHECKS
    }
    assert one(engagement.recently_active_users_approx(t, AS_OF)) == 0.0


def test_refunds_of_either_sign_reduce_net_revenue(spark):
    day = d(2024, 3, 5)
    rows = [(1, 1, day, 100, "Success", None), (2, 1, day, 30, "Refunded", None), (3, 1, day, -20, "Refunded", None), (4, 1, day, 7, "Failed", None)]
    got = revenue.net_revenue_by_month(make_tables(spark, payments=rows)).collect()
    assert [tuple(r) for r in got] == [("2024-03", 100, 50, 50)]
