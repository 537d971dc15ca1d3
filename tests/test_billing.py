"""Billing reports on small made-up histories."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from conftest import make_tables
from subscope.model import read_tables
from subscope.operators import accounts, billing
from subscope.sources import clean

PLANS = [(1, "Free", "Monthly", 0, True), (2, "Basic", "Monthly", 500, True), (3, "Pro", "Monthly", 1500, True), (4, "Year", "Yearly", 1000, True)]


def sub(key, plan, start, end=None, user=1, status="Active"):
    return (key, user, plan, date.fromisoformat(start), end and date.fromisoformat(end), status, True)


def test_recurring_revenue_by_hand(spark):
    change = lambda key, s, new, day: (key, s, 1, new, date.fromisoformat(day), "Upgrade")
    t = make_tables(
        spark,
        plans=PLANS,
        subscriptions=[
            sub(1, 2, "2024-01-10", "2024-03-31"),  # runs on the last of March
            sub(2, 2, "2024-01-31", "2024-03-30"),  # does not
            sub(3, 4, "2024-02-05"),
            sub(4, 3, "2024-02-10", "2024-02-20"),  # on no last day of a month
            sub(5, 3, "2024-02-10", "2024-01-20"),  # never runs
            sub(6, 9, "2024-02-01"),  # on a plan that does not exist
        ],
        plan_changes=[
            change(1, 1, 4, "2024-02-01"), change(3, 1, 3, "2024-02-29"), change(2, 1, 1, "2024-02-29"),  # the last one counts
            change(4, 2, 3, "2023-12-01"),  # before the start
            change(5, 6, 2, "2024-03-01"), change(6, 6, 9, "2024-04-01"), change(7, 99, 3, "2024-02-01"),
        ],
    )
    d = Decimal
    assert [tuple(r) for r in billing.mrr_movements(t, "2024-05-31").collect()] == [
        ("2024-01", d("2000.00"), d(0), d(0), d(0), d("2000.00")),
        ("2024-02", d("83.33"), d("1000.00"), d(0), d(0), d("3083.33")),
        ("2024-03", d(0), d("500.00"), d(0), d("1500.00"), d("2083.33")),
        ("2024-04", d(0), d(0), d("500.00"), d("1500.00"), d("83.33")),
    ]
    assert billing.mrr_movements(t, "2024-01-31").collect() == [] == billing.mrr_movements(make_tables(spark)).collect()


def test_movements_add_up_to_the_closing_revenue(spark, data_root):
    before = 0
    for r in billing.mrr_movements(read_tables(spark, f"{data_root}/sf0.1"), "2026-01-01").collect():
        assert r.closing_mrr == before + r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr
        before = r.closing_mrr


def test_recovery_within_fourteen_days(spark):
    pay = lambda s, day, status, amount=5: (1, s, date(2024, 1, 1) + timedelta(day), amount, status, "Card")
    rows = [pay(1, 20, "Failed"), pay(1, 34, "Success"), pay(2, 20, "Failed", 7), pay(2, 35, "Success"), pay(3, 40, "Failed"), pay(3, 40, "Success")]
    rows += [pay(4, 31, "Failed"), pay(4, 30, "Success"), pay(4, 33, "Refunded"), pay(5, 3, "failed")]
    # One subscription with most of the rows.
    rows += [pay(6, i % 30, "Failed") for i in range(3000)] + [pay(6, 14, "Success")] * 500
    got = [tuple(r) for r in billing.payment_recovery(make_tables(spark, payments=rows)).collect()]
    assert got == [("2024-01", 3002, 1 + 1500, 7 + 5 * 1500), ("2024-02", 2, 1, 5)]


def test_gaps_between_paid_months(spark):
    paid = {1: ["2024-01-31", "2024-04-01", "2024-05-05", "2024-05-06", "2025-01-01"], 2: ["2024-01-01", "2024-06-01"], 3: ["2024-01-01", "2024-03-01"]}
    rows = [(1, s, date.fromisoformat(d), 0, "Success", None) for s, days in paid.items() for d in days]
    t = make_tables(spark, plans=PLANS, payments=rows, subscriptions=[sub(1, 2, "2024-01-01"), sub(2, 4, "2024-01-01")])
    assert {tuple(r) for r in billing.payment_gaps(t).collect()} == {
        (1, "2024-02", "2024-03", 2), (1, "2024-06", "2024-12", 7), (3, "2024-02", "2024-02", 1)}


def test_overlaps_match_a_count_of_every_day(spark, data_root):
    t = read_tables(spark, f"{data_root}/odd")
    made_up = [(1, "2024-01-01", "2024-01-05"), (1, "2024-01-05", "2024-01-05"), (1, "2024-01-06", None), (2, "2024-01-01", "2024-01-05"), (2, "2024-01-06", None),
               (3, "2024-02-02", "2024-02-01"), (3, "2024-01-01", None), (4, "2024-01-01", None), (4, "2024-01-01", "2024-01-01"), (4, "2024-01-09", None)]
    small = make_tables(spark, subscriptions=[sub(i, 2, a, b, u) for i, (u, a, b) in enumerate(made_up)])
    for tables in (t, small):
        runs = {}
        for r in tables.subscriptions.where("subscription_status = 'Active'").collect():
            runs.setdefault(r.user_id, []).append((r.start_date, r.end_date or date(2027, 1, 1)))
        expected = set()
        for user, spans in runs.items():
            if len(spans) > 1:
                days = Counter(a + timedelta(i) for a, b in spans for i in range((b - a).days + 1))
                shared = {d for d, n in days.items() if n > 1}
                if shared:
                    expected.add((user, sum(any(a <= d <= b for d in shared) for a, b in spans), max(days.values()), min(shared)))
        assert {tuple(r) for r in accounts.subscription_overlap(tables).collect()} == expected and expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cleaning_again_changes_nothing(spark, data_root, scratch, folder):
    t = read_tables(spark, f"{data_root}/{folder}")
    counts = {r.table_name: tuple(r)[1:] for r in clean.clean_tables(t, f"{scratch}/clean").collect()}
    cleaned = read_tables(spark, f"{scratch}/clean")
    for name, (rows_in, rows_out, relabelled) in counts.items():
        rows = [tuple(r) for r in t.table(name).collect()]
        assert (rows_in, rows_out) == (len(rows), len({r[0] for r in rows}))
        assert cleaned.table(name).schema == t.table(name).schema
    assert counts["payments"][1] < counts["payments"][0] and counts["users"][2] > 0
    again = {r.table_name: tuple(r)[1:] for r in clean.clean_tables(cleaned, f"{scratch}/again").collect()}
    assert again == {name: (n, n, 0) for name, (_, n, _) in counts.items()}


def test_only_stray_capitals_and_trailing_spaces_are_mended(spark):
    users = [(i, date(2024, 1, 1), "Chad", "organic", "business", s) for i, s in enumerate(["ACTIVE ", "inactive", " Active", "Actıve", "gone", None, "Active"])]
    t = make_tables(spark, users=users + users[:2])
    location = f"{spark.sparkContext.getCheckpointDir()}/labels"
    counts = {r.table_name: tuple(r)[1:] for r in clean.clean_tables(t, location).collect()}
    assert counts["users"] == (9, 7, 2) and counts["plans"] == (0, 0, 0)
    kept = read_tables(spark, location).users.orderBy("user_id").collect()
    assert [r.status for r in kept] == ["Active", "Inactive", " Active", "Actıve", "gone", None, "Active"]
    assert {r.acquisition_channel for r in kept} == {"organic"}
