"""Exact arithmetic helpers equal Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subscope.functions import int_avg, ratio, ym

pairs = st.lists(
    st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=40
)


@settings(max_examples=10, deadline=None)
@given(pairs)
def test_ratio_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame(values, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio("n", "d", 20, 2)).collect()]
    expected = [
        None if d == 0 else (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        for n, d in values
    ]
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12)), min_size=0, max_size=40))
def test_int_avg_truncates_toward_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = df.agg(int_avg("x")).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
    else:
        total, count = sum(present), len(present)
        expected = abs(total) // count * (1 if total >= 0 else -1)
        assert got == expected


def test_month_text(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(999, 1, 1),)], "d date")
    assert [r[0] for r in df.select(ym("d")).collect()] == ["2024-02", "0999-01"]
    assert df.select(ym(F.lit(None).cast("date"))).first()[0] is None


def test_ratio_is_exact_for_large_sums(spark):
    df = spark.createDataFrame([(10**15, 10**15), (9 * 10**18, 9 * 10**18), (-(10**17), 3 * 10**17)], "n long, d long")
    assert [str(r[0]) for r in df.select(ratio("n * 1", "d", 20, 4)).collect()] == ["1.0000", "1.0000", "-0.3333"]
