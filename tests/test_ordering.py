"""Distributed global positions and prefix sums equal a sort done in Python,
for random data with many ties and nulls."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subscope.functions.ordering import with_global_position, with_prefix_sum

scores = st.lists(
    st.one_of(st.none(), st.integers(-3, 3), st.integers(-20000, 20000)), min_size=1, max_size=60
)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))


@settings(max_examples=5, deadline=None)
@given(scores, st.integers(1, 3000))
def test_positions_follow_the_total_order(spark, values, step):
    rows = [(i * step, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, score bigint")
    got = sorted(with_global_position(df, "score", "id").collect(), key=lambda r: r["_pos"])
    assert [(r["id"], r["_pos"], r["_total"]) for r in got] == [
        (r[0], i + 1, len(rows)) for i, r in enumerate(in_order(rows))
    ]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_do_not_depend_on_reused_exchanges(spark, reuse):
    rows = [(i, i * i % 97 * 100, f"text {i}") for i in range(20000)]
    df = spark.createDataFrame(rows, "id bigint, score bigint, further string").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = with_global_position(df, "score", "id").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {r["id"]: r["_pos"] for r in got} == {r[0]: i + 1 for i, r in enumerate(in_order(rows))}
    assert len(got) == len(rows)


@settings(max_examples=5, deadline=None)
@given(scores)
def test_prefix_sums_count_strictly_earlier_weight(spark, values):
    weights = {}
    for v in values:
        weights[v] = weights.get(v, 0) + 1
    df = spark.createDataFrame(list(weights.items()), "score bigint, w bigint")
    out = {r["score"]: r["_before"] for r in with_prefix_sum(df, "score", "w").collect()}
    for score in weights:
        earlier = sum(
            w for s, w in weights.items() if s is not None and (score is None or s > score)
        )
        assert out[score] == earlier
