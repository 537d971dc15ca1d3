"""Every query with a plain SQL statement of its result gives the same rows as DuckDB
running that statement over the same Parquet tables."""

import duckdb
import pytest

from subscope import jobs
from subscope.expected_sql import expected_sql

TABLES = (
    "plans",
    "users",
    "subscriptions",
    "payments",
    "cancellations",
    "plan_changes",
    "usage_logs",
    "support_tickets",
    "seed_lines",
)
STATEMENTS = expected_sql()


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, dataset, name):
    folder, con = dataset
    expected = sorted((_norm(r) for r in con.execute(STATEMENTS[name]).fetchall()), key=_sort_key)
    got = sorted((_norm(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect()), key=_sort_key)
    assert len(got) == len(expected)
    assert got == expected


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
