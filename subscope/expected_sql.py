"""Plain SQL statements of what the queries return, for differential tests.

Each ``<query>.sql`` file lies beside the module that implements the query.
The statements are written in the straightforward join, subquery and window
form (DuckDB dialect) over tables registered under their own names, so a
second engine can check the distributed rewrites.  Queries that read the run
date use 2026-01-01.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("subscope.operators", "subscope.sources", "subscope.plans", "subscope.streaming")


def expected_sql() -> dict[str, str]:
    """Map of query name to its SQL statement."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
