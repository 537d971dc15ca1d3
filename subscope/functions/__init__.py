"""Column helpers shared by the queries: months, exact averages and ratios,
run-date cut-offs, and distributed global ordering."""

from subscope.functions.exprs import as_of_date, int_avg, ratio, stale_before, ym

__all__ = ["as_of_date", "int_avg", "ratio", "stale_before", "ym"]
