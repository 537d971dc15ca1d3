"""Scalar and aggregate column expressions with the library's exact semantics.

* Months are ``yyyy-MM`` strings, formatted after grouping on the date.
* The average of integers is an integer truncated toward zero
  (``sum div count``), never a rounded double.
* Ratios are computed in exact integer arithmetic and rounded half away from
  zero to two decimals; a zero or null divisor gives null.
* The run date ``as_of`` means "during that day": recent activity is strictly
  after ``as_of - n`` days, stale activity is on or before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ym(col: str | Column) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(col, "yyyy-MM")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def int_avg(name: str) -> Column:
    """Mean of a long column truncated toward zero; null over no values.

    ``sum`` is null exactly when ``count`` is 0, so the integral division
    never divides by zero.
    """
    return F.expr(f"sum({_q(name)}) div count({_q(name)})")


def ratio_sql(numerator: str, denominator: str, precision: int = 5, scale: int = 2) -> str:
    """SQL for ``numerator / denominator`` rounded half away from zero.

    The result in units of ``10**-scale`` is
    ``sign * (2*10**scale*|n| + |d|) div (2*|d|)``, computed in decimals that
    hold any 64-bit operands exactly.  A value too large for
    the result type (a growth rate after a month of one unit, say) is null
    rather than failing the whole report.
    """
    unit = 10**scale
    n, d = f"({numerator})", f"({denominator})"
    units = (
        f"sign({n}) * sign({d}) * ((CAST({2 * unit} AS DECIMAL(10, 0)) * CAST(abs({n}) AS DECIMAL(20, 0)) + abs({d}))"
        f" div (2 * CAST(abs({d}) AS DECIMAL(20, 0))))"
    )
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL "
        f"ELSE TRY_CAST(CAST({units} AS DECIMAL(38, 0)) / {unit} AS DECIMAL({precision}, {scale})) END"
    )


def ratio(numerator: str, denominator: str, precision: int = 5, scale: int = 2) -> Column:
    """Exact, half-away-from-zero rounded ratio of two SQL expressions."""
    return F.expr(ratio_sql(numerator, denominator, precision, scale))


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The run date as a date literal; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(as_of))


def stale_before(as_of: str | dt.date | None, days: int) -> Column:
    """Cut-off date: activity on or before it is ``days`` old or more."""
    return F.date_sub(as_of_date(as_of), days)


def month_of(date_col: str) -> str:
    """Name of the month-partition column that layouts derive from a date
    column (``payment_date`` gives ``payment_month``)."""
    return (date_col[: -len("_date")] if date_col.endswith("_date") else date_col) + "_month"


def since(df: DataFrame, date_col: str, cutoff: Column, strict: bool = False) -> DataFrame:
    """Rows dated on or after ``cutoff`` (after it when ``strict``).

    When ``df`` is a month-partitioned table that carries the month column,
    the same bound is also put on the month, which is a partition filter:
    Spark then skips every older month folder instead of reading it.
    """
    cond = F.col(date_col) > cutoff if strict else F.col(date_col) >= cutoff
    month = month_of(date_col)
    if month in df.columns:
        cond = cond & (F.col(month) >= F.trunc(cutoff, "month"))
    return df.where(cond)
