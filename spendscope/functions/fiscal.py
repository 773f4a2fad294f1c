"""Fiscal years: FY n runs from 1 October n-1 to 30 September n, inclusive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of fiscal year ``year``."""
    return dt.date(year - 1, 10, 1), dt.date(year, 9, 30)


def fiscal_year(date_col: str | Column = "date_signed") -> Column:
    """Fiscal year of a date as an int; NULL for a NULL date.

    Use it to label rows, not to filter them: a filter on the derived year
    does not reach the Parquet scan, while a filter on date bounds does.
    """
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(F.add_months(col, 3)).cast("int")


def in_fiscal_year(year: int, date_col: str = "date_signed") -> Column:
    """Predicate on date bounds, so Parquet row groups outside the year are skipped."""
    start, end = fiscal_year_bounds(year)
    return F.col(date_col).between(F.lit(start), F.lit(end))


def in_fiscal_years(first: int, last: int, date_col: str = "date_signed") -> Column:
    """Predicate for fiscal years ``first`` to ``last`` inclusive, on date bounds."""
    start, _ = fiscal_year_bounds(first)
    _, end = fiscal_year_bounds(last)
    return F.col(date_col).between(F.lit(start), F.lit(end))
