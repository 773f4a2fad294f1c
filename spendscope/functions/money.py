"""Dollar totals. Sums of decimal(18,2) amounts, and sums of those sums, are decimal(28,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def zero_dollars() -> Column:
    """0 as a dollar total, for groups that nothing contributes to."""
    return F.lit(0).cast(TOTAL_TYPE)


def total_dollars(c: str | Column) -> Column:
    """Sum of dollar amounts or of dollar subtotals, typed decimal(28,2) either way."""
    return F.sum(c).cast(TOTAL_TYPE)
