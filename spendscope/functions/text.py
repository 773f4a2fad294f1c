"""Cleaning and typing of text fields from extracts and legacy exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount is an optional minus sign, digits, and optionally a point with one
# or two digits. Anything else ('$1,234.00', '12.345', '1e5') is not an amount.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_MIDNIGHT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\z"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def blank_to_null(c: str | Column) -> Column:
    """The empty string and the exact text ``NA`` become NULL; other text is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin("", "NA"), col)


def parse_amount(c: str | Column) -> Column:
    """Decimal(18,2) for a well-formed amount, else NULL (never an error)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(AMOUNT_PATTERN), col.try_cast("decimal(18,2)"))


def parse_iso_date(c: str | Column) -> Column:
    """Date for ``yyyy-MM-dd`` naming a real calendar day, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def parse_legacy_date(c: str | Column) -> Column:
    """Date for ``yyyy-MM-dd``, ``yyyy-MM-dd 00:00:00`` or ``MM/dd/yyyy``, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(ISO_MIDNIGHT_PATTERN), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
        .when(col.rlike(US_DATE_PATTERN), F.try_to_date(col, "MM/dd/yyyy"))
    )
