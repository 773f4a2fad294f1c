"""Column expressions shared by the operators; all are built-in Spark SQL."""

from spendscope.functions.fiscal import (
    fiscal_year,
    fiscal_year_bounds,
    in_fiscal_year,
    in_fiscal_years,
)
from spendscope.functions.keys import (
    COMBO,
    FLAGS,
    PROFILE,
    PROFILES,
    SET_ASIDE_TESTS,
    add_key,
    combo_key,
    defaulted_flags,
    has_combo,
    profile_rows,
)
from spendscope.functions.text import (
    AMOUNT_PATTERN,
    blank_to_null,
    parse_amount,
    parse_iso_date,
    parse_legacy_date,
)

__all__ = [
    "AMOUNT_PATTERN",
    "COMBO",
    "FLAGS",
    "PROFILE",
    "PROFILES",
    "SET_ASIDE_TESTS",
    "add_key",
    "blank_to_null",
    "combo_key",
    "defaulted_flags",
    "fiscal_year",
    "fiscal_year_bounds",
    "has_combo",
    "in_fiscal_year",
    "in_fiscal_years",
    "parse_amount",
    "parse_iso_date",
    "parse_legacy_date",
    "profile_rows",
]
