"""Record checks: every rule a contract action breaks, as a quarantine list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import fiscal_year_bounds


def _missing_code(c: str):
    col = F.col(c)
    return col.isNull() | col.isin("", "NA")


def _bad_value(c: str, allowed: list[str]):
    col = F.col(c)
    return col.isNotNull() & ~col.isin("", *allowed)


def validate_actions(actions: DataFrame, first_year: int = 2012, last_year: int = 2017) -> DataFrame:
    """One row per distinct (record_id, reason) for each rule a record breaks.

    Reasons: ``missing_date``, ``date_out_of_range`` (outside the fiscal
    years), ``missing_amount``, ``missing_combo`` (a code NULL, empty or
    ``NA``) and ``bad_flag`` (a size code other than ``S``/``O`` or a flag
    other than ``YES``/``NO``; blank and NULL are allowed). Values compare
    exactly, so ``s`` and `` YES`` fail.
    """
    start: dt.date = fiscal_year_bounds(first_year)[0]
    end: dt.date = fiscal_year_bounds(last_year)[1]
    date = F.col("date_signed")
    rules = {
        "missing_date": date.isNull(),
        "date_out_of_range": (date < F.lit(start)) | (date > F.lit(end)),
        "missing_amount": F.col("dollars_obligated").isNull(),
        "missing_combo": _missing_code("product_or_service_code") | _missing_code("naics_code"),
        "bad_flag": _bad_value("co_bus_size_determination_code", ["S", "O"])
        | _bad_value("women_owned_flag", ["YES", "NO"])
        | _bad_value("veteran_owned_flag", ["YES", "NO"])
        | _bad_value("eight_a_flag", ["YES", "NO"]),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return (
        actions.select("record_id", F.explode(reasons).alias("reason"))
        .distinct()
    )
