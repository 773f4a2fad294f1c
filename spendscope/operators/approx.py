"""Approximate distinct counts per vehicle and fiscal year (HyperLogLog++ sketches).

Each group keeps a fixed-size sketch, so memory does not grow with the
number of distinct values and the partial sketches merge after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import COMBO, has_combo
from spendscope.operators.prepare import with_fiscal_year


def approx_footprint_size(
    actions: DataFrame, first_year: int = 2012, last_year: int = 2017, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct (psc, naics) pairs per vehicle and fiscal year."""
    return (
        with_fiscal_year(actions, first_year, last_year)
        .where(F.col("contract_name").isNotNull() & has_combo())
        .groupBy("contract_name", "fiscal_year")
        .agg(F.approx_count_distinct(F.struct(*COMBO), rsd).alias("approx_combos"))
    )


def approx_distinct_vendors(
    actions: DataFrame, first_year: int = 2012, last_year: int = 2017, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct vendor numbers per vehicle and fiscal year."""
    return (
        with_fiscal_year(actions, first_year, last_year)
        .where(F.col("contract_name").isNotNull() & F.col("vendor_duns").isNotNull())
        .groupBy("contract_name", "fiscal_year")
        .agg(F.approx_count_distinct("vendor_duns", rsd).alias("approx_vendors"))
    )
