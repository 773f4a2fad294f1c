"""Row-level cleaning, keys, filters and the fiscal-year split."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import (
    COMBO,
    PROFILE,
    SET_ASIDE_TESTS,
    add_key,
    combo_key,
    defaulted_flags,
    fiscal_year,
    in_fiscal_year,
    in_fiscal_years,
)


def normalize_flags(df: DataFrame) -> DataFrame:
    """Default missing size to ``O`` and missing women and veteran flags to ``NO``."""
    return df.withColumns(defaulted_flags())


def recode_size(df: DataFrame, size_col: str = "co_bus_size_determination_code") -> DataFrame:
    """Size code ``S`` becomes ``YES`` and ``O`` becomes ``NO``; others are unchanged."""
    c = F.col(size_col)
    return df.withColumn(size_col, F.when(c == "S", "YES").when(c == "O", "NO").otherwise(c))


def with_combo_key(df: DataFrame, name: str = "psc_naics") -> DataFrame:
    """Add the ``psc_naics`` label."""
    return df.withColumn(name, combo_key())


def with_add_key(df: DataFrame, name: str = "add_key") -> DataFrame:
    """Add ``psc_naics_size_women_veteran`` from the row's own flags."""
    return df.withColumn(name, add_key(*COMBO, *PROFILE))


def filter_date_range(df: DataFrame, start, end, date_col: str = "date_signed") -> DataFrame:
    """Rows signed from ``start`` to ``end`` inclusive; the bounds reach the scan."""
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def train_test_split(
    df: DataFrame, training_year: int = 2015, testing_year: int = 2016
) -> tuple[DataFrame, DataFrame]:
    """The training and testing fiscal years as two lazily filtered DataFrames."""
    return df.where(in_fiscal_year(training_year)), df.where(in_fiscal_year(testing_year))


def with_fiscal_year(df: DataFrame, first: int, last: int, name: str = "fiscal_year") -> DataFrame:
    """Keep fiscal years ``first`` to ``last`` (date bounds, pushed down) and label each row."""
    return df.where(in_fiscal_years(first, last)).withColumn(name, fiscal_year())


def fiscal_year_slices(df: DataFrame, first: int = 2012, last: int = 2017) -> DataFrame:
    """Row count and first and last signing date of each fiscal year, empty years included.

    One grouped aggregate over one scan, instead of a job per year. The list
    of years is a parameter-sized literal, so it is built without a join.
    """
    years = df.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("fiscal_year"))
    stats = (
        with_fiscal_year(df, first, last)
        .groupBy("fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("date_signed").alias("first_date"),
            F.max("date_signed").alias("last_date"),
        )
    )
    return years.join(stats, "fiscal_year", "left").select(
        "fiscal_year",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "first_date",
        "last_date",
    )


def filter_psc(df: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Rows whose product or service code equals a listed code exactly."""
    codes = sorted(set(codes))
    if not codes:
        return df.where(F.lit(False))
    return df.where(F.col("product_or_service_code").isin(codes))


def filter_vehicle(df: DataFrame, vehicle: str, vehicle_col: str = "contract_name") -> DataFrame:
    """One vehicle's rows, matched exactly."""
    return df.where(F.col(vehicle_col) == F.lit(vehicle))


def filter_inventory(inventory: DataFrame, agency: str | None = "GSA", tier: str | None = "BIC") -> DataFrame:
    """Inventory rows of one managing agency and tier; ``None`` drops that condition."""
    cond = F.lit(True)
    if agency is not None:
        cond = cond & (F.col("managing_agency") == F.lit(agency))
    if tier is not None:
        cond = cond & (F.col("tier") == F.lit(tier))
    return inventory.where(cond)


def set_aside_condition(sb: bool = False, wo: bool = False, vo: bool = False, eighta: bool = False) -> Column:
    """Conjunction of the switched-on set-aside tests, on raw values; all off keeps every row."""
    wanted = {"sb": sb, "wo": wo, "vo": vo, "eighta": eighta}
    cond = F.lit(True)
    for name, on in wanted.items():
        if on:
            col, value = SET_ASIDE_TESTS[name]
            cond = cond & (F.col(col) == F.lit(value))
    return cond


def filter_set_aside(df: DataFrame, sb: bool = False, wo: bool = False, vo: bool = False, eighta: bool = False) -> DataFrame:
    """Rows meeting every switched-on set-aside test."""
    return df.where(set_aside_condition(sb, wo, vo, eighta))


PREPARED_COLUMNS = [
    "record_id",
    "split",
    "date_signed",
    "dollars_obligated",
    "product_or_service_code",
    "naics_code",
    "co_bus_size_determination_code",
    "women_owned_flag",
    "veteran_owned_flag",
    "eight_a_flag",
    "contract_name",
    "official_bic_contract",
    "reference_piid",
    "level_1_category",
    "add_key",
]


def prepare_transactions(actions: DataFrame, training_year: int = 2015, testing_year: int = 2016) -> DataFrame:
    """Default flags, add the combined key and label each row ``training`` or ``testing``.

    Rows outside both years, NULL dates included, are dropped. The two years
    are read in one scan; the date bounds reach Parquet.
    """
    train_start, train_end = in_fiscal_year(training_year), in_fiscal_year(testing_year)
    return (
        actions.where(train_start | train_end)
        .withColumn("split", F.when(train_start, F.lit("training")).otherwise(F.lit("testing")))
        .transform(normalize_flags)
        .transform(with_add_key)
        .select(*PREPARED_COLUMNS)
    )
