"""Summary jobs: preparation, slices, lists, totals, set-aside roll-ups, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendscope.functions import in_fiscal_year
from spendscope.operators import approx, prepare, quality, summaries
from spendscope.operators.current import current_actions
from spendscope.operators.market import select_vehicle_ids
from spendscope.sources import job_dir, read_actions, read_inventory, write_table

DEFAULT_PSC = ("D302", "R408", "7030", "0100")


def prepare_transactions(
    spark: SparkSession,
    tables_dir: str,
    training_year: int = 2015,
    testing_year: int = 2016,
    out_dir: str | None = None,
) -> DataFrame:
    """Default flags, add the combined key, split into training and testing years.

    Writes the two sets as two tables, ``training`` and ``testing``, each from its own
    year's part of the actions, and returns both as one DataFrame with a ``split`` column.
    """
    out_dir = out_dir or job_dir(spark, "prepare_transactions")
    prepared = prepare.prepare_transactions(read_actions(spark, tables_dir), training_year, testing_year)
    training = write_table(prepared.where(in_fiscal_year(training_year) & (prepared.split == "training")), f"{out_dir}/training")
    testing = write_table(prepared.where(in_fiscal_year(testing_year) & (prepared.split == "testing")), f"{out_dir}/testing")
    return training.unionByName(testing).select(*prepare.PREPARED_COLUMNS)


def fiscal_year_slices(
    spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2017, out_dir: str | None = None
) -> DataFrame:
    """Row count and first and last signing date of each fiscal year.

    Also writes the actions partitioned by fiscal year, so each slice is its
    own partition that later jobs read with partition pruning.
    """
    out_dir = out_dir or job_dir(spark, "fiscal_year_slices")
    actions = read_actions(spark, tables_dir)
    write_table(prepare.with_fiscal_year(actions, first_year, last_year), f"{out_dir}/slices", ["fiscal_year"])
    return prepare.fiscal_year_slices(actions, first_year, last_year)


def filter_psc(spark: SparkSession, tables_dir: str, codes: Sequence[str] = DEFAULT_PSC) -> DataFrame:
    """Actions whose product or service code is in a list."""
    return prepare.filter_psc(read_actions(spark, tables_dir), codes)


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest signing date, row count and missing dates."""
    return summaries.date_range(read_actions(spark, tables_dir))


def distinct_psc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product or service codes as stored, NULL included, with row counts."""
    return summaries.distinct_psc(read_actions(spark, tables_dir))


def list_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct best-in-class vehicle names carried on actions."""
    return summaries.list_vehicles(read_actions(spark, tables_dir))


def select_bic_vehicles(spark: SparkSession, tables_dir: str, agency: str = "GSA", tier: str = "BIC") -> DataFrame:
    """Contract ids of the inventory's vehicles of one agency and tier."""
    return select_vehicle_ids(read_inventory(spark, tables_dir), agency, tier)


def category_totals(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Obligated dollars per level-1 category in the training year (chart data)."""
    return summaries.category_totals(read_actions(spark, tables_dir), year)


def category_totals_current(
    spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2017
) -> DataFrame:
    """Dollars per fiscal year and category over current action versions."""
    needed = ["date_signed", "level_1_category", "dollars_obligated"]
    current = current_actions(read_actions(spark, tables_dir), needed)
    return summaries.category_totals_by_year(current, first_year, last_year)


def contract_total(spark: SparkSession, tables_dir: str, vehicle: str = "KESTREL", year: int = 2015) -> DataFrame:
    """Total dollars on one vehicle's actions in the training year."""
    return summaries.contract_total(read_actions(spark, tables_dir), vehicle, year)


def contract_totals_by_fy(
    spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2017
) -> DataFrame:
    """Dollars and actions per vehicle and fiscal year."""
    return summaries.contract_totals_by_fy(read_actions(spark, tables_dir), first_year, last_year)


def combo_market_totals(
    spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2017
) -> DataFrame:
    """Market dollars and actions per fiscal year and code pair, with the small-business part."""
    return summaries.combo_market_totals(read_actions(spark, tables_dir), first_year, last_year)


def small_business_share_by_vehicle(
    spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2017
) -> DataFrame:
    """Share of each vehicle's dollars that went to small businesses, per fiscal year."""
    return summaries.small_business_share_by_vehicle(read_actions(spark, tables_dir), first_year, last_year)


def obligations_matrix(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Training dollars by best-in-class vehicle, code pair and the four raw flags."""
    return summaries.obligations_matrix(read_actions(spark, tables_dir), year)


def set_aside_obligations(
    spark: SparkSession,
    tables_dir: str,
    vehicle: str = "KESTREL",
    sb: bool = True,
    wo: bool = True,
    vo: bool = False,
    eighta: bool = False,
    year: int = 2015,
) -> DataFrame:
    """One best-in-class vehicle's training dollars per code pair under set-aside flags."""
    return summaries.set_aside_obligations(read_actions(spark, tables_dir), vehicle, sb, wo, vo, eighta, year)


def set_aside_rollup(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Training dollars per vehicle and code pair under all 16 set-aside settings."""
    return summaries.set_aside_rollup(read_actions(spark, tables_dir), year)


def approx_footprint_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct code pairs per vehicle and fiscal year."""
    return approx.approx_footprint_size(read_actions(spark, tables_dir))


def approx_distinct_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vendors per vehicle and fiscal year."""
    return approx.approx_distinct_vendors(read_actions(spark, tables_dir))


def validate_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rule each action record breaks, written to a quarantine table."""
    out_dir = out_dir or job_dir(spark, "validate_actions")
    return write_table(quality.validate_actions(read_actions(spark, tables_dir)), f"{out_dir}/quarantine")
