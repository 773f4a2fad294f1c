"""Addressable-spend jobs: footprints, the market on them, and its breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import addressability as ops
from spendscope.operators import summaries
from spendscope.operators.current import current_actions
from spendscope.operators.prepare import prepare_transactions
from spendscope.sources import job_dir, read_actions, read_inventory, write_table


def footprint(spark: SparkSession, tables_dir: str, training_year: int = 2015) -> DataFrame:
    """Distinct code pairs each vehicle (contract_name) sold in the training year."""
    return ops.footprint(read_actions(spark, tables_dir), training_year)


def addressability_matrix(
    spark: SparkSession,
    tables_dir: str,
    vehicle: str = "KESTREL",
    size: str = "O",
    women: str = "NO",
    veteran: str = "NO",
    training_year: int = 2015,
) -> DataFrame:
    """One vehicle's training pairs stamped with a requested supplier profile."""
    return ops.addressability_matrix(read_actions(spark, tables_dir), vehicle, size, women, veteran, training_year)


def market_transactions(
    spark: SparkSession, tables_dir: str, vehicle: str = "KESTREL", training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Testing-year actions, on any vehicle or none, on one vehicle's training pairs."""
    return ops.market_transactions(read_actions(spark, tables_dir), vehicle, training_year, testing_year)


def addressable_spend(
    spark: SparkSession, tables_dir: str, vehicle: str = "KESTREL", training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Testing-year market dollars on the pairs a vehicle sold in the training year."""
    return ops.addressable_spend(read_actions(spark, tables_dir), vehicle, training_year, testing_year)


def addressable_spend_null_keys(
    spark: SparkSession, tables_dir: str, vehicle: str = "KESTREL", training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Addressable spend where a missing code matches a missing code."""
    return ops.addressable_spend(
        read_actions(spark, tables_dir), vehicle, training_year, testing_year, match_null_keys=True
    )


def addressable_spend_report(
    spark: SparkSession,
    tables_dir: str,
    vehicle: str = "KESTREL",
    training_year: int = 2015,
    testing_year: int = 2016,
    out_dir: str | None = None,
) -> DataFrame:
    """Entry job for one vehicle.

    Prepares the actions (defaulted flags, keys, fiscal-year split) and writes
    the training and testing sets, writes the training-year category totals
    as chart data, and returns one row with the sizes of both years, the
    vehicle's footprint and total, and its addressable testing-year market.
    """
    out_dir = out_dir or job_dir(spark, "addressable_spend_report")
    actions = read_actions(spark, tables_dir)
    prepared = write_table(
        prepare_transactions(actions, training_year, testing_year), f"{out_dir}/prepared", ["split"]
    )
    training = prepared.where(prepared.split == "training")
    write_table(summaries.category_totals(training, training_year), f"{out_dir}/category_totals")
    return ops.addressable_spend_report(prepared, vehicle, training_year, testing_year)


def profile_transactions(
    spark: SparkSession,
    tables_dir: str,
    vehicle: str = "KESTREL",
    size: str = "O",
    women: str = "NO",
    veteran: str = "NO",
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Testing actions on the footprint whose defaulted profile equals the requested one."""
    return ops.profile_transactions(
        read_actions(spark, tables_dir), vehicle, size, women, veteran, training_year, testing_year
    )


def addressable_spend_by_profile(
    spark: SparkSession,
    tables_dir: str,
    vehicle: str = "KESTREL",
    size: str = "O",
    women: str = "NO",
    veteran: str = "NO",
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Addressable spend limited to actions of one exact defaulted supplier profile."""
    return ops.addressable_spend_by_profile(
        read_actions(spark, tables_dir), vehicle, size, women, veteran, training_year, testing_year
    )


def addressable_spend_all_profiles(
    spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Addressable spend of every vehicle under each of the eight profiles."""
    return ops.addressable_spend_all_profiles(read_actions(spark, tables_dir), training_year, testing_year)


def addressable_spend_set_aside(
    spark: SparkSession,
    tables_dir: str,
    vehicle: str = "KESTREL",
    sb: bool = True,
    wo: bool = True,
    vo: bool = False,
    eighta: bool = False,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Addressable spend of one vehicle limited to actions meeting set-aside conditions."""
    return ops.addressable_spend_set_aside(
        read_actions(spark, tables_dir), vehicle, sb, wo, vo, eighta, training_year, testing_year
    )


def addressable_spend_all(
    spark: SparkSession, tables_dir: str, agency: str = "GSA", training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Footprint size and addressable spend of every vehicle an agency manages."""
    inventory = read_inventory(spark, tables_dir)
    vehicles = inventory.where(inventory.managing_agency == agency).select("contract_name")
    return ops.addressable_spend_all(read_actions(spark, tables_dir), vehicles, training_year, testing_year)


def addressable_spend_current(
    spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Addressable spend of every vehicle on current action versions only."""
    needed = ["date_signed", "contract_name", "product_or_service_code", "naics_code", "dollars_obligated"]
    current = current_actions(read_actions(spark, tables_dir), needed)
    return ops.addressable_spend_all(current, None, training_year, testing_year)


def addressable_spend_by_category(
    spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Each vehicle's addressable testing-year market split by spend category."""
    return ops.addressable_spend_by_category(read_actions(spark, tables_dir), training_year, testing_year)


def addressable_capture_rate(
    spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Share of each vehicle's addressable testing-year market that it captured itself."""
    return ops.addressable_capture_rate(read_actions(spark, tables_dir), training_year, testing_year)


def addressable_by_contract(
    spark: SparkSession, tables_dir: str, vehicle: str = "KESTREL", training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """One vehicle's addressable spend broken down by the vehicle that holds it."""
    return ops.addressable_by_contract(read_actions(spark, tables_dir), vehicle, training_year, testing_year)


def reconcile_footprint_totals(spark: SparkSession, tables_dir: str, training_year: int = 2015) -> DataFrame:
    """Each vehicle's training total against its footprint dollars and the market on it."""
    return ops.reconcile_footprint_totals(read_actions(spark, tables_dir), training_year)


def addressable_spend_backtest(
    spark: SparkSession, tables_dir: str, first_year: int = 2012, last_year: int = 2017
) -> DataFrame:
    """Addressable spend for every vehicle over each consecutive pair of fiscal years."""
    return ops.addressable_spend_backtest(read_actions(spark, tables_dir), first_year, last_year)


def addressable_market_union(
    spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016
) -> DataFrame:
    """Testing dollars addressable by at least one best-in-class vehicle, each action once."""
    return ops.addressable_market_union(read_actions(spark, tables_dir), training_year, testing_year)


def footprint_overlap(spark: SparkSession, tables_dir: str, training_year: int = 2015) -> DataFrame:
    """Training pairs shared by each two best-in-class vehicles."""
    return ops.footprint_overlap(read_actions(spark, tables_dir), training_year)
