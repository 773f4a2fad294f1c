"""Jobs for managing contract vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import vehicles as ops
from spendscope.sources import job_dir, read_actions, read_inventory, write_table


def harmonize_vehicle_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One name per vehicle: writes both tables with it and returns every spelling found.

    A second run over the written tables finds one spelling per vehicle and changes nothing.
    """
    out_dir = out_dir or job_dir(spark, "harmonize_vehicle_names")
    actions, inventory = read_actions(spark, tables_dir), read_inventory(spark, tables_dir)
    spellings = write_table(ops.vehicle_spellings(actions, inventory), f"{out_dir}/vehicle_names")
    write_table(ops.rename_vehicles(actions, spellings, ops.ACTION_NAMES), f"{out_dir}/contract_actions.parquet")
    write_table(ops.rename_vehicles(inventory, spellings, ["contract_name"]), f"{out_dir}/contract_inventory.parquet")
    return spellings


def contract_ceiling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts with obligations above their ceiling or orders outside their ordering period."""
    return ops.contract_ceiling_audit(read_actions(spark, tables_dir), read_inventory(spark, tables_dir))


def vehicle_migration_plan(spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016) -> DataFrame:
    """The best-in-class vehicle best placed to take each agency's open spend on a code pair."""
    return ops.vehicle_migration_plan(read_actions(spark, tables_dir), training_year, testing_year)


def vendor_concentration(spark: SparkSession, tables_dir: str, top: int = 4) -> DataFrame:
    """The share of each vehicle's yearly dollars that its top vendors hold."""
    return ops.vendor_concentration(read_actions(spark, tables_dir), top)


def spend_under_management(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars per year, agency and category by the tier of the contracts they went through."""
    return ops.spend_under_management(read_actions(spark, tables_dir), read_inventory(spark, tables_dir))


def vehicle_consolidation_order(spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016) -> DataFrame:
    """Best-in-class vehicles ranked by the market dollars each adds to those before it."""
    return ops.vehicle_consolidation_order(read_actions(spark, tables_dir), training_year, testing_year)
