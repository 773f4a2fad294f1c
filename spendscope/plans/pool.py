"""Pool jobs: keys of every best-in-class vehicle under each profile, and their value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import pool as ops
from spendscope.sources import job_dir, read_actions, write_table


def addressability_pool(spark: SparkSession, tables_dir: str, training_year: int = 2015) -> DataFrame:
    """Every best-in-class vehicle's training pairs times the eight profiles."""
    return ops.addressability_pool(read_actions(spark, tables_dir), training_year)


def pool_lookup(
    spark: SparkSession,
    tables_dir: str,
    vehicle: str = "KESTREL",
    size: str = "S",
    women: str = "YES",
    veteran: str = "YES",
    training_year: int = 2015,
) -> DataFrame:
    """One vehicle's pool keys for one profile."""
    return ops.pool_lookup(read_actions(spark, tables_dir), vehicle, size, women, veteran, training_year)


def pool_values(spark: SparkSession, tables_dir: str, training_year: int = 2015, testing_year: int = 2016) -> DataFrame:
    """Each pool key priced by the testing market of its pair and defaulted profile."""
    priced = ops.pool_values(read_actions(spark, tables_dir), training_year, testing_year)
    return priced.select(ops.VEHICLE, "add_key", "dollars", "rows")


def _vehicles(pool: DataFrame, vehicles: Sequence[str] | None) -> list[str]:
    """Matrix vehicles: the given list, or the pool's vehicle names in sorted order.

    The names are one row per vehicle, a list bounded by the number of
    vehicles, and become the pivot's column list.
    """
    if vehicles is not None:
        return list(vehicles)
    return [r[0] for r in pool.select(ops.VEHICLE).distinct().orderBy(ops.VEHICLE).collect()]


def key_matrix(
    spark: SparkSession, tables_dir: str, vehicles: Sequence[str] | None = None, training_year: int = 2015
) -> DataFrame:
    """The pool in wide form: one column of keys per vehicle and profile, NULL-padded."""
    pool = ops.addressability_pool(read_actions(spark, tables_dir), training_year)
    return ops.key_matrix(pool, _vehicles(pool, vehicles))


def value_matrix(
    spark: SparkSession,
    tables_dir: str,
    vehicles: Sequence[str] | None = None,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Pool values in the key-matrix layout: NULL padding, 0 for keys without spend."""
    priced = ops.pool_values(read_actions(spark, tables_dir), training_year, testing_year)
    return ops.value_matrix(priced, _vehicles(priced, vehicles))


def pool_value_report(
    spark: SparkSession,
    tables_dir: str,
    training_year: int = 2015,
    testing_year: int = 2016,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and price the pool, write both tables, and summarise each vehicle."""
    out_dir = out_dir or job_dir(spark, "pool_value_report")
    actions = read_actions(spark, tables_dir)
    pool, market = ops.pool_and_prices(actions, training_year, testing_year)
    pool = write_table(pool, f"{out_dir}/pool")
    priced = ops.pool_values(actions, training_year, testing_year, pool=pool, market=market)
    priced = write_table(priced, f"{out_dir}/pool_values")
    return ops.pool_value_report(priced)
