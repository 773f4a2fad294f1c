"""Addressability pool: every best-in-class vehicle's pairs under all eight profiles.

A pool key is (vehicle, psc, naics, size, women, veteran). The long form is
the main API; ``key_matrix`` and ``value_matrix`` pivot it into one column
per vehicle and profile for presentation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import COMBO, PROFILES, add_key, has_combo, profile_rows
from spendscope.functions.money import total_dollars, zero_dollars
from spendscope.operators.addressability import bic_condition, footprint, profile_columns, vehicle_pair_base

VEHICLE = "official_bic_contract"
PROFILE_NAMES = ["size", "women", "veteran"]


def bic_footprint(actions: DataFrame, training_year: int = 2015) -> DataFrame:
    """Distinct training pairs of each best-in-class vehicle (name neither NULL nor empty)."""
    return footprint(actions, training_year, vehicle_col=VEHICLE).where(bic_condition())


def addressability_pool(actions: DataFrame, training_year: int = 2015) -> DataFrame:
    """Each vehicle's training pairs times the eight profiles, with ``add_key``.

    The profiles come from a fixed eight-element literal array expanded per
    footprint row, so the pool has exactly 8 rows per (vehicle, pair).
    """
    return expand_profiles(bic_footprint(actions, training_year))


def expand_profiles(footprints: DataFrame) -> DataFrame:
    """Eight rows per (vehicle, pair), one per profile, with the combined key.

    The profiles are a fixed eight-element literal expanded per row, so no
    join (and no cross join) is involved.
    """
    return footprints.select(VEHICLE, *COMBO, F.inline(profile_rows())).withColumn(
        "add_key", add_key(*COMBO, *PROFILE_NAMES)
    )


def pool_lookup(
    actions: DataFrame,
    vehicle: str,
    size: str = "S",
    women: str = "YES",
    veteran: str = "YES",
    training_year: int = 2015,
) -> DataFrame:
    """One vehicle's pool keys for one profile."""
    if (size, women, veteran) not in PROFILES:
        raise ValueError(f"profile {(size, women, veteran)} is not one of the pool's eight profiles")
    return (
        footprint(actions, training_year, vehicle_col=VEHICLE, vehicle=vehicle)
        .where(bic_condition())
        .select(VEHICLE, add_key(*COMBO, F.lit(size), F.lit(women), F.lit(veteran)).alias("add_key"))
    )


def pool_and_prices(
    actions: DataFrame, training_year: int = 2015, testing_year: int = 2016
) -> tuple[DataFrame, DataFrame]:
    """The pool and the testing market by pair and defaulted profile, from one base aggregate."""
    base = vehicle_pair_base(actions, [training_year, testing_year], VEHICLE, extra=profile_columns())
    footprints = base.where(
        (F.col("fiscal_year") == training_year) & bic_condition() & has_combo()
    ).select(VEHICLE, *COMBO).distinct()
    market = base.where((F.col("fiscal_year") == testing_year) & has_combo()).groupBy(*COMBO, *PROFILE_NAMES).agg(
        total_dollars("dollars").alias("dollars"), F.sum("rows").cast("bigint").alias("rows")
    )
    return expand_profiles(footprints), market


def pool_values(
    actions: DataFrame,
    training_year: int = 2015,
    testing_year: int = 2016,
    pool: DataFrame | None = None,
    market: DataFrame | None = None,
) -> DataFrame:
    """Every pool key priced by the testing market of its pair and defaulted profile; 0 if none.

    Without a given ``pool`` and ``market`` both come from one base aggregate
    of the two years by (year, vehicle, pair, defaulted profile).
    """
    if pool is None or market is None:
        built_pool, built_market = pool_and_prices(actions, training_year, testing_year)
        pool = built_pool if pool is None else pool
        market = built_market if market is None else market
    priced = lookup_totals(pool, market, [*COMBO, *PROFILE_NAMES], dollars=["dollars"], counts=["rows"])
    return priced.select(VEHICLE, *COMBO, *PROFILE_NAMES, "add_key", "dollars", "rows")


def lookup_totals(
    keys: DataFrame,
    totals: DataFrame,
    on: list[str],
    dollars: list[str] = (),
    counts: list[str] = (),
) -> DataFrame:
    """Each key row with its pre-aggregated totals; 0 for keys that nothing matched.

    ``totals`` holds one row per key (aggregate first, then look up), so the
    left join never multiplies key rows and a key's totals come from one
    aggregation instead of a scan per key.
    """
    filled = {c: F.coalesce(F.col(c), zero_dollars()).alias(c) for c in dollars}
    filled.update({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts})
    joined = keys.join(totals.select(*on, *dollars, *counts), on, "left")
    return joined.select(*[filled.get(c, F.col(c)) for c in joined.columns])


def pool_value_report(priced: DataFrame) -> DataFrame:
    """Per pool vehicle: pairs, keys, keys with spend and the pool's dollars."""
    return priced.groupBy(VEHICLE).agg(
        F.countDistinct(*COMBO).alias("footprint_combos"),
        F.count(F.lit(1)).alias("pool_keys"),
        F.count_if(F.col("rows") > 0).alias("priced_keys"),
        total_dollars("dollars").alias("pool_dollars"),
    )


def matrix_labels(vehicles: Sequence[str]) -> list[str]:
    """Column labels ``number_vehicle_size_women_veteran``: vehicles in the given order,
    profiles in matrix order within each vehicle.

    The vehicle's number keeps names apart that differ by case only."""
    return [f"{i}_{v}_{s}_{w}_{t}" for i, v in enumerate(vehicles, 1) for s, w, t in PROFILES]


def _wide(long: DataFrame, value: str, vehicles: Sequence[str]) -> DataFrame:
    """Pivot (vehicle, profile, pair, value) into one column per vehicle and profile.

    Cell ``position`` numbers the pairs of each column in pair order; a column
    shorter than the longest is NULL-padded by the pivot.
    """
    number = F.array_position(F.array(*map(F.lit, vehicles)), F.col(VEHICLE)).cast("string")
    label = F.concat_ws("_", number, VEHICLE, *PROFILE_NAMES)
    w = Window.partitionBy(VEHICLE, *PROFILE_NAMES).orderBy(*COMBO)
    cells = long.where(F.col(VEHICLE).isin(list(vehicles))).select(
        label.alias("label"), F.row_number().over(w).alias("position"), F.col(value).alias("value")
    )
    return cells.groupBy("position").pivot("label", matrix_labels(vehicles)).agg(F.first("value"))


def key_matrix(pool: DataFrame, vehicles: Sequence[str]) -> DataFrame:
    """The pool's keys in wide form: one column per vehicle and profile, NULL-padded."""
    return _wide(pool, "add_key", vehicles)


def value_matrix(priced: DataFrame, vehicles: Sequence[str]) -> DataFrame:
    """Pool values in the key-matrix layout: NULL for padding, 0 for keys without spend."""
    return _wide(priced, "dollars", vehicles)
