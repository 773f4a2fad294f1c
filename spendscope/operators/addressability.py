"""Footprints and addressable spend.

A vehicle's *footprint* is the set of (product or service code, industry
code) pairs it sold in the training year. Its *addressable spend* is what the
whole market -- every action on any vehicle or none -- spent on those pairs in
the testing year.

Every measure here aggregates the market by code pair first and only then
joins the footprints. Partial aggregation runs before the shuffle, so a hot
code pair costs one row per task instead of one row per action, and the join
sees two tables of distinct pairs instead of the action table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import (
    COMBO,
    fiscal_year,
    PROFILE,
    add_key,
    defaulted_flags,
    has_combo,
    in_fiscal_year,
    profile_rows,
)
from spendscope.functions.money import total_dollars, zero_dollars
from spendscope.operators.prepare import set_aside_condition
from spendscope.sources.storage import job_dir, shared_dir, write_table



def _dollars(name: str = "dollars") -> Column:
    return F.sum("dollars_obligated").alias(name)


def _rows(name: str = "rows") -> Column:
    return F.count(F.lit(1)).alias(name)


def footprint(
    actions: DataFrame,
    training_year: int = 2015,
    vehicle_col: str = "contract_name",
    vehicle: str | None = None,
    include_null_codes: bool = False,
) -> DataFrame:
    """Distinct (vehicle, psc, naics) of the training year.

    Vehicles are compared exactly; a NULL vehicle is in no footprint, nor is a
    row with a NULL code unless ``include_null_codes`` is set.
    """
    cond = in_fiscal_year(training_year) & F.col(vehicle_col).isNotNull()
    if not include_null_codes:
        cond = cond & has_combo()
    if vehicle is not None:
        cond = cond & (F.col(vehicle_col) == F.lit(vehicle))
    return actions.where(cond).select(vehicle_col, *COMBO).distinct()


def combo_market(
    actions: DataFrame,
    year: int,
    by: list[str] | None = None,
    condition: Column | None = None,
    include_null_codes: bool = False,
) -> DataFrame:
    """Market dollars and rows of one fiscal year per code pair (and ``by`` columns)."""
    cond = in_fiscal_year(year)
    if not include_null_codes:
        cond = cond & has_combo()
    if condition is not None:
        cond = cond & condition
    return actions.where(cond).groupBy(*COMBO, *(by or [])).agg(_dollars(), _rows())


def vehicle_pair_base(
    actions: DataFrame,
    years: list[int],
    vehicle_col: str = "contract_name",
    materialize: bool = True,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Dollars and rows per (fiscal_year, vehicle, psc, naics) of the given years, in one scan.

    NULL vehicles and NULL codes are groups of their own, so the table holds
    the whole market as well as every vehicle's footprint. ``extra`` adds
    grouping columns, such as the defaulted supplier profile. Jobs that need
    both derive them from this one aggregate; with ``materialize`` it is
    checkpointed to the shared folder, so each branch reads the small
    aggregate instead of scanning the action table again.
    """
    cond = F.lit(False)
    for year in years:
        cond = cond | in_fiscal_year(year)
    keys = [c.alias(name) for name, c in (extra or {}).items()]
    base = (
        actions.where(cond)
        .groupBy(fiscal_year().alias("fiscal_year"), vehicle_col, *COMBO, *keys)
        .agg(_dollars(), _rows())
    )
    if materialize:
        shared_dir(actions.sparkSession)
        base = base.checkpoint(eager=True)
    return base


def _base_footprint(base: DataFrame, year: int, vehicle_col: str) -> DataFrame:
    return (
        base.where((F.col("fiscal_year") == year) & F.col(vehicle_col).isNotNull() & has_combo())
        .select(vehicle_col, *COMBO)
        .distinct()
    )


def _base_market(base: DataFrame, year: int, by: list[str] | None = None, with_null_codes: bool = False) -> DataFrame:
    cond = F.col("fiscal_year") == year
    if not with_null_codes:
        cond = cond & has_combo()
    return (
        base.where(cond)
        .groupBy(*COMBO, *(by or []))
        .agg(total_dollars("dollars").alias("dollars"), F.sum("rows").cast("bigint").alias("rows"))
    )


def profile_columns() -> dict[str, Column]:
    """The defaulted supplier profile as (size, women, veteran)."""
    flags = defaulted_flags()
    return {
        "size": flags["co_bus_size_determination_code"],
        "women": flags["women_owned_flag"],
        "veteran": flags["veteran_owned_flag"],
    }


def addressability_matrix(
    actions: DataFrame,
    vehicle: str,
    size: str = "O",
    women: str = "NO",
    veteran: str = "NO",
    training_year: int = 2015,
) -> DataFrame:
    """One vehicle's training pairs, each stamped with the requested profile.

    The rows' own flags play no part: every pair gets the given profile.
    """
    return (
        footprint(actions, training_year, vehicle=vehicle)
        .withColumns(
            {
                "co_bus_size_determination_code": F.lit(size),
                "women_owned_flag": F.lit(women),
                "veteran_owned_flag": F.lit(veteran),
            }
        )
        .withColumn("add_key", add_key(*COMBO, *PROFILE))
    )


def market_transactions(
    actions: DataFrame,
    vehicle: str,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Every testing-year row, on any vehicle or none, whose pair is in the footprint.

    A left semi join: each row appears as often as it occurs, whatever the
    footprint's size. The footprint is written first, so Spark knows its size
    and broadcasts it if it is small, before any testing-year row is shuffled.
    """
    keys = footprint(actions, training_year, vehicle=vehicle).select(*COMBO)
    keys = write_table(keys, f"{job_dir(actions.sparkSession, 'market-transactions')}/footprint")
    return (
        actions.where(in_fiscal_year(testing_year) & has_combo())
        .join(keys, COMBO, "left_semi")
        .select("record_id", "contract_name", *COMBO, "dollars_obligated")
    )


def profile_transactions(
    actions: DataFrame,
    vehicle: str,
    size: str = "O",
    women: str = "NO",
    veteran: str = "NO",
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Testing rows in the footprint whose defaulted profile equals the given one.

    The footprint is written first, so that it can be broadcast if it is small.
    """
    keys = footprint(actions, training_year, vehicle=vehicle).select(*COMBO)
    keys = write_table(keys, f"{job_dir(actions.sparkSession, 'profile-transactions')}/footprint")
    flags = defaulted_flags()
    profile = (
        (flags["co_bus_size_determination_code"] == F.lit(size))
        & (flags["women_owned_flag"] == F.lit(women))
        & (flags["veteran_owned_flag"] == F.lit(veteran))
    )
    return (
        actions.where(in_fiscal_year(testing_year) & has_combo() & profile)
        .join(keys, COMBO, "left_semi")
        .withColumns(flags)
        .select("record_id", *COMBO, *PROFILE, "dollars_obligated")
    )


def _spend_of(keys: DataFrame, market: DataFrame, group: list[str], on: list[str] | Column = COMBO) -> DataFrame:
    """Join footprint keys to market aggregates and total them per ``group``."""
    joined = keys.join(market, on, "inner")
    if group:
        agg = joined.groupBy(*group)
    else:
        agg = joined.groupBy()
    return agg.agg(
        F.coalesce(total_dollars("dollars"), zero_dollars()).alias("addressable_dollars"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def addressable_spend(
    actions: DataFrame,
    vehicle: str,
    training_year: int = 2015,
    testing_year: int = 2016,
    match_null_keys: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """One row: testing-year market dollars and rows on one vehicle's training pairs.

    ``match_null_keys`` lets a NULL code match a NULL code, through null-safe
    equality in the join; ``condition`` limits the counted testing rows.
    """
    keys = footprint(actions, training_year, vehicle=vehicle, include_null_codes=match_null_keys).select(*COMBO)
    market = combo_market(actions, testing_year, condition=condition, include_null_codes=match_null_keys)
    if match_null_keys:
        k, m = keys.alias("k"), market.alias("m")
        on = F.col("k.product_or_service_code").eqNullSafe(F.col("m.product_or_service_code")) & F.col(
            "k.naics_code"
        ).eqNullSafe(F.col("m.naics_code"))
        joined = k.join(m, on, "inner").select("m.dollars", "m.rows")
        total = joined.groupBy().agg(
            F.coalesce(total_dollars("dollars"), zero_dollars()).alias("addressable_dollars"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    else:
        total = _spend_of(keys, market, [])
    return total.select(F.lit(vehicle).alias("vehicle"), "addressable_dollars", "rows")


def addressable_spend_set_aside(
    actions: DataFrame,
    vehicle: str,
    sb: bool = True,
    wo: bool = True,
    vo: bool = False,
    eighta: bool = False,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Addressable spend counting only testing rows that pass the set-aside tests."""
    total = addressable_spend(
        actions,
        vehicle,
        training_year,
        testing_year,
        condition=set_aside_condition(sb, wo, vo, eighta),
    )
    return total.select(
        "vehicle",
        F.lit(sb).alias("sb"),
        F.lit(wo).alias("wo"),
        F.lit(vo).alias("vo"),
        F.lit(eighta).alias("eighta"),
        "addressable_dollars",
        "rows",
    )


def addressable_spend_by_profile(
    actions: DataFrame,
    vehicle: str,
    size: str = "O",
    women: str = "NO",
    veteran: str = "NO",
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Addressable spend limited to testing rows of one exact defaulted profile."""
    flags = defaulted_flags()
    profile = (
        (flags["co_bus_size_determination_code"] == F.lit(size))
        & (flags["women_owned_flag"] == F.lit(women))
        & (flags["veteran_owned_flag"] == F.lit(veteran))
    )
    total = addressable_spend(actions, vehicle, training_year, testing_year, condition=profile)
    return total.select(
        "vehicle",
        F.lit(size).alias("size"),
        F.lit(women).alias("women"),
        F.lit(veteran).alias("veteran"),
        "addressable_dollars",
        "rows",
    )


def addressable_spend_all(
    actions: DataFrame,
    vehicles: DataFrame | None = None,
    training_year: int = 2015,
    testing_year: int = 2016,
    vehicle_col: str = "contract_name",
) -> DataFrame:
    """Footprint size and addressable spend of every vehicle, in one plan.

    ``vehicles`` (one ``vehicle_col`` column) lists the vehicles to report,
    also those without actions; by default every vehicle with a footprint.
    Each footprint pair is left-joined to the market of its pair once, so the
    pair count and the spend come out of one aggregation. Vehicles overlap,
    so the rows must not be added into a market total.
    """
    base = vehicle_pair_base(actions, [training_year, testing_year], vehicle_col)
    fp = _base_footprint(base, training_year, vehicle_col)
    market = _base_market(base, testing_year)
    per_vehicle = _footprint_spend(fp, market, [vehicle_col])
    if vehicles is not None:
        per_vehicle = vehicles.select(vehicle_col).distinct().join(per_vehicle, vehicle_col, "left")
    return per_vehicle.select(
        vehicle_col,
        F.coalesce("footprint_combos", F.lit(0)).cast("bigint").alias("footprint_combos"),
        F.coalesce("addressable_dollars", zero_dollars()).alias("addressable_dollars"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def _footprint_spend(fp: DataFrame, market: DataFrame, group: list[str], on: list[str] = COMBO) -> DataFrame:
    """Per ``group``: footprint pairs, and the market dollars and rows on them (0 if none)."""
    return (
        fp.join(market, on, "left")
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("footprint_combos"),
            F.coalesce(total_dollars("dollars"), zero_dollars()).alias("addressable_dollars"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def addressable_spend_all_profiles(
    actions: DataFrame,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Addressable spend of every vehicle under each of the eight defaulted profiles.

    One base aggregate by (year, vehicle, pair, defaulted profile) gives both
    the footprints and the market by profile; each vehicle gets its eight
    profile rows from a fixed literal array, zero-filled.
    """
    base = vehicle_pair_base(actions, [training_year, testing_year], extra=profile_columns())
    fp = _base_footprint(base, training_year, "contract_name")
    market = _base_market(base, testing_year, by=["size", "women", "veteran"])
    grid = fp.select("contract_name").distinct().select("contract_name", F.inline(profile_rows()))
    spend = _spend_of(fp, market, ["contract_name", "size", "women", "veteran"])
    return grid.join(spend, ["contract_name", "size", "women", "veteran"], "left").select(
        "contract_name",
        "size",
        "women",
        "veteran",
        F.coalesce("addressable_dollars", zero_dollars()).alias("addressable_dollars"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def addressable_spend_by_category(
    actions: DataFrame,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Each vehicle's addressable testing-year dollars split by level-1 spend category.

    The footprint is the vehicle's training pairs; the market rows on them
    are grouped by their own category (NULL is a group). Summed over the
    categories of a vehicle, the dollars equal its addressable spend.
    """
    base = vehicle_pair_base(
        actions, [training_year, testing_year], extra={"level_1_category": F.col("level_1_category")}
    )
    fp = _base_footprint(base, training_year, "contract_name")
    market = _base_market(base, testing_year, by=["level_1_category"])
    return (
        fp.join(market, COMBO, "inner")
        .groupBy("contract_name", "level_1_category")
        .agg(total_dollars("dollars").alias("addressable_dollars"), F.sum("rows").cast("bigint").alias("rows"))
    )


def addressable_capture_rate(
    actions: DataFrame,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """Share of each vehicle's addressable testing-year market that went through the vehicle.

    ``captured_dollars`` sums the vehicle's own testing rows on its training
    pairs; ``addressable_dollars`` the whole market on those pairs;
    ``capture_rate`` is their ratio (NULL when the market is 0). Both sides
    come from one base aggregate, joined on (vehicle, pair).
    """
    base = vehicle_pair_base(actions, [training_year, testing_year])
    fp = _base_footprint(base, training_year, "contract_name")
    market = _base_market(base, testing_year)
    own = (
        base.where((F.col("fiscal_year") == testing_year) & F.col("contract_name").isNotNull() & has_combo())
        .select("contract_name", *COMBO, F.col("dollars").alias("own_dollars"))
    )
    per_pair = fp.join(market, COMBO, "left").join(own, ["contract_name", *COMBO], "left")
    totals = per_pair.groupBy("contract_name").agg(
        F.coalesce(total_dollars("dollars"), zero_dollars()).alias("addressable_dollars"),
        F.coalesce(total_dollars("own_dollars"), zero_dollars()).alias("captured_dollars"),
    )
    return totals.withColumn(
        "capture_rate",
        F.when(
            F.col("addressable_dollars") != 0,
            F.col("captured_dollars").cast("double") / F.col("addressable_dollars").cast("double"),
        ),
    )


def addressable_by_contract(
    actions: DataFrame,
    vehicle: str,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """One vehicle's addressable spend broken down by the vehicle holding it (NULL: none)."""
    keys = footprint(actions, training_year, vehicle=vehicle).select(*COMBO)
    market = combo_market(actions, testing_year, by=["contract_name"])
    return (
        keys.join(market, COMBO, "inner")
        .groupBy("contract_name")
        .agg(total_dollars("dollars").alias("obligations"), F.sum("rows").cast("bigint").alias("rows"))
        .orderBy("contract_name")
    )


def addressable_spend_report(
    actions: DataFrame,
    vehicle: str,
    training_year: int = 2015,
    testing_year: int = 2016,
) -> DataFrame:
    """One row: training and testing sizes, footprint, contract total and addressable spend.

    Everything comes from one base aggregate of the two years by (year,
    vehicle, pair), whose NULL groups keep rows without a vehicle or code in
    the year sizes.
    """
    base = vehicle_pair_base(actions, [training_year, testing_year])
    is_vehicle = F.col("contract_name") == F.lit(vehicle)
    sizes = base.groupBy().agg(
        F.coalesce(F.sum(F.when(F.col("fiscal_year") == training_year, F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("training_rows"),
        F.coalesce(F.sum(F.when(F.col("fiscal_year") == testing_year, F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("testing_rows"),
        F.coalesce(
            total_dollars(F.when((F.col("fiscal_year") == training_year) & is_vehicle, F.col("dollars"))),
            zero_dollars(),
        ).alias("contract_total"),
    )
    fp = _base_footprint(base.where(is_vehicle), training_year, "contract_name")
    spend = _footprint_spend(fp, _base_market(base, testing_year), [])
    # Both sides are single global aggregates; they meet on the vehicle name.
    named = F.lit(vehicle).alias("vehicle")
    return sizes.select(named, "*").join(spend.select(named, "*"), "vehicle").select(
        "vehicle",
        "training_rows",
        "testing_rows",
        F.col("footprint_combos").cast("bigint").alias("footprint_combos"),
        "contract_total",
        "addressable_dollars",
    )


def reconcile_footprint_totals(actions: DataFrame, training_year: int = 2015) -> DataFrame:
    """Per vehicle: its training total, the part inside its footprint, and the market on it."""
    base = vehicle_pair_base(actions, [training_year])
    own = base.where(F.col("contract_name").isNotNull())
    totals = own.groupBy("contract_name").agg(
        F.coalesce(total_dollars("dollars"), zero_dollars()).alias("contract_total"),
        F.coalesce(total_dollars(F.when(has_combo(), F.col("dollars"))), zero_dollars()).alias("footprint_total"),
    )
    market = _base_market(base, training_year)
    fp = own.where(has_combo()).select("contract_name", *COMBO)
    on_market = fp.join(market, COMBO, "inner").groupBy("contract_name").agg(
        total_dollars("dollars").alias("market_total")
    )
    return totals.join(on_market, "contract_name", "left").select(
        "contract_name",
        "contract_total",
        "footprint_total",
        (F.col("contract_total") - F.col("footprint_total")).cast("decimal(28,2)").alias("null_code_dollars"),
        F.coalesce("market_total", zero_dollars()).alias("market_total"),
    )


def addressable_spend_backtest(actions: DataFrame, first_year: int = 2012, last_year: int = 2017) -> DataFrame:
    """Addressable spend for every vehicle and each consecutive pair of fiscal years.

    One scan builds the per-(year, vehicle, pair) base; footprints of year
    t-1 join the market of year t on (year, pair), so all pairs of years run
    as one plan.
    """
    base = vehicle_pair_base(actions, list(range(first_year, last_year + 1)))
    fp = (
        base.where(F.col("contract_name").isNotNull() & has_combo() & (F.col("fiscal_year") < last_year))
        .select("contract_name", (F.col("fiscal_year") + 1).alias("testing_year"), *COMBO)
        .distinct()
    )
    market = (
        base.where(has_combo() & (F.col("fiscal_year") > first_year))
        .groupBy(F.col("fiscal_year").alias("testing_year"), *COMBO)
        .agg(total_dollars("dollars").alias("dollars"), F.sum("rows").cast("bigint").alias("rows"))
    )
    spend = _footprint_spend(fp, market, ["contract_name", "testing_year"], on=["testing_year", *COMBO])
    own = (
        base.where(F.col("contract_name").isNotNull() & (F.col("fiscal_year") > first_year))
        .groupBy("contract_name", F.col("fiscal_year").alias("testing_year"))
        .agg(total_dollars("dollars").alias("vehicle_dollars"))
    )
    return spend.join(own, ["contract_name", "testing_year"], "left").select(
        "contract_name",
        F.col("testing_year").cast("int").alias("testing_year"),
        F.col("footprint_combos").cast("bigint").alias("footprint_combos"),
        "addressable_dollars",
        F.coalesce("vehicle_dollars", zero_dollars()).alias("vehicle_dollars"),
    )


def bic_condition(vehicle_col: str = "official_bic_contract") -> Column:
    """A best-in-class vehicle name is present: neither NULL nor empty."""
    return F.col(vehicle_col).isNotNull() & (F.col(vehicle_col) != "")


def addressable_market_union(actions: DataFrame, training_year: int = 2015, testing_year: int = 2016) -> DataFrame:
    """Testing dollars addressable by at least one best-in-class vehicle, each row once.

    The union footprint is made distinct before the join, so overlapping
    footprints cannot count a row twice.
    """
    base = vehicle_pair_base(actions, [training_year, testing_year], "official_bic_contract")
    union_fp = (
        base.where((F.col("fiscal_year") == training_year) & bic_condition() & has_combo())
        .select(*COMBO)
        .distinct()
        .withColumn("addressable", F.lit(True))
    )
    market = _base_market(base, testing_year, with_null_codes=True)
    joined = market.join(union_fp, COMBO, "left")
    hit = F.col("addressable").isNotNull()
    return joined.groupBy().agg(
        F.coalesce(total_dollars(F.when(hit, F.col("dollars"))), zero_dollars()).alias("addressable_dollars"),
        F.coalesce(F.sum(F.when(hit, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(total_dollars("dollars"), zero_dollars()).alias("total_dollars"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def footprint_overlap(actions: DataFrame, training_year: int = 2015) -> DataFrame:
    """Shared training pairs of every two best-in-class vehicles that share any.

    Pairs are first grouped by the exact set of vehicles that sold them, so a
    pair shared by many vehicles is expanded once per distinct vehicle set,
    not once per action or per pair. The footprints (one row per vehicle and
    pair) are checkpointed once and feed both the sets and the sizes.
    """
    fp = footprint(actions, training_year, vehicle_col="official_bic_contract").where(bic_condition())
    shared_dir(actions.sparkSession)
    fp = fp.checkpoint(eager=True)
    sizes = fp.groupBy("official_bic_contract").agg(F.count(F.lit(1)).alias("combos"))
    sets = (
        fp.groupBy(*COMBO)
        .agg(F.array_sort(F.collect_set("official_bic_contract")).alias("vehicles"))
        .where(F.size("vehicles") > 1)
        .groupBy("vehicles")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    # Pairs leave row by row, so no row holds all pairs of a set.
    firsts = sets.select("shared", "vehicles", F.posexplode("vehicles").alias("i", "vehicle_a"))
    later = F.slice("vehicles", F.col("i") + 2, F.size("vehicles"))
    pairs = firsts.select("shared", "vehicle_a", F.explode(later).alias("vehicle_b"))
    shared = pairs.groupBy("vehicle_a", "vehicle_b").agg(F.sum("shared").cast("bigint").alias("shared_combos"))
    a = sizes.select(F.col("official_bic_contract").alias("vehicle_a"), F.col("combos").alias("a_combos"))
    b = sizes.select(F.col("official_bic_contract").alias("vehicle_b"), F.col("combos").alias("b_combos"))
    return shared.join(a, "vehicle_a").join(b, "vehicle_b").select(
        "vehicle_a", "vehicle_b", "shared_combos", "a_combos", "b_combos"
    )
