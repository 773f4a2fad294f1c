"""Managing contract vehicles: one name each, contract limits, migration of open spend, dependence on vendors.

The reports work on current action versions and reduce them to small
aggregates before any join, so a contract id, vehicle or vendor that holds a large
share of all actions costs a few rows per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import COMBO, fiscal_year, has_combo, in_fiscal_year, in_fiscal_years
from spendscope.functions.money import total_dollars, zero_dollars
from spendscope.operators.current import current_actions
from spendscope.sources.storage import job_dir, write_table

ACTION_NAMES = ["contract_name", "official_bic_contract"]
LISTING = ["contract_name", "unique_contract_id", "effective_date", "expiration_date", "ceiling_amount"]


def vehicle_key(name: str | Column) -> Column:
    """What all spellings of a vehicle's name share; NULL for blank and missing names."""
    col = F.col(name) if isinstance(name, str) else name
    return F.nullif(F.lower(F.trim(col)), F.lit(""))


def vehicle_spellings(actions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every stored name with the one that stands for its vehicle.

    Names mean the same vehicle if they differ only by case and outer spaces. The
    name on most rows of both tables stands for all, ties going to the first in
    code-point order. An action counts once for a name, whichever column holds it.
    """
    pairs = actions.groupBy(*ACTION_NAMES).agg(F.count(F.lit(1)).alias("n"))
    on_actions = pairs.select(F.explode(F.array_distinct(F.array(*ACTION_NAMES))).alias("name"), F.col("n").alias("action_rows"), F.lit(0).alias("inventory_rows"))
    listed = inventory.groupBy(F.col("contract_name").alias("name")).agg(F.count(F.lit(1)).alias("inventory_rows"))
    both = on_actions.unionByName(listed.withColumn("action_rows", F.lit(0)))
    names = (
        both.where(vehicle_key("name").isNotNull())
        .groupBy("name")
        .agg(F.sum("action_rows").cast("bigint").alias("action_rows"), F.sum("inventory_rows").cast("bigint").alias("inventory_rows"))
        .withColumn("vehicle_key", vehicle_key("name"))
    )
    chosen = names.groupBy("vehicle_key").agg(
        F.min(F.struct((-F.col("action_rows") - F.col("inventory_rows")).alias("rank"), "name")).alias("first"),
        (F.sum("inventory_rows") > 0).alias("in_inventory"),
    )
    return names.join(chosen, "vehicle_key").select("name", F.col("first.name").alias("vehicle"), "action_rows", "inventory_rows", "in_inventory")


def rename_vehicles(df: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the names in ``columns`` replaced by their vehicle's name.

    Only spellings that change are joined, so most rows meet no partner and the
    joined side stays as small as the number of misspelt names.
    """
    changed = spellings.where("name <> vehicle")
    for column in columns:
        new = changed.select(F.col("name").alias("_old"), F.col("vehicle").alias("_new"))
        df = df.join(new, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
    return df


def contract_ceiling_audit(actions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each listed contract's obligations against its ceiling, and its orders against its ordering period.

    Both ends belong to the period. A missing date or bound puts no order outside, and
    a missing ceiling leaves ``over_ceiling`` NULL. A contract listed several times is
    checked against each listing.
    """
    days = (
        current_actions(actions, ["reference_piid", "date_signed", "dollars_obligated"])
        .where("reference_piid IS NOT NULL")
        .groupBy("reference_piid", "date_signed")
        .agg(total_dollars("dollars_obligated").alias("dollars"), F.count_if(F.col("modification_number") == "0").alias("orders"))
    )
    outside = (F.col("date_signed") < F.col("effective_date")) | (F.col("date_signed") > F.col("expiration_date"))
    obligated = F.coalesce(total_dollars("dollars"), zero_dollars())
    return (
        inventory.select(*LISTING)
        .distinct()
        .join(days, F.col("unique_contract_id") == F.col("reference_piid"), "left")
        .groupBy(*LISTING)
        .agg(
            obligated.alias("obligated_dollars"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.sum(F.when(outside, F.col("orders"))), F.lit(0)).cast("bigint").alias("outside_orders"),
        )
        .select(*LISTING, "obligated_dollars", (F.col("obligated_dollars") > F.col("ceiling_amount")).alias("over_ceiling"), "orders", "outside_orders")
    )


def on_bic_vehicle() -> Column:
    """The action is on a best-in-class vehicle."""
    return F.coalesce(F.col("official_bic_contract") != "", F.lit(False))


def vehicle_migration_plan(actions: DataFrame, training_year: int = 2015, testing_year: int = 2016) -> DataFrame:
    """Where each agency's spend outside best-in-class vehicles could go.

    Per agency and code pair bought outside of them in the testing year: the vehicle
    that sold most of the pair in the training year, whoever bought (ties: the
    first name in code-point order), and the dollars that could move. Pairs that no
    best-in-class vehicle sold are left out.
    """
    current = current_actions(actions, ["official_bic_contract", "date_signed", "dollars_obligated", *COMBO]).where(has_combo())
    dollars = F.coalesce(total_dollars("dollars_obligated"), zero_dollars())
    sold = current.where(in_fiscal_year(training_year) & on_bic_vehicle()).groupBy(*COMBO, "official_bic_contract").agg(dollars.alias("dollars"))
    best = F.min(F.struct((-F.col("dollars")).alias("rank"), "official_bic_contract", "dollars"))
    candidates = sold.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("candidates"), best.alias("best"))
    open_spend = current.where(in_fiscal_year(testing_year) & ~on_bic_vehicle()).groupBy("agency_id", *COMBO)
    return (
        open_spend.agg(dollars.alias("open_dollars"), F.count(F.lit(1)).alias("open_rows"))
        .join(candidates, COMBO)
        .select("agency_id", *COMBO, "open_dollars", "open_rows", "candidates", F.col("best.official_bic_contract").alias("vehicle"), F.col("best.dollars").alias("vehicle_dollars"))
    )


def vendor_concentration(actions: DataFrame, top: int = 4, first_year: int = 2012, last_year: int = 2017) -> DataFrame:
    """How much of each vehicle's yearly dollars its ``top`` vendors hold.

    Only vendors with a positive sum count. Dollars are summed by vendor first; of
    these sums each task keeps the largest ``top`` of a vehicle before they are
    brought together, so no task sorts all vendors of a vehicle.
    """
    group = ["contract_name", "fiscal_year"]
    current = current_actions(actions, ["contract_name", "date_signed", "vendor_duns", "dollars_obligated"])
    vendors = (
        current.where(in_fiscal_years(first_year, last_year) & F.col("contract_name").isNotNull())
        .groupBy("contract_name", fiscal_year().alias("fiscal_year"), "vendor_duns")
        .agg(total_dollars("dollars_obligated").alias("dollars"))
    )
    counts = F.col("vendor_duns").isNotNull() & (F.col("dollars") > 0)
    totals = vendors.groupBy(*group).agg(F.count_if(counts).alias("vendors"), F.coalesce(total_dollars(F.when(counts, F.col("dollars"))), zero_dollars()).alias("total_dollars"))
    largest = Window.partitionBy(*group).orderBy(F.desc("dollars"))
    tops = vendors.where(counts).withColumn("place", F.row_number().over(largest)).where(F.col("place") <= top).groupBy(*group).agg(total_dollars("dollars").alias("top_dollars"))
    share = F.when(F.col("total_dollars") > 0, F.col("top_dollars").cast("double") / F.col("total_dollars").cast("double"))
    return totals.join(tops, group, "left").withColumn("top_dollars", F.coalesce("top_dollars", zero_dollars())).select(*group, "vendors", "total_dollars", "top_dollars", share.alias("top_share"))


TIERS = ["BIC", "TIER2", "TIER1"]  #: from the best managed contracts down


def spend_under_management(actions: DataFrame, inventory: DataFrame, first_year: int = 2012, last_year: int = 2017) -> DataFrame:
    """Dollars of each year, agency and category by the tier of the contract that they went through.

    An id listed in several tiers counts for the best of them. Everything else, orders
    without a listed contract included, is unmanaged.
    """
    place = F.array_position(F.array(*map(F.lit, TIERS)), F.col("tier"))
    tiers = inventory.where(F.col("tier").isin(TIERS)).groupBy(F.col("unique_contract_id").alias("reference_piid")).agg(F.min(place).alias("place"))
    group = ["fiscal_year", "agency_id", "level_1_category"]
    spend = (
        current_actions(actions, ["reference_piid", "date_signed", "level_1_category", "dollars_obligated"])
        .where(in_fiscal_years(first_year, last_year))
        .groupBy(fiscal_year().alias("fiscal_year"), *group[1:], "reference_piid")
        .agg(total_dollars("dollars_obligated").alias("dollars"), F.count(F.lit(1)).alias("actions"))
        .join(tiers, "reference_piid", "left")
    )

    def of(condition: Column) -> Column:
        return F.coalesce(total_dollars(F.when(condition, F.col("dollars"))), zero_dollars())

    sums = {f"{tier.lower()}_dollars": of(F.col("place") == i) for i, tier in enumerate(TIERS, 1)} | {"unmanaged_dollars": of(F.col("place").isNull())}
    found = spend.groupBy(*group).agg(F.sum("actions").cast("bigint").alias("actions"), *(c.alias(name) for name, c in sums.items()), F.coalesce(total_dollars("dollars"), zero_dollars()).alias("total_dollars"))
    managed = (F.col("total_dollars") - F.col("unmanaged_dollars")).cast("double") / F.col("total_dollars").cast("double")
    return found.withColumn("managed_share", F.when(F.col("total_dollars") != 0, managed))


ORDER = "position int, vehicle string, added_combos bigint, added_dollars decimal(28,2), covered_dollars decimal(28,2), covered_share double"


def vehicle_consolidation_order(actions: DataFrame, training_year: int = 2015, testing_year: int = 2016) -> DataFrame:
    """Best-in-class vehicles in the order in which each adds most market dollars to those before it.

    Code pairs are reduced to one row for each set of vehicles that sells them, with
    their number and worth. Each step is one aggregation over these rows, and only
    its winner comes to the driver.
    """
    spark = actions.sparkSession
    current = current_actions(actions, ["official_bic_contract", "date_signed", "dollars_obligated", *COMBO])
    current = current.where(in_fiscal_year(training_year) | in_fiscal_year(testing_year))
    trained = in_fiscal_year(training_year) & on_bic_vehicle()
    worth = F.when(in_fiscal_year(testing_year), F.col("dollars_obligated"))
    pairs = current.groupBy(*COMBO).agg(F.array_sort(F.collect_set(F.when(trained, F.col("official_bic_contract")))).alias("vehicles"), F.coalesce(total_dollars(worth), zero_dollars()).alias("dollars"))
    sets = pairs.groupBy(F.when(has_combo(), F.col("vehicles")).alias("vehicles")).agg(F.count(F.lit(1)).alias("combos"), total_dollars("dollars").alias("dollars"))
    sets = write_table(sets, f"{job_dir(spark, 'vehicle-consolidation')}/sets")
    market = sets.agg(total_dollars("dollars")).first()[0]

    steps: list[tuple] = []
    covered = Decimal(0)
    while True:
        taken = F.array(*(F.lit(step[1]) for step in steps)).cast("array<string>")
        left = sets.where(~F.arrays_overlap("vehicles", taken)).select(F.explode("vehicles").alias("vehicle"), "combos", "dollars")
        gains = left.groupBy("vehicle").agg(F.sum("combos").alias("combos"), total_dollars("dollars").alias("dollars")).where("dollars > 0")
        best = gains.orderBy(F.desc("dollars"), "vehicle").first()
        if best is None:
            return spark.createDataFrame(steps, ORDER)
        covered += best.dollars
        steps.append((len(steps) + 1, best.vehicle, best.combos, best.dollars, covered, float(covered) / float(market) if market else None))
