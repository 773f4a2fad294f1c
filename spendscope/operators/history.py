"""Spend history: the older export joined to current actions, how complete a year was when, and suppliers behind vendor numbers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import blank_to_null, fiscal_year, fiscal_year_bounds, in_fiscal_years
from spendscope.functions.money import total_dollars, zero_dollars
from spendscope.operators.components import connected_components
from spendscope.operators.current import current_actions
from spendscope.schema import ACTION_KEY
from spendscope.sources.legacy import ingest_legacy_extract
from spendscope.sources.storage import job_dir, write_table

HISTORY_TEXTS = ["piid", "reference_piid", "product_or_service_code", "naics_code", "co_bus_size_determination_code", "vendor_duns", "funding_agency_name", "description_of_requirement"]
HISTORY = ["source", "source_id", "piid", "reference_piid", "fiscal_year", "date_signed", "dollars_obligated", *HISTORY_TEXTS[2:]]


def merge_legacy_history(actions: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current actions, and the rows of the older export whose award no action has.

    Awards are compared exactly; an export row without one stays. Vendor numbers of
    the export get back the leading zeros that they lost.
    """
    duns = F.when(F.col("vendor_duns").rlike(r"^[0-9]{1,8}\z"), F.lpad("vendor_duns", 9, "0")).otherwise(F.col("vendor_duns"))
    older = ingest_legacy_extract(legacy).join(actions.select("piid").distinct(), "piid", "left_anti").withColumn("vendor_duns", duns)
    newer = current_actions(actions, [*HISTORY_TEXTS, "date_signed", "dollars_obligated"])
    sources = [(newer, "current", "record_id"), (older, "legacy", "index")]
    parts = [
        df.withColumns({c: blank_to_null(c) for c in HISTORY_TEXTS}).withColumns({"source": F.lit(name), "source_id": F.col(key), "fiscal_year": fiscal_year()}).select(*HISTORY)
        for df, name, key in sources
    ]
    return parts[0].unionByName(parts[1])


def fiscal_year_completeness(actions: DataFrame, first_year: int = 2012, last_year: int = 2017, months: Sequence[int] = (0, 3, 6, 12, 24)) -> DataFrame:
    """How many actions and dollars of each year were on record so many months after its end.

    An action counts with its newest version of that time, in that version's year. Between two
    cutoffs only an action's newest version matters, so versions are first reduced to one
    for each of these periods; an action with any number of versions keeps a few rows.
    """

    def cutoff(year: int, after: int) -> dt.datetime:
        years, month = divmod(9 + after, 12)
        return dt.datetime(year + years, month + 1, 1, tzinfo=dt.timezone.utc)

    reports = [(year, after, cutoff(year, after)) for year in range(first_year, last_year + 1) for after in months]
    cutoffs = sorted({x for _, _, x in reports})
    period = sum((F.col("last_modified_ts") >= F.lit(x)).cast("int") for x in cutoffs)
    newest = F.max(F.struct("last_modified_ts", "record_id", "date_signed", "dollars_obligated")).alias("v")
    versions = actions.groupBy(*ACTION_KEY, period.alias("since")).agg(newest)
    until = F.lead("since").over(Window.partitionBy(*ACTION_KEY).orderBy("since"))
    versions = versions.withColumn("until", until).select("since", "until", "v.date_signed", "v.dollars_obligated").where(in_fiscal_years(first_year, last_year))

    listed = F.array(*(F.struct(F.lit(year).alias("fiscal_year"), F.lit(after).alias("months_after"), F.lit(cutoffs.index(at)).alias("at")) for year, after, at in reports))
    own = versions.select("*", F.inline(F.filter(listed, lambda x: x.fiscal_year == fiscal_year())))
    known = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("until") > F.col("at")))
    final = F.col("until").isNull()
    found = own.groupBy("fiscal_year", "months_after").agg(
        F.count_if(known).alias("known_actions"), total_dollars(F.when(known, F.col("dollars_obligated"))).alias("known_dollars"),
        F.count_if(final).alias("final_actions"), total_dollars(F.when(final, F.col("dollars_obligated"))).alias("final_dollars"),
    )
    every = actions.sparkSession.createDataFrame([x[:2] for x in reports], "fiscal_year int, months_after int")
    zero = {name: F.coalesce(name, zero_dollars() if "dollars" in name else F.lit(0).cast("bigint")) for name in found.columns[2:]}
    share = F.when(F.col("final_dollars") != 0, F.col("known_dollars").cast("double") / F.col("final_dollars").cast("double"))
    return every.join(found, ["fiscal_year", "months_after"], "left").withColumns(zero).withColumn("known_share", share)


def vendor_families(actions: DataFrame) -> DataFrame:
    """Vendor numbers that share a name, directly or through others, and the dollars of each family.

    Names are compared without case and outer spaces. Each number is linked to the first
    one of each of its names, so a name that thousands of numbers share gives
    thousands of links and not their square.
    """
    current = current_actions(actions, ["vendor_duns", "vendor_name", "dollars_obligated"]).where("vendor_duns <> ''")
    name = F.nullif(F.lower(F.trim("vendor_name")), F.lit(""))
    named = current.groupBy("vendor_duns", name.alias("name")).agg(total_dollars("dollars_obligated").alias("dollars"))
    named = write_table(named, f"{job_dir(actions.sparkSession, 'vendor-families')}/names")
    firsts = named.where("name IS NOT NULL").groupBy("name").agg(F.min("vendor_duns").alias("b"))
    found = connected_components(named.join(firsts, "name").select(F.col("vendor_duns").alias("a"), "b"))
    vendors = named.groupBy("vendor_duns").agg(F.coalesce(total_dollars("dollars"), zero_dollars()).alias("dollars"))
    vendors = vendors.join(found, vendors.vendor_duns == found.id, "left").select("vendor_duns", F.coalesce("component", "vendor_duns").alias("family"), "dollars")
    families = vendors.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"), total_dollars("dollars").alias("family_dollars"))
    return vendors.join(families, "family").select("vendor_duns", "family", "family_size", "dollars", "family_dollars")
