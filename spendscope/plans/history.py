"""Jobs on the history of spending and its suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import history as ops
from spendscope.sources import job_dir, read_actions, read_legacy_extract, write_table


def merge_legacy_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current actions and the older export as one history in which no award comes from both."""
    out_dir = out_dir or job_dir(spark, "merge_legacy_history")
    return write_table(ops.merge_legacy_history(read_actions(spark, tables_dir), read_legacy_extract(spark, tables_dir)), f"{out_dir}/history")


def fiscal_year_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part of each year's spending that was on record 0 to 24 months after its end."""
    return ops.fiscal_year_completeness(read_actions(spark, tables_dir))


def vendor_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor numbers grouped by supplier, with the dollars of each."""
    return ops.vendor_families(read_actions(spark, tables_dir))
