"""Ingestion jobs: extract files, the legacy export, the inventory and current actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope import schema
from spendscope.operators.current import merge_current_actions
from spendscope.operators.prepare import recode_size, with_combo_key
from spendscope.sources import (
    job_dir,
    parse_records,
    publish_table,
    read_actions,
    read_extract_lines,
    read_inventory,
    read_legacy_extract,
    read_records,
    read_typed_csv,
    write_table,
)
from spendscope.sources.extract import extract_line_rejects as line_rejects
from spendscope.sources.extract import parse_extract_lines, with_fiscal_year_partition
from spendscope.sources.legacy import ingest_legacy_extract as legacy_to_current
from spendscope.sources.text import read_text_lines


def ingest_extract_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw extract lines into typed rows, partitioned by fiscal year.

    Writes the curated table partitioned by the fiscal year of
    ``date_signed`` and the malformed lines to the quarantine; rerunning over
    the same lines overwrites both with the same content.
    """
    out_dir = out_dir or job_dir(spark, "ingest_extract_files")
    return ingest_lines(read_extract_lines(spark, tables_dir), out_dir)


def ingest_extract_text(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    glob: str | None = "*.tsv",
    name_column: str | None = None,
) -> DataFrame:
    """Ingest tab-separated extract files straight from storage.

    The files are read in blocks by many tasks and numbered line by line
    (see ``read_text_lines``); parsing, the curated table and the quarantine
    are those of ``ingest_extract_files``.
    """
    out_dir = out_dir or job_dir(spark, "ingest_extract_text")
    return ingest_lines(read_text_lines(spark, path, glob, name_column), out_dir)


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the quarantine and the curated table (by fiscal year) of numbered extract lines."""
    rows = parse_extract_lines(lines)
    write_table(line_rejects(lines), f"{out_dir}/quarantine")
    curated = write_table(with_fiscal_year_partition(rows), f"{out_dir}/curated", ["fiscal_year"])
    return curated.select(*rows.columns)


def extract_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of malformed extract lines, one reason each."""
    out_dir = out_dir or job_dir(spark, "extract_line_rejects")
    return write_table(line_rejects(read_extract_lines(spark, tables_dir)), f"{out_dir}/quarantine")


def ingest_legacy_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The legacy export under current column names, with typed date and amount."""
    out_dir = out_dir or job_dir(spark, "ingest_legacy_extract")
    return write_table(legacy_to_current(read_legacy_extract(spark, tables_dir)), f"{out_dir}/legacy_actions")


def ingest_contract_inventory(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vehicle inventory without exact duplicate rows, names and ids as stored."""
    out_dir = out_dir or job_dir(spark, "ingest_contract_inventory")
    return write_table(read_inventory(spark, tables_dir).distinct(), f"{out_dir}/contract_inventory")


def upsert_current_actions(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Merge every delivered action version into the current-actions table.

    ``table_path`` is the curated table to merge into; by default a new one
    in a fresh run folder.
    """
    table_path = table_path or f"{job_dir(spark, 'upsert_current_actions')}/current_actions"
    return merge_current_actions(read_actions(spark, tables_dir), table_path, buckets)


def ingest_actions_csv(spark: SparkSession, path: str, table: str = "actions_from_csv", out_dir: str | None = None) -> DataFrame:
    """Load contract actions from comma-separated files and name them as a table.

    Codes stay text. Business size becomes ``YES`` (small) or ``NO`` (other) and the
    ``psc_naics`` pair is added. The result is ``table`` in the session's catalog, in place
    of an earlier one.
    """
    out_dir = out_dir or job_dir(spark, "ingest_actions_csv")
    actions = with_combo_key(recode_size(read_typed_csv(spark, path, schema.ACTIONS)))
    return publish_table(actions, table, f"{out_dir}/{table}")


def ingest_inventory_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load the vehicle inventory from its comma-separated file.

    Quoted fields may hold line breaks. Records with a wrong number of fields or with an
    unreadable date or amount go to the quarantine, with what is wrong with them.
    """
    out_dir = out_dir or job_dir(spark, "ingest_inventory_csv")
    parsed = parse_records(read_records(spark, path), schema.INVENTORY)
    write_table(parsed.where("fault IS NOT NULL").select("record", "fault"), f"{out_dir}/quarantine")
    return write_table(parsed.where("fault IS NULL").drop("record", "fault"), f"{out_dir}/contract_inventory")
