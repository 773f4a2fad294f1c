"""Readers and writers: Parquet tables, delimited text, extract lines, sinks."""

from spendscope.sources.quoted import parse_records, read_records
from spendscope.sources.storage import job_dir, shared_dir, write_table
from spendscope.sources.tables import (
    publish_table,
    read_actions,
    read_extract_lines,
    read_inventory,
    read_legacy_extract,
    read_parquet,
    register_table,
    table_path,
)
from spendscope.sources.text import read_csv, read_legacy_csv, read_text_lines, read_tsv, read_typed_csv

__all__ = [
    "job_dir",
    "parse_records",
    "publish_table",
    "read_actions",
    "read_csv",
    "read_extract_lines",
    "read_inventory",
    "read_legacy_csv",
    "read_legacy_extract",
    "read_parquet",
    "read_records",
    "read_text_lines",
    "read_tsv",
    "read_typed_csv",
    "register_table",
    "shared_dir",
    "table_path",
    "write_table",
]
