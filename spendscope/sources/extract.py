"""Raw tab-separated extract files: typed rows and the quarantine of malformed lines.

The input is one row per physical line (file name, 1-based line number,
text). Line 1 of each file is the header. Fields are split on tab only, with
no quoting or comment handling, so the parse is a pure per-row expression and
runs in whole-stage codegen with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import AMOUNT_PATTERN, blank_to_null, fiscal_year, parse_amount, parse_iso_date
from spendscope.schema import EXTRACT_FIELDS

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _text() -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col("line"), r"\r\z", "")


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing CR is removed."""
    return (
        lines.where(F.col("line_number") > 1)
        .withColumn("text", _text())
        .where(F.col("text") != "")
        .withColumn("fields", F.split(F.col("text"), "\t", -1))
    )


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """One typed action row per data line, under the header's 13 columns.

    Missing trailing fields are NULL, extra fields are dropped, empty fields
    and ``NA`` are NULL; the date and amount are typed when well-formed.
    """
    data = _data_lines(lines)
    raw = {name: blank_to_null(F.get(F.col("fields"), i)) for i, name in enumerate(EXTRACT_FIELDS)}
    typed = dict(raw)
    typed["date_signed"] = parse_iso_date(raw["date_signed"])
    typed["dollars_obligated"] = parse_amount(raw["dollars_obligated"])
    return data.select(
        "file_name",
        "line_number",
        typed["date_signed"].alias("date_signed"),
        typed["dollars_obligated"].alias("dollars_obligated"),
        *[typed[name].alias(name) for name in EXTRACT_FIELDS[2:]],
    )


def _present(c: Column) -> Column:
    """A field that is neither empty nor ``NA``."""
    return ~c.isin("", "NA")


def extract_line_rejects(lines: DataFrame) -> DataFrame:
    """Malformed data lines with the first reason that applies, and the line as stored.

    Reasons in order: ``comment``, ``field_count`` (not exactly 13 fields),
    ``stray_quote`` (a field starts with ``"``), ``bad_date``, ``bad_amount``.
    """
    data = _data_lines(lines)
    first = F.get(F.col("fields"), 0)
    second = F.get(F.col("fields"), 1)
    reason = (
        F.when(F.col("text").startswith("#"), F.lit("comment"))
        .when(F.size("fields") != len(EXTRACT_FIELDS), F.lit("field_count"))
        .when(F.exists("fields", lambda f: f.startswith('"')), F.lit("stray_quote"))
        .when(_present(first) & parse_iso_date(first).isNull(), F.lit("bad_date"))
        .when(_present(second) & ~second.rlike(AMOUNT_PATTERN), F.lit("bad_amount"))
    )
    return data.select("file_name", "line_number", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def with_fiscal_year_partition(rows: DataFrame) -> DataFrame:
    """Add the fiscal year of ``date_signed`` as the partition column of the curated table."""
    return rows.withColumn("fiscal_year", fiscal_year("date_signed"))
