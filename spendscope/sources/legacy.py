"""The legacy export: renaming to current names, typing, and column reassembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import blank_to_null, parse_amount, parse_legacy_date
from spendscope.schema import LEGACY_RENAMES


def ingest_legacy_extract(legacy: DataFrame) -> DataFrame:
    """Rename legacy columns to current names and type the amount and signing date.

    Text is kept exactly except that empty strings and ``NA`` become NULL. An
    amount such as ``$1,234.00`` is not well-formed and becomes NULL; dates
    are read from ``yyyy-MM-dd``, ``yyyy-MM-dd 00:00:00`` or ``MM/dd/yyyy``.
    """
    renamed = [blank_to_null(old).alias(new) for old, new in LEGACY_RENAMES.items()]
    return legacy.select(
        F.col("x1").alias("index"),
        *renamed,
        parse_amount(blank_to_null("obligatedamount")).alias("dollars_obligated"),
        parse_legacy_date(blank_to_null("signeddate")).alias("date_signed"),
    )


def assemble_columns(narrow: Sequence[DataFrame], index: str = "x1") -> DataFrame:
    """Rebuild a wide table from narrow (index, column) tables by left joins on ``index``.

    The first table fixes the rows: every one of its index values is kept. A
    column supplied by more than one table is taken once, from its first
    table, so a repeated table cannot multiply rows or columns. All joins are
    on the same key, so after the first shuffle Spark reuses the hash
    partitioning and each further table is shuffled once. The tables are as
    long as the result, so they are merged and never sent whole to every task,
    though a compressed table of one column can look small.
    """
    if not narrow:
        raise ValueError("no tables to assemble")
    wide = narrow[0]
    taken = set(wide.columns)
    for table in narrow[1:]:
        new = [c for c in table.columns if c != index and c not in taken]
        if not new:
            continue
        wide = wide.join(table.select(index, *new).hint("merge"), index, "left")
        taken.update(new)
    return wide
