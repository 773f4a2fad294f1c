"""Delimited text readers with declared schemas.

Text columns are read as strings and typed afterwards by name, because a
declared CSV schema binds by position and inference would turn codes such
as ``0100`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schema
from spendscope.sources.quoted import parse_records, read_records, typed_value
from spendscope.sources.storage import job_dir, write_table


def read_csv(
    spark: SparkSession,
    path: str,
    text_schema: T.StructType,
    multiline: bool = False,
) -> DataFrame:
    """Comma-separated text with a header and RFC-4180 quoting.

    ``multiline=True`` lets a quoted field hold newlines, but one task then reads a
    whole file; ``spendscope.sources.quoted`` reads such files with many tasks.
    """
    return (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_tsv(spark: SparkSession, path: str, text_schema: T.StructType) -> DataFrame:
    """Tab-separated text with a header, no quoting and no comments.

    Short rows are padded with NULL and extra fields are dropped. Quoting is
    off, because a stray ``"`` would otherwise swallow the following fields.
    """
    return (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """The legacy export written as quoted CSV, back into its 14 columns.

    Quoted fields may hold commas, doubled quotes and newlines; a large file is
    still read by many tasks. The row index is typed as bigint; the 13 other
    columns stay text, with empty fields and the literal ``NA`` turned into NULL.
    """
    return parse_records(read_records(spark, path), schema.LEGACY).select(*schema.LEGACY.fieldNames())


def read_typed_csv(spark: SparkSession, path: str, table_schema: T.StructType) -> DataFrame:
    """Comma-separated files whose fields hold no line breaks, typed by ``table_schema``.

    Every file has a header. Files are split between tasks at line ends. Fields are
    read as text first, so codes keep their zeros; empty fields and the literal
    ``NA`` become NULL.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in table_schema.fields])
    return read_csv(spark, path, text).select(*(typed_value(f.name, f.dataType).alias(f.name) for f in table_schema.fields))


def read_text_lines(
    spark: SparkSession, path: str, glob: str | None = None, name_column: str | None = None
) -> DataFrame:
    """Lines of text files as (file_name, line_number, line), numbered from 1 per file.

    Files are split into blocks read by different tasks, so no file is ever
    read by one task. Within a block, ``monotonically_increasing_id`` counts
    lines consecutively; a small per-block table (line count and first id)
    gives each block the number of lines before it in its file, and a line's
    number is that plus its position in the block. Lines are split on
    ``\\n`` only, so a trailing carriage return stays part of the line.

    ``name_column`` names a partition column of the folder layout (such as
    ``file_name=...`` directories) to report as the file name instead of the
    physical file's name.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(located_lines(reader.text(path), name_column))


def located_lines(text: DataFrame, name_column: str | None = None) -> DataFrame:
    """Lines of a text scan with the file, file name and block each came from."""
    name = F.col(name_column) if name_column else F.col("_metadata.file_name")
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        name.cast("string").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def number_lines(located: DataFrame) -> DataFrame:
    """Number located lines from 1 per file, from a small per-block table of line counts.

    That table is written first, so Spark knows its size and need not move the lines to meet it.
    """
    raw = located.withColumn("row_id", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        raw.groupBy("file_path", "block_start")
        .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
        .withColumn("lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    )
    blocks = write_table(blocks, f"{job_dir(located.sparkSession, 'line-numbers')}/blocks")
    return raw.join(blocks, ["file_path", "block_start"], "inner").select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).cast("bigint").alias("line_number"),
        "line",
    )
