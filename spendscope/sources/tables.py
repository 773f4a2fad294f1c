"""Parquet tables of a folder: contract actions, inventory, legacy export, extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendscope import schema


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan; with a schema, columns bind by name and nothing is inferred."""
    reader = spark.read
    if table_schema is not None:
        reader = reader.schema(table_schema)
    return reader.parquet(path)


def read_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract-action table, one row per delivered version of an action."""
    return read_parquet(spark, table_path(tables_dir, "contract_actions"), schema.ACTIONS)


def read_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory of contract vehicles and their contract ids."""
    return read_parquet(spark, table_path(tables_dir, "contract_inventory"), schema.INVENTORY)


def read_legacy_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older export: row index ``x1`` and 13 text columns under legacy names."""
    return read_parquet(spark, table_path(tables_dir, "legacy_extract"), schema.LEGACY)


def read_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of tab-separated extract files, with file name and line number."""
    return read_parquet(spark, table_path(tables_dir, "extract_lines"), schema.EXTRACT_LINES)


def register_table(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Name ``df`` as a temporary view, replacing an earlier one; optionally cache it."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, name: str, path: str, bucket_by: list[str] | None = None, buckets: int = 200) -> DataFrame:
    """Write ``df`` at ``path`` and name it in the session's catalog, replacing an earlier table of that name.

    With ``bucket_by`` the rows are stored by the hash of these columns, sorted, in
    ``buckets`` parts. Tables stored alike are joined and grouped on these columns
    without being moved. Files of the earlier table stay where they are.
    """
    writer = df.write.mode("overwrite").option("path", path)
    if bucket_by:
        # One task writes each bucket, so a bucket is one sorted file.
        writer = df.repartition(buckets, *bucket_by).write.mode("overwrite").option("path", path).bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
