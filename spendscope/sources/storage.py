"""Where jobs write: a fresh folder per run under the cluster's shared folder.

Jobs write their tables, quarantines and streaming checkpoints below the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared storage
that every executor reaches. Each run takes a new sub-folder, so a run never
touches what another run wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Without either, it is a folder in the warehouse, which executors share as
    well. Also makes it the checkpoint folder of the context, so that
    ``DataFrame.checkpoint()`` writes there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    folder = folder.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/spendscope/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there. Any other failure to read it is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back.

    Overwriting makes a rerun over the same input leave the table unchanged.
    Reading back returns a DataFrame whose lineage starts at the written
    files, so later steps do not recompute the job. The schema is given, so a
    table without rows can be read as well.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def dense_files(spark: SparkSession) -> Iterator[None]:
    """Parquet tables written within it are compressed with Zstandard, which suits whole texts."""
    setting = "spark.sql.parquet.compression.codec"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "zstd")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
