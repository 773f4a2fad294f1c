"""Current action versions: the newest delivered version of each action wins.

An action is (agency_id, piid, modification_number). Its current version has
the greatest ``last_modified_ts``, ties broken by the greatest ``record_id``;
re-delivered copies are identical, so they collapse to one row.

Versions are ranked by a window that keeps the first one. Spark applies that
limit before the shuffle as well, so of each action, and of each group of
re-delivered copies, a task passes on one row at most, and rows move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.schema import ACTION_COLUMNS, ACTION_KEY
from spendscope.sources.storage import job_dir, read_if_written, write_table

BUCKET, BUCKETS = "bucket", "buckets"


def current_actions(actions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per action: its version with the greatest (last_modified_ts, record_id).

    ``columns`` limits the output to the columns a caller needs (the action
    key, ``last_modified_ts`` and ``record_id`` are always kept, so distinct
    rows stay distinct actions); the scan then reads only those columns.
    Actions whose key, or whose newest version's time or id, is missing are left out.
    """
    wanted = ACTION_COLUMNS if columns is None else columns
    identity = [*ACTION_KEY, "last_modified_ts", "record_id"]
    columns = [*identity, *[c for c in wanted if c not in identity]] if columns is not None else wanted
    newest = Window.partitionBy(*ACTION_KEY).orderBy(F.desc("last_modified_ts"), F.desc("record_id"))
    ranked = actions.select(*columns).withColumn("place", F.row_number().over(newest))
    return ranked.where("place = 1").drop("place").dropna(subset=identity)


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Hash bucket of the action key; the current table is partitioned by it."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*ACTION_KEY), F.lit(buckets)).cast("int"))


def _by_bucket(df: DataFrame, buckets: int, files_per_bucket: int | None) -> DataFrame:
    """Shuffle by (bucket, slice of the action key), so each task writes one bucket slice.

    Without ``files_per_bucket`` the slices per bucket follow the session's
    shuffle partitions, so a bucket is spread over as many tasks as the
    session's scale calls for, never held in one task.
    """
    if files_per_bucket is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        files_per_bucket = max(1, partitions // buckets)
    if files_per_bucket <= 1:
        return df.repartition(buckets, BUCKET)
    part = F.pmod(F.xxhash64(*ACTION_KEY, F.lit(1)), F.lit(files_per_bucket))
    return df.repartition(buckets * files_per_bucket, BUCKET, part)


def merge_current_actions(
    incoming: DataFrame,
    table_path: str,
    buckets: int | None = None,
    files_per_bucket: int | None = None,
    redo_dir: str | None = None,
    merge_id: int = 0,
) -> DataFrame:
    """Upsert ``incoming`` versions into the current-actions table at ``table_path``.

    The table is partitioned by a hash bucket of the action key. ``buckets``
    is their number in a new table, by default one for each million actions
    that arrive; give it for the size that the table is to reach. It is kept in
    the table's folders, and later merges go by it whatever they ask for. Only
    buckets that receive incoming actions are read, reduced together with the
    new versions and rewritten (dynamic partition overwrite); the others are not
    touched. A stored row is replaced only by a newer version, so replaying
    the same input leaves the table unchanged.

    The merged rows are written to ``redo_dir`` before they take the place of the
    old ones. If a merge was interrupted while it did that, running it again with
    the same ``redo_dir`` and ``merge_id`` finishes it from there, so no bucket is
    lost. Merges that follow each other use one folder, which holds the rows of the
    last one; without the argument it is a new folder.
    """
    spark = incoming.sparkSession
    redo_dir = redo_dir or job_dir(spark, "merge-current-actions")
    stored = read_if_written(spark, table_path)
    kept = stored.select(BUCKETS).first() if stored is not None else None
    layout = [BUCKETS, BUCKET]
    if kept is None:
        buckets = buckets or min(4096, max(16, incoming.count() // 1_000_000))
        fresh = with_bucket(current_actions(incoming), buckets)
        rows = _by_bucket(fresh, buckets, files_per_bucket).withColumn(BUCKETS, F.lit(buckets))
        rows.write.mode("overwrite").partitionBy(*layout).parquet(table_path)
    else:
        buckets = kept[0]
        if read_if_written(spark, f"{redo_dir}/complete-{merge_id}") is None:
            fresh = with_bucket(current_actions(incoming), buckets)
            touched = fresh.select(BUCKET).distinct()
            old = stored.join(touched, BUCKET, "left_semi").select(*ACTION_COLUMNS, BUCKET)
            merged = with_bucket(current_actions(old.unionByName(fresh.select(*ACTION_COLUMNS, BUCKET))), buckets)
            merged = _by_bucket(merged, buckets, files_per_bucket).withColumn(BUCKETS, F.lit(buckets))
            write_table(merged, f"{redo_dir}/rows", layout)
            write_table(spark.range(1), f"{redo_dir}/complete-{merge_id}")
        merged = spark.read.parquet(f"{redo_dir}/rows")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*layout).parquet(table_path)
    # Drop the session's cached file listing of the rewritten buckets.
    spark.catalog.refreshByPath(table_path)
    return spark.read.parquet(table_path).select(*ACTION_COLUMNS)
