"""Streaming jobs over the action feed and the extract-line feed.

Aggregating jobs keep their state in the state store with no watermark, so a
row arriving years after its signing date still updates its own fiscal year.

* Jobs whose result has one row per bounded group (category, code pair,
  vehicle and pair) run in complete mode: each batch receives the whole
  result and writes it as a snapshot folder named by the batch id; the
  output table is the newest snapshot. Each batch costs the size of the
  result, not of the history.
* The current-actions job merges each batch into a table with one row per
  action, of which it rewrites only the parts that the batch touches.

Every job takes ``out_dir`` (checkpoint and tables live below it). Passing
the same ``out_dir`` again resumes from the checkpoint; the jobs process
what is available and stop (``availableNow``), which is how they run as
scheduled incremental loads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schema
from spendscope.functions import COMBO, fiscal_year, has_combo, in_fiscal_year, in_fiscal_years
from spendscope.functions.money import total_dollars, zero_dollars
from spendscope.operators.current import merge_current_actions
from spendscope.sources import job_dir
from spendscope.sources.extract import extract_line_rejects, parse_extract_lines
from spendscope.sources.storage import read_if_written
from spendscope.sources.text import located_lines, number_lines
from spendscope.streaming.sinks import latest_snapshot, read_batches, write_batch


def feed(
    spark: SparkSession,
    source_dir: str,
    table: str,
    table_schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over the files of ``table`` in ``source_dir``.

    The table is ``table.parquet``, a file or a folder of part files, or files
    named ``table-<number>.parquet``. They are picked up in arrival order; new
    files arrive as new batches.
    """
    reader = spark.readStream.schema(table_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}{{.parquet,-[0-9]*.parquet}}")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    The jobs keep one state row per key forever (no watermark), e.g. one per
    action ever delivered; RocksDB holds that state on local disk with
    incremental checkpoints instead of in executor heap.
    """
    chosen = spark.conf.get(STATE_STORE, None)
    if not chosen or chosen.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE)


def _run(
    stream: DataFrame,
    out_dir: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    use_rocksdb_state(stream.sparkSession)
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _snapshot_job(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    snapshots = f"{out_dir}/snapshots"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, snapshots, batch_id)

    _run(stream, out_dir, handle, output_mode="complete")
    written = read_batches(spark, snapshots)
    if written is None:
        return spark.createDataFrame([], stream.schema)
    return latest_snapshot(written)


def stream_category_totals(
    spark: SparkSession,
    tables_dir: str,
    first_year: int = 2012,
    last_year: int = 2017,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running dollars and rows per fiscal year and category over the action feed."""
    out_dir = out_dir or job_dir(spark, "stream_category_totals")
    actions = feed(spark, tables_dir, "contract_actions", schema.ACTIONS, max_files_per_trigger)
    totals = (
        actions.where(in_fiscal_years(first_year, last_year) & F.col("level_1_category").isNotNull())
        .groupBy(fiscal_year().alias("fiscal_year"), "level_1_category")
        .agg(F.sum("dollars_obligated").alias("cat_total"), F.count(F.lit(1)).alias("rows"))
    )
    return _snapshot_job(spark, totals, out_dir)


def stream_combo_market_totals(
    spark: SparkSession,
    tables_dir: str,
    first_year: int = 2012,
    last_year: int = 2017,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running market dollars and rows per fiscal year and code pair, small-business part included."""
    out_dir = out_dir or job_dir(spark, "stream_combo_market_totals")
    actions = feed(spark, tables_dir, "contract_actions", schema.ACTIONS, max_files_per_trigger)
    small = F.col("co_bus_size_determination_code") == "S"
    totals = (
        actions.where(in_fiscal_years(first_year, last_year) & has_combo())
        .groupBy(fiscal_year().alias("fiscal_year"), *COMBO)
        .agg(
            F.sum("dollars_obligated").alias("market_dollars"),
            F.count(F.lit(1)).alias("market_rows"),
            F.coalesce(F.sum(F.when(small, F.col("dollars_obligated"))), zero_dollars()).alias("small_dollars"),
            F.count_if(small).alias("small_rows"),
        )
    )
    return _snapshot_job(spark, totals, out_dir)


def stream_vehicle_footprints(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every code pair each vehicle has sold, with first signing date and first record time."""
    out_dir = out_dir or job_dir(spark, "stream_vehicle_footprints")
    actions = feed(spark, tables_dir, "contract_actions", schema.ACTIONS, max_files_per_trigger)
    pairs = (
        actions.where(F.col("contract_name").isNotNull() & has_combo())
        .groupBy("contract_name", *COMBO)
        .agg(
            F.min("date_signed").alias("first_signed"),
            F.min("last_modified_ts").alias("first_recorded"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return _snapshot_job(spark, pairs, out_dir)


def stream_current_actions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The current version of every action, kept from the action feed.

    Each batch is merged into the table ``current_actions`` below ``out_dir``, which
    other jobs can read at any time between batches. The table holds one
    version of every action ever delivered, so a version arriving at any time
    later is still applied, and an older or re-delivered version changes
    nothing. A batch that is run again after a stop finishes its merge.
    """
    out_dir = out_dir or job_dir(spark, "stream_current_actions")
    actions = feed(spark, tables_dir, "contract_actions", schema.ACTIONS, max_files_per_trigger)
    table = f"{out_dir}/current_actions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_current_actions(batch, table, buckets, redo_dir=f"{out_dir}/last-merge", merge_id=batch_id)

    _run(actions, out_dir, handle, output_mode="append")
    written = read_if_written(spark, table)
    if written is None:
        return spark.createDataFrame([], schema.ACTIONS)
    return written.select(*schema.ACTION_COLUMNS)


def stream_addressable_spend(
    spark: SparkSession,
    tables_dir: str,
    training_year: int = 2015,
    testing_year: int = 2016,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each vehicle's addressable spend, with footprint and market both growing from the feed.

    One stateful aggregation per code pair holds both sides: the set of
    vehicles that sold the pair in the training year and the pair's
    testing-year dollars and rows. A testing row therefore counts as soon as
    its pair enters a footprint, whichever arrives first. Each batch receives
    every pair's state (complete mode, one row per pair) and writes the
    per-vehicle table rebuilt from it as a new snapshot.
    """
    out_dir = out_dir or job_dir(spark, "stream_addressable_spend")
    actions = feed(spark, tables_dir, "contract_actions", schema.ACTIONS, max_files_per_trigger)
    training = in_fiscal_year(training_year)
    testing = in_fiscal_year(testing_year)
    pairs = (
        actions.where(has_combo() & (training | testing))
        .groupBy(*COMBO)
        .agg(
            F.collect_set(F.when(training, F.col("contract_name"))).alias("vehicles"),
            F.sum(F.when(testing, F.col("dollars_obligated"))).alias("dollars"),
            F.count_if(testing).alias("rows"),
        )
    )
    snapshots = f"{out_dir}/vehicle_spend"

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_vehicle = (
            batch.select(F.explode("vehicles").alias("contract_name"), "dollars", "rows")
            .groupBy("contract_name")
            .agg(
                F.count(F.lit(1)).alias("footprint_combos"),
                F.coalesce(total_dollars("dollars"), zero_dollars()).alias("addressable_dollars"),
                F.sum("rows").cast("bigint").alias("rows"),
            )
        )
        write_batch(per_vehicle, snapshots, batch_id)

    _run(pairs, out_dir, handle, output_mode="complete")
    written = read_batches(spark, snapshots)
    if written is None:
        return spark.createDataFrame(
            [], "contract_name string, footprint_combos bigint, addressable_dollars decimal(28,2), rows bigint"
        )
    return latest_snapshot(written)


def stream_ingest_extract_files(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest extract lines as they arrive; same rows as the batch ingestion.

    Each batch is parsed with the batch parser and written once to the
    curated table (partitioned by fiscal year) and to the quarantine, in
    folders keyed by batch id, so a replayed batch replaces itself.
    """
    out_dir = out_dir or job_dir(spark, "stream_ingest_extract_files")
    lines = feed(spark, tables_dir, "extract_lines", schema.EXTRACT_LINES, max_files_per_trigger)
    curated = f"{out_dir}/curated"
    quarantine = f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_extract_lines(batch)
        write_batch(rows.withColumn("fiscal_year", fiscal_year("date_signed")), curated, batch_id, ["fiscal_year"])
        write_batch(extract_line_rejects(batch), quarantine, batch_id)

    _run(lines, out_dir, handle, output_mode="append")
    written = read_batches(spark, curated)
    columns = [f.name for f in schema.EXTRACT_ROWS.fields]
    if written is None:
        return spark.createDataFrame([], schema.EXTRACT_ROWS)
    return written.select(*columns)


def stream_ingest_extract_text(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = "*.tsv",
    name_column: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest extract files as they land on storage; same rows as the batch ingestion.

    A file stream never splits a file between micro-batches, so each batch
    numbers its files' lines with the batch reader's per-block method and
    writes the parsed rows and the rejects once, in folders keyed by batch id.
    ``name_column`` names a ``name=value`` directory level that holds the
    file name, as in ``read_text_lines``.

    Every batch has a fixed cost. ``max_bytes_per_trigger`` bounds batches
    by size, so many small files share one; give it or ``max_files_per_trigger``.
    """
    out_dir = out_dir or job_dir(spark, "stream_ingest_extract_text")
    reader = spark.readStream.option("lineSep", "\n")
    reader = reader.schema(f"value string, {name_column} string" if name_column else "value string")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    located = located_lines(reader.text(path), name_column)
    curated = f"{out_dir}/curated"
    quarantine = f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch)
        rows = parse_extract_lines(lines)
        write_batch(rows.withColumn("fiscal_year", fiscal_year("date_signed")), curated, batch_id, ["fiscal_year"])
        write_batch(extract_line_rejects(lines), quarantine, batch_id)

    _run(located, out_dir, handle, output_mode="append")
    written = read_batches(spark, curated)
    if written is None:
        return spark.createDataFrame([], schema.EXTRACT_ROWS)
    return written.select(*[f.name for f in schema.EXTRACT_ROWS.fields])
