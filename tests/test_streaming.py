"""Streaming jobs: split feeds, a stop and a restart, and the same result as batch."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from spendscope import schema
from spendscope.operators.current import current_actions, merge_current_actions
from spendscope.plans import expected_sql
from spendscope.sources import read_actions
from spendscope.streaming import jobs
from tests.frames import diff, duck_rows, duckdb_over, spark_rows


def split_table(src: str, table: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    """Write a table as ``parts`` files in row order (or reversed), return their paths."""
    data = pq.read_table(src)
    if reverse:
        data = data.take(list(range(data.num_rows - 1, -1, -1)))
    size = -(-data.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:02d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def run_in_two_parts(spark, data_dir, scratch, job, table, reverse=False, **kw):
    staged = os.path.join(scratch, "staged")
    feed = os.path.join(scratch, "feed")
    out = os.path.join(scratch, "out")
    os.makedirs(feed)
    paths = split_table(os.path.join(data_dir, f"{table}.parquet"), table, staged, 6, reverse)
    for p in paths[:3]:
        shutil.copy(p, feed)
    job(spark, feed, out_dir=out, max_files_per_trigger=1, **kw)
    for p in paths[3:]:
        shutil.copy(p, feed)
    return job(spark, feed, out_dir=out, max_files_per_trigger=1, **kw)


CASES = [
    ("stream_current_actions", "contract_actions"),
    ("stream_category_totals", "contract_actions"),
    ("stream_combo_market_totals", "contract_actions"),
    ("stream_vehicle_footprints", "contract_actions"),
    ("stream_addressable_spend", "contract_actions"),
    ("stream_ingest_extract_files", "extract_lines"),
]


def test_rerun_without_new_files_changes_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    first = spark_rows(jobs.stream_ingest_extract_files(spark, sf0001, out_dir=out))
    again = spark_rows(jobs.stream_ingest_extract_files(spark, sf0001, out_dir=out))
    assert diff(first, again) is None


def test_other_jobs_read_the_current_table_between_runs(spark, sf0001, scratch):
    run_in_two_parts(spark, sf0001, scratch, jobs.stream_current_actions, "contract_actions", buckets=3)
    table = spark.read.parquet(os.path.join(scratch, "out", "current_actions"))
    assert sorted(r.bucket for r in table.select("bucket").distinct().collect()) == [0, 1, 2]
    problem = diff(spark_rows(table.select(*schema.ACTION_COLUMNS)), duck_rows(duckdb_over(sf0001), expected_sql("stream_current_actions")))
    assert problem is None, problem


def test_an_interrupted_merge_is_finished(spark, sf0001, scratch):
    """A merge stops after it has taken a bucket's old rows away; running it again brings all rows back."""
    actions = read_actions(spark, sf0001)
    table, redo = os.path.join(scratch, "table"), os.path.join(scratch, "redo")
    late = actions.where("record_id % 5 = 0")
    merge_current_actions(actions.where("record_id % 5 <> 0"), table, buckets=2)
    merge_current_actions(late, table, redo_dir=redo)
    shutil.rmtree(os.path.join(table, "buckets=2", "bucket=1"))
    again = merge_current_actions(late, table, redo_dir=redo)
    expected = current_actions(actions).select(again.columns)
    assert again.count() == expected.count() and again.exceptAll(expected).count() == 0


def write_extract_files(lines_table: str, folder: str, names: list[str] | None = None) -> list[str]:
    """Write extract lines back out as text files (one per file name), return the names written."""
    data = pq.read_table(lines_table).to_pylist()
    files: dict[str, list[tuple[int, str]]] = {}
    for r in data:
        files.setdefault(r["file_name"], []).append((r["line_number"], r["line"]))
    chosen = sorted(files) if names is None else names
    for name in chosen:
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(files[name])) + "\n")
    return sorted(files)


def test_text_file_stream_restarts_to_batch_result(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    os.makedirs(landing)
    table = os.path.join(tables, "extract_lines.parquet")
    names = write_extract_files(table, landing, [])
    assert len(names) > 1
    write_extract_files(table, landing, names[: len(names) // 2])
    first = jobs.stream_ingest_extract_text(spark, landing, out_dir=out, max_files_per_trigger=1)
    assert 0 < first.count()
    write_extract_files(table, landing, names[len(names) // 2 :])
    got = jobs.stream_ingest_extract_text(spark, landing, out_dir=out, max_files_per_trigger=1)
    expected = duck_rows(duckdb_over(tables), expected_sql("ingest_extract_files"))
    problem = diff(spark_rows(got), expected)
    assert problem is None, problem


def test_small_text_files_share_a_batch(spark, data_root, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    assert len(write_extract_files(os.path.join(data_root, "sf0.1", "extract_lines.parquet"), landing, None)) > 1
    jobs.stream_ingest_extract_text(spark, landing, out_dir=out, max_bytes_per_trigger=64 << 20)
    assert len(os.listdir(os.path.join(out, "quarantine"))) == 1
