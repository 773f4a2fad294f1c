"""Quoted comma-separated files cut into many blocks, typed and named tables. All field values are made up."""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import io
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schema
from spendscope.plans.ingest import ingest_actions_csv, ingest_inventory_csv
from spendscope.sources import parse_records, publish_table, read_records
from spendscope.sources.legacy import assemble_columns
from tests.golden import GOLDEN, action_row

TEXTS = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])


@pytest.fixture()
def small_blocks(spark):
    """Cut files every 97 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "100"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value) if value else spark.conf.unset(name)


def write(path: str, rows: list[list[str]], end: str = "\n") -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_that_cross_many_blocks(spark, scratch, small_blocks, end):
    draw = random.Random(7)
    parts = ["x", "0100", '"', ",", "\n", "\r\n", " ", "é", "\\", "#", "'"]
    rows = {}
    for name in ("one", "two", "three"):
        rows[name] = [["".join(draw.choices(parts, k=draw.choice([0, 1, 5, 40]))) for _ in "abc"] for _ in range(60)]
        rows[name].append(["long", "line\n" * 200, "z"])
        write(f"{scratch}/{name}.csv", [["a", "b", "c\nd"], *rows[name]], end)
    records = read_records(spark, scratch)
    found = parse_records(records, TEXTS).collect()
    expected = [tuple(x if x not in ("", "NA") else None for x in row) for table in rows.values() for row in table]
    assert sorted(map(repr, expected)) == sorted(repr((r.a, r.b, r.c)) for r in found)
    assert {r.fault for r in found} == {None}


def test_many_tasks_read_one_file(spark, scratch, small_blocks):
    write(f"{scratch}/one.csv", [["a", "b", "c"], *([str(i), "two\nlines", ""] for i in range(100))])
    assert spark.read.text(f"{scratch}/one.csv").rdd.getNumPartitions() > 5
    assert read_records(spark, f"{scratch}/one.csv").count() == 100


def test_files_without_records(spark, scratch):
    write(f"{scratch}/header.csv", [["a", "b", "c"]])
    open(f"{scratch}/empty.csv", "w").close()
    assert read_records(spark, scratch).count() == 0


def test_rejected_inventory_records_are_kept_aside(spark, scratch):
    good = ["ALPHA ", "0001", "NA", "", "IDIQ", "2015-01-01", "", "100.00"]
    bad = [["BETA", "C2"], ["GAMMA", "C3", "", "", "", "2015-02-30", "", "5.00"], ["DELTA", "C4", "", "", "", "", "", "$5"]]
    os.mkdir(f"{scratch}/in")
    write(f"{scratch}/in/list.csv", [schema.INVENTORY.fieldNames(), good, *bad, good])
    rows = ingest_inventory_csv(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [tuple(r) for r in rows] == [("ALPHA ", "0001", None, None, "IDIQ", dt.date(2015, 1, 1), None, Decimal("100.00"))] * 2
    rejects = {r.record.split(",")[0]: r.fault for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert rejects == {"BETA": "number of fields", "GAMMA": "effective_date", "DELTA": "ceiling_amount"}


def test_actions_become_a_named_table(spark, scratch):
    rows = [action_row(r) for r in GOLDEN]
    for part in range(4):
        texts = [["" if r[c] is None else str(r[c]) for c in schema.ACTION_COLUMNS] for r in rows[part::4]]
        os.makedirs(f"{scratch}/in", exist_ok=True)
        write(f"{scratch}/in/{part}.csv", [schema.ACTION_COLUMNS, *texts])
    ingest_actions_csv(spark, f"{scratch}/in", "made_up_actions", f"{scratch}/one")
    found = {r.record_id: r for r in spark.table("made_up_actions").collect()}
    assert len(found) == len(rows)
    assert (found[3].co_bus_size_determination_code, found[3].psc_naics, found[3].dollars_obligated) == ("YES", "D302_541512", Decimal("200.00"))
    assert (found[2].co_bus_size_determination_code, found[6].psc_naics, found[8].co_bus_size_determination_code) == ("NO", None, None)
    ingest_actions_csv(spark, f"{scratch}/in/0.csv", "made_up_actions", f"{scratch}/two")
    assert spark.table("made_up_actions").count() == 4  # the second run took the first one's place


def test_tables_stored_by_key_join_without_a_shuffle(spark, scratch):
    base = spark.range(1000).withColumnRenamed("id", "x1")
    narrow = [base.select("x1", F.concat(F.lit(name), "x1").alias(name)) for name in "pqr"]
    stored = [publish_table(df, f"made_up_{df.columns[1]}", f"{scratch}/{df.columns[1]}", ["x1"], 4) for df in narrow]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        joined = assemble_columns(stored, "x1")
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert "SortMergeJoin" in out.getvalue() and "Exchange" not in out.getvalue()
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, assemble_columns(narrow, "x1").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
