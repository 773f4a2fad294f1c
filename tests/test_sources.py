"""Readers and parsers on small hand-built inputs, including malformed ones."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import types as T

from spendscope import schema
from spendscope.operators.current import current_actions, merge_current_actions
from spendscope.sources import read_csv, read_legacy_csv, read_tsv
from spendscope.sources.text import read_text_lines
from spendscope.sources.extract import extract_line_rejects, parse_extract_lines
from spendscope.sources.legacy import assemble_columns, ingest_legacy_extract
from tests.golden import GOLDEN, action_row

TEXT3 = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b", "c")])


def test_tsv_without_quoting(spark, scratch):
    path = os.path.join(scratch, "x.tsv")
    with open(path, "w") as fh:
        fh.write('a\tb\tc\n"open\tx\ty\nshort\n1\t2\t3\t4\n#c\t\t0100\n')
    rows = [tuple(r) for r in read_tsv(spark, path, TEXT3).collect()]
    assert rows == [('"open', "x", "y"), ("short", None, None), ("1", "2", "3"), ("#c", None, "0100")]


def test_csv_quotes_commas_and_newlines(spark, scratch):
    path = os.path.join(scratch, "x.csv")
    with open(path, "w") as fh:
        fh.write('a,b,c\n1,"x, ""y""\nz",0100\n2,,NA\n')
    rows = [tuple(r) for r in read_csv(spark, path, TEXT3, multiline=True).collect()]
    assert rows == [("1", 'x, "y"\nz', "0100"), ("2", None, "NA")]


def test_legacy_csv_maps_blank_and_na_to_null(spark, scratch):
    path = os.path.join(scratch, "legacy.csv")
    header = ",".join(["x1", *schema.LEGACY_TEXT_COLUMNS])
    fields = ["", "NA", "a,b", '"q"', " inner space "] + ["v"] * 8
    line = ",".join(['7'] + [f'"{f.replace(chr(34), chr(34) * 2)}"' if ("," in f or '"' in f) else f for f in fields])
    with open(path, "w") as fh:
        fh.write(header + "\n" + line + "\n")
    row = read_legacy_csv(spark, path).collect()[0]
    assert row["x1"] == 7
    assert row["a_aid_acontid_piid"] is None and row["ag_name"] is None
    assert row["bureau_name"] == "a,b" and row["cd_contactiontype"] == '"q"'
    assert row["cd_descofcontreq"] == " inner space "


def lines_frame(spark, lines):
    rows = [("f.tsv", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, schema.EXTRACT_LINES)


HEADER = "\t".join(schema.EXTRACT_FIELDS)


def test_extract_parse_and_rejects(spark):
    good = "2015-01-31\t12.50\tR408\t541611\tS\tYES\tNO\tNA\tKESTREL\t\tA1\tIT\tGSA"
    lines = [
        HEADER,
        good + "\r",
        "",
        "\r",
        "# a comment line",
        "2015-02-30\t1\tX",
        '2015-01-01\t$1,234.00\t"R408\tn\ts\tw\tv\te\tc\tb\tr\tl\tm',
        "2015-13-01\t5\tp\tn\ts\tw\tv\te\tc\tb\tr\tl\tm",
        "NA\t1.234\tp\tn\ts\tw\tv\te\tc\tb\tr\tl\tm",
        good + "\textra",
    ]
    df = lines_frame(spark, lines)
    parsed = {r["line_number"]: r for r in parse_extract_lines(df).collect()}
    assert sorted(parsed) == [2, 5, 6, 7, 8, 9, 10]
    first = parsed[2]
    assert first["date_signed"] == dt.date(2015, 1, 31) and first["dollars_obligated"] == Decimal("12.50")
    assert first["eight_a_flag"] is None and first["official_bic_contract"] is None
    assert first["managing_agency"] == "GSA"
    assert parsed[6]["date_signed"] is None and parsed[6]["naics_code"] is None
    assert parsed[7]["dollars_obligated"] is None and parsed[7]["product_or_service_code"] == '"R408'
    assert parsed[10]["managing_agency"] == "GSA"
    rejects = {r["line_number"]: (r["reason"], r["line"]) for r in extract_line_rejects(df).collect()}
    assert rejects == {
        5: ("comment", lines[4]),
        6: ("field_count", lines[5]),
        7: ("stray_quote", lines[6]),
        8: ("bad_date", lines[7]),
        9: ("bad_amount", lines[8]),
        10: ("field_count", lines[9]),
    }


def test_legacy_typing(spark):
    cols = schema.LEGACY.fieldNames()
    base = {c: "x" for c in cols[1:]}
    cases = [
        ("2015-03-01", "12.5", dt.date(2015, 3, 1), Decimal("12.50")),
        ("03/01/2015", "-7", dt.date(2015, 3, 1), Decimal("-7.00")),
        ("2015-03-01 00:00:00", "$1,234.00", dt.date(2015, 3, 1), None),
        ("00/00/0000", "NA", None, None),
        ("2015-02-29", "", None, None),
        ("", "1.234", None, None),
    ]
    rows = []
    for i, (date, amount, _, _) in enumerate(cases):
        r = dict(base, signeddate=date, obligatedamount=amount)
        rows.append((i, *[r[c] for c in cols[1:]]))
    out = {r["index"]: r for r in ingest_legacy_extract(spark.createDataFrame(rows, schema.LEGACY)).collect()}
    for i, (_, _, date, amount) in enumerate(cases):
        assert (out[i]["date_signed"], out[i]["dollars_obligated"]) == (date, amount)


def test_assemble_takes_each_column_once(spark):
    wide = spark.createDataFrame([(1, "a", "b"), (2, None, "d"), (3, "e", None)], "x1 long, p string, q string")
    narrow = [wide.select("x1", "p"), wide.select("x1", "q"), wide.select("x1", "q")]
    got = assemble_columns(narrow, "x1")
    assert got.columns == ["x1", "p", "q"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in wide.collect())


def versions(spark, specs):
    """Action versions: (record_id, piid, minute, dollars); made up for the test."""
    rows = []
    for rid, piid, minute, dollars in specs:
        r = action_row(GOLDEN[0])
        r.update(record_id=rid, piid=piid, dollars_obligated=Decimal(dollars))
        r["last_modified_ts"] = dt.datetime(2016, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
        rows.append(tuple(r[c] for c in schema.ACTION_COLUMNS))
    return spark.createDataFrame(rows, schema.ACTIONS)


def test_current_version_rules(spark):
    df = versions(spark, [(1, "P", 5, "1"), (2, "P", 9, "2"), (3, "P", 9, "3"), (3, "P", 9, "3"), (4, "Q", 1, "4")])
    got = {r["piid"]: (r["record_id"], r["dollars_obligated"]) for r in current_actions(df).collect()}
    assert got == {"P": (3, Decimal("3.00")), "Q": (4, Decimal("4.00"))}


def test_merge_keeps_newer_and_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "current")
    merge_current_actions(versions(spark, [(10, "P", 30, "10"), (11, "Q", 5, "11")]), table, buckets=4)
    merged = merge_current_actions(versions(spark, [(12, "P", 1, "12"), (13, "Q", 6, "13")]), table, buckets=4)
    before = sorted(tuple(r) for r in merged.collect())
    assert {row[2]: row[0] for row in before} == {"P": 10, "Q": 13}
    again = merge_current_actions(versions(spark, [(12, "P", 1, "12"), (13, "Q", 6, "13")]), table, buckets=4)
    assert sorted(tuple(r) for r in again.collect()) == before


def test_text_lines_are_numbered_per_file_across_blocks(spark, scratch):
    # Made-up file contents: many lines, a carriage return, empty lines, two files.
    files = {
        "a.tsv": ["header"] + [f"row {i}\tx" for i in range(1, 400)] + ["", "last\r"],
        "b.tsv": ["header", "", "only\tline"],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        got = read_text_lines(spark, scratch, "*.tsv")
        assert got.rdd.getNumPartitions() > 2
        rows = sorted((r[0], r[1], r[2]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert rows == expected
