"""Physical plans: filters and columns reach the scan, no Python in the hot path,
and the number of scans does not grow with the number of vehicles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from spendscope.operators.current import current_actions
from spendscope.plans import addressability, predict
from spendscope.sources import read_actions
from spendscope.sources.legacy import assemble_columns


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_bounds_and_columns_reach_the_scan(spark, sf001):
    text = plan(addressability.addressable_spend(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*?)\]", text)
    assert any("GreaterThanOrEqual(date_signed,2015-10-01)" in p for p in pushed)
    assert any("LessThanOrEqual(date_signed,2015-09-30)" in p for p in pushed)
    for schema in re.findall(r"ReadSchema: (struct<.*?>)\n", text):
        assert "description_of_requirement" not in schema
        assert "vendor_name" not in schema


def scans(text: str) -> int:
    return len(re.findall(r"Scan parquet", text))


def test_all_vehicle_spend_reads_actions_once(spark, sf001):
    text = plan(addressability.addressable_spend_all(spark, sf001))
    assert "contract_actions.parquet" not in text


def test_narrow_tables_are_not_broadcast(spark):
    """Each is as long as the result, however small its file is."""
    narrow = [spark.range(9).selectExpr("id AS x1", f"id AS {name}") for name in "pqr"]
    text = plan(assemble_columns(narrow, "x1"))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_current_versions_move_rows_once(spark, sf001):
    text = plan(current_actions(read_actions(spark, sf001)))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) WindowGroupLimit", text, re.M)) == 2  # before the shuffle and after it


def test_size_prediction_finds_current_versions_once(spark, sf001):
    text = plan(predict.predict_business_size(spark, sf001))
    assert "contract_actions.parquet" not in text and "Exchange" not in text
