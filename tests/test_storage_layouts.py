"""Tables as folders of part files, names that differ by case, and buckets kept with a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendscope.functions.text import parse_amount, parse_legacy_date
from spendscope.operators.current import current_actions, merge_current_actions
from spendscope.plans import pool, summaries
from spendscope.sources.tables import read_actions
from spendscope.streaming import jobs


def test_streams_read_a_table_that_is_a_folder(spark, sf0001, scratch):
    actions = read_actions(spark, sf0001)
    actions.repartition(3).write.parquet(f"{scratch}/contract_actions.parquet")
    actions.limit(5).write.parquet(f"{scratch}/contract_actions_old.parquet")
    streamed = jobs.stream_combo_market_totals(spark, scratch)
    batch = summaries.combo_market_totals(spark, sf0001)
    assert streamed.count() == batch.count() > 0
    assert streamed.select(batch.columns).exceptAll(batch).count() == 0


def test_a_merge_keeps_the_table_s_buckets(spark, sf0001, scratch):
    actions = read_actions(spark, sf0001)
    merge_current_actions(actions, f"{scratch}/current", buckets=4)
    merged = merge_current_actions(actions, f"{scratch}/current", buckets=7)
    expected = current_actions(actions).select(merged.columns)
    assert merged.exceptAll(expected).count() == 0
    assert merged.count() == expected.count()


def test_wide_matrices_can_be_written(spark, sf001, scratch):
    """Two vehicles whose names differ by case only keep columns of their own."""
    wide = pool.key_matrix(spark, sf001)
    assert len({x.lower() for x in wide.columns}) == len(wide.columns)
    wide.write.parquet(f"{scratch}/keys")


def test_a_final_line_end_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("12.34\n", "2015-01-01 00:00:00\n", "1.5\r")], "a string, d string, b string")
    found = row.select(parse_amount("a"), parse_legacy_date("d"), parse_amount("b"), parse_amount(F.lit("12.34"))).first()
    assert [x is None for x in found] == [True, True, True, False]
