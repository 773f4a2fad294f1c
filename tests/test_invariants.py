"""Laws that hold whatever the data: partitioning, duplicates, sums and bounds."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from spendscope.operators import addressability as addr
from spendscope.plans import addressability
from spendscope.sources import read_actions
from tests.frames import normalised


def rows(df):
    return Counter(normalised([tuple(r) for r in df.collect()]))


def test_breakdown_by_contract_adds_up(spark, sf001):
    parts = addressability.addressable_by_contract(spark, sf001).collect()
    whole = addressability.addressable_spend(spark, sf001).collect()[0]
    assert sum((r["obligations"] or Decimal(0)) for r in parts) == whole["addressable_dollars"]
    assert sum(r["rows"] for r in parts) == whole["rows"]


def test_null_key_matching_only_adds_rows(spark, sf001):
    plain = addressability.addressable_spend(spark, sf001).collect()[0]
    loose = addressability.addressable_spend_null_keys(spark, sf001).collect()[0]
    assert loose["rows"] >= plain["rows"]


def test_pool_has_eight_rows_per_footprint_pair(spark, sf001):
    from spendscope.operators import pool

    actions = read_actions(spark, sf001)
    assert pool.addressability_pool(actions).count() == 8 * pool.bic_footprint(actions).count()


def test_overlap_is_bounded_by_each_footprint(spark, sf001):
    for r in addressability.footprint_overlap(spark, sf001).collect():
        assert r["vehicle_a"] < r["vehicle_b"]
        assert 0 < r["shared_combos"] <= min(r["a_combos"], r["b_combos"])


def test_all_vehicles_in_one_plan_equal_one_at_a_time(spark, sf001):
    actions = read_actions(spark, sf001)
    every = {r["contract_name"]: (r["addressable_dollars"], r["rows"]) for r in addr.addressable_spend_all(actions).collect()}
    for name in sorted(every)[:5]:
        single = addr.addressable_spend(actions, name).collect()[0]
        assert every[name] == (single["addressable_dollars"], single["rows"])


def test_category_split_adds_up_to_spend(spark, sf001):
    split = addressability.addressable_spend_by_category(spark, sf001).groupBy("contract_name").agg(
        {"addressable_dollars": "sum", "rows": "sum"}
    )
    every = {
        r["contract_name"]: (r["addressable_dollars"], r["rows"])
        for r in addr.addressable_spend_all(read_actions(spark, sf001)).collect()
    }
    split_rows = split.collect()
    assert split_rows
    for r in split_rows:
        dollars, count = every[r["contract_name"]]
        assert (r["sum(addressable_dollars)"], r["sum(rows)"]) == (dollars, count)
