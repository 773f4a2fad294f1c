"""Hand-computed results on the golden table (see tests/golden.py)."""

from __future__ import annotations
from decimal import Decimal

import pytest

from spendscope.plans import addressability, pool, summaries
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(str(tmp_path_factory.mktemp("golden")))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_split_counts(spark, golden):
    prepared = summaries.prepare_transactions(spark, golden)
    counts = {r["split"]: r["count"] for r in prepared.groupBy("split").count().collect()}
    assert counts == {"training": 5, "testing": 9}


def test_contract_total_and_categories(spark, golden):
    assert one(summaries.contract_total(spark, golden, "ALPHA", 2015))["total"] == Decimal("355.00")
    assert one(summaries.contract_total(spark, golden, "ALPHA", 2016))["total"] == Decimal("880.00")
    cats = {r["level_1_category"]: r["cat_total"] for r in summaries.category_totals(spark, golden).collect()}
    assert cats == {"IT": Decimal("250.00"), "Services": Decimal("105.00")}


def test_footprint_and_spend(spark, golden):
    fp = addressability.footprint(spark, golden).where("contract_name = 'ALPHA'")
    assert fp.count() == 2
    row = one(addressability.addressable_spend(spark, golden, "ALPHA"))
    assert (row["addressable_dollars"], row["rows"]) == (Decimal("924.00"), 7)
    row = one(addressability.addressable_spend_null_keys(spark, golden, "ALPHA"))
    assert (row["addressable_dollars"], row["rows"]) == (Decimal("931.00"), 8)


def test_spend_by_profile(spark, golden):
    all_profiles = addressability.addressable_spend_all_profiles(spark, golden).where("contract_name = 'ALPHA'")
    got = {(r["size"], r["women"], r["veteran"]): r["addressable_dollars"] for r in all_profiles.collect()}
    assert len(got) == 8
    assert got[("O", "NO", "NO")] == Decimal("399.00")
    assert got[("S", "NO", "YES")] == Decimal("500.00")
    assert got[("S", "YES", "NO")] == Decimal("25.00")
    assert sum(got.values()) == Decimal("924.00")
    single = one(addressability.addressable_spend_by_profile(spark, golden, "ALPHA", "O", "NO", "NO"))
    assert single["addressable_dollars"] == Decimal("399.00")


def test_set_aside_obligations(spark, golden):
    sb_wo_vo = summaries.set_aside_obligations(spark, golden, "ALPHA", True, True, True, False)
    assert sum(r["obligations"] for r in sb_wo_vo.collect()) == Decimal("50.00")
    sb_wo_8a = summaries.set_aside_obligations(spark, golden, "ALPHA", True, True, False, True)
    assert sum(r["obligations"] for r in sb_wo_8a.collect()) == Decimal("200.00")
    assert summaries.set_aside_obligations(spark, golden, "ALPHA", True, True, True, True).count() == 0


def test_pool_and_values(spark, golden):
    assert pool.addressability_pool(spark, golden).count() == 24
    priced = pool.pool_values(spark, golden).where("rows > 0").collect()
    assert len(priced) == 5
    assert sum(r["dollars"] for r in priced) == Decimal("1004.00")


def test_wide_matrices(spark, golden):
    keys = pool.key_matrix(spark, golden).orderBy("position").collect()
    values = pool.value_matrix(spark, golden).orderBy("position").collect()
    labels = [f"{v}_{s}_{w}_{t}" for v in ("1_ALPHA", "2_BETA") for s in ("O", "S") for w in ("YES", "NO") for t in ("YES", "NO")]
    assert keys[0].__fields__ == ["position", *labels]
    assert [r["position"] for r in keys] == [1, 2]
    assert keys[0]["1_ALPHA_O_NO_NO"] == "D302_541512_O_NO_NO"
    assert keys[1]["1_ALPHA_O_NO_NO"] == "R408_541611_O_NO_NO"
    assert keys[0]["2_BETA_S_NO_NO"] == "7030_511210_S_NO_NO"
    assert keys[1]["2_BETA_S_NO_NO"] is None
    assert values[0]["1_ALPHA_O_NO_NO"] == Decimal("69.00")
    assert values[1]["1_ALPHA_O_NO_NO"] == Decimal("330.00")
    assert values[0]["1_ALPHA_O_YES_YES"] == Decimal("0.00")
    assert values[1]["2_BETA_S_NO_NO"] is None


def test_report_writes_split_and_chart_data(spark, golden, tmp_path):
    out = str(tmp_path / "report")
    row = one(addressability.addressable_spend_report(spark, golden, "ALPHA", out_dir=out))
    assert (row["training_rows"], row["testing_rows"], row["footprint_combos"]) == (5, 9, 2)
    assert (row["contract_total"], row["addressable_dollars"]) == (Decimal("355.00"), Decimal("924.00"))
    chart = {r["level_1_category"]: r["cat_total"] for r in spark.read.parquet(f"{out}/category_totals").collect()}
    assert chart == {"IT": Decimal("250.00"), "Services": Decimal("105.00")}
    splits = {r["split"]: r["count"] for r in spark.read.parquet(f"{out}/prepared").groupBy("split").count().collect()}
    assert splits == {"training": 5, "testing": 9}
