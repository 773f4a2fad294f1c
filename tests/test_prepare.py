"""Row-level operators on the golden table."""

from __future__ import annotations

import datetime as dt

import pytest

from spendscope.operators import prepare
from spendscope.sources import read_actions, read_inventory, register_table
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(str(tmp_path_factory.mktemp("golden-prepare")))


def ids(df):
    return sorted(r["record_id"] for r in df.select("record_id").collect())


def test_split_and_date_range(spark, golden):
    actions = read_actions(spark, golden)
    training, testing = prepare.train_test_split(actions)
    assert ids(training) == [2, 3, 4, 5, 6]
    assert ids(testing) == [7, 8, 9, 10, 11, 12, 13, 14, 16]
    in_range = prepare.filter_date_range(actions, dt.date(2015, 9, 30), dt.date(2015, 10, 1))
    assert ids(in_range) == [4, 7]


def test_flags_keys_and_recoding(spark, golden):
    actions = read_actions(spark, golden)
    normal = prepare.normalize_flags(actions).where("record_id in (5, 8)").orderBy("record_id").collect()
    assert [(r["co_bus_size_determination_code"], r["women_owned_flag"], r["veteran_owned_flag"]) for r in normal] == [
        ("O", "NO", "NO"),
        ("O", "NO", "NO"),
    ]
    assert normal[0]["eight_a_flag"] is None
    keyed = prepare.with_add_key(prepare.with_combo_key(actions)).where("record_id in (3, 6)").orderBy("record_id").collect()
    assert keyed[0]["psc_naics"] == "D302_541512" and keyed[0]["add_key"] == "D302_541512_S_YES_NO"
    assert keyed[1]["psc_naics"] is None and keyed[1]["add_key"] is None
    recoded = {r["record_id"]: r["co_bus_size_determination_code"] for r in prepare.recode_size(actions).collect()}
    assert (recoded[3], recoded[2], recoded[5], recoded[8]) == ("YES", "NO", "", None)


def test_vehicle_inventory_and_set_aside_filters(spark, golden):
    actions = read_actions(spark, golden)
    assert len(ids(prepare.filter_vehicle(actions, "BETA"))) == 2
    assert ids(prepare.filter_vehicle(actions, "ALPHA", "official_bic_contract")) == [1, 2, 3, 4, 6, 7, 11, 13, 15]
    inventory = read_inventory(spark, golden)
    assert prepare.filter_inventory(inventory).count() == 4
    assert prepare.filter_inventory(inventory, agency=None).count() == 5
    assert ids(prepare.filter_set_aside(actions, sb=True, wo=True)) == [3, 4, 9]
    assert ids(prepare.filter_set_aside(actions, eighta=True)) == [3, 13]
    assert len(ids(prepare.filter_set_aside(actions))) == 16


def test_psc_filter_and_registered_view(spark, golden):
    actions = read_actions(spark, golden)
    assert len(ids(prepare.filter_psc(actions, ["7030", "7030"]))) == 2
    assert prepare.filter_psc(actions, []).count() == 0
    register_table(actions, "golden_actions")
    assert spark.sql("select count(*) from golden_actions where contract_name = 'ALPHA'").collect()[0][0] == 9
