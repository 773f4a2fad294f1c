"""More results worked out by hand on the golden table (see tests/golden.py)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spendscope.plans import addressability, summaries
from tests.golden import write_golden

R408, D302, IT7030 = ("R408", "541611"), ("D302", "541512"), ("7030", "511210")
SIZE, WOMEN, VETERAN, EIGHT_A = "co_bus_size_determination_code", "women_owned_flag", "veteran_owned_flag", "eight_a_flag"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(str(tmp_path_factory.mktemp("golden")))


def rows(df, *columns: str) -> set[tuple]:
    """Distinct rows, with dollars as plain numbers."""
    found = df.select(*columns).collect() if columns else df.collect()
    out = {tuple(float(x) if isinstance(x, Decimal) else x for x in r) for r in found}
    assert len(out) == len(found)
    return out


def test_spend_under_set_aside_conditions(spark, golden):
    spend = lambda **kw: rows(addressability.addressable_spend_set_aside(spark, golden, "ALPHA", **kw), "addressable_dollars", "rows")
    assert spend() == {(25.0, 1)}
    assert spend(wo=False) == {(525.0, 2)}
    assert spend(sb=False, wo=False, vo=True) == {(500.0, 1)}
    assert spend(eighta=True) == {(0.0, 0)}


def test_lists_and_slices(spark, golden):
    day = dt.date
    assert rows(summaries.distinct_psc(spark, golden)) == {("R408", 9), ("D302", 5), ("7030", 2)}
    assert rows(summaries.list_vehicles(spark, golden)) == {("ALPHA", 9), ("BETA", 2)}
    filled = rows(summaries.fiscal_year_slices(spark, golden).where("rows > 0"))
    assert filled == {
        (2014, 1, day(2014, 9, 30), day(2014, 9, 30)), (2015, 5, day(2014, 10, 1), day(2015, 9, 30)),
        (2016, 9, day(2015, 10, 1), day(2016, 9, 30)), (2017, 1, day(2016, 10, 1), day(2016, 10, 1)),
    }
    assert rows(summaries.validate_actions(spark, golden)) == {(6, "missing_combo"), (14, "missing_combo")}


def test_all_vehicles(spark, golden):
    assert rows(addressability.addressable_capture_rate(spark, golden)) == {("ALPHA", 924.0, 800.0, 800 / 924), ("BETA", 80.0, 0.0, 0.0)}
    assert rows(addressability.addressable_spend_current(spark, golden)) == {("ALPHA", 2, 924.0, 7), ("BETA", 1, 80.0, 1)}
    assert rows(addressability.addressable_market_union(spark, golden)) == {(1004.0, 8, 1011.0, 9)}
    assert rows(addressability.reconcile_footprint_totals(spark, golden)) == {("ALPHA", 355.0, 350.0, 5.0, 350.0), ("BETA", 70.0, 70.0, 0.0, 70.0)}
    backtest = addressability.addressable_spend_backtest(spark, golden)
    assert rows(backtest, "contract_name", "testing_year", "footprint_combos", "addressable_dollars") == {
        ("ALPHA", 2015, 1, 100.0), ("ALPHA", 2016, 2, 924.0), ("BETA", 2016, 1, 80.0), ("ALPHA", 2017, 3, 888.0), ("BETA", 2017, 1, 888.0)
    }


def test_yearly_totals(spark, golden):
    assert rows(summaries.category_totals_current(spark, golden).where("level_1_category IS NOT NULL")) == {
        (2014, "Services", 999.0, 1), (2015, "Services", 105.0, 2), (2015, "IT", 250.0, 2), (2016, "Services", 362.0, 5), (2016, "IT", 649.0, 4), (2017, "Services", 888.0, 1)
    }
    assert rows(summaries.combo_market_totals(spark, golden)) == {
        (2014, *R408, 999.0, 1, 0.0, 0), (2015, *R408, 100.0, 1, 0.0, 0), (2015, *D302, 250.0, 2, 250.0, 2), (2015, *IT7030, 70.0, 1, 0.0, 0),
        (2016, *R408, 355.0, 4, 25.0, 1), (2016, *D302, 569.0, 3, 500.0, 1), (2016, *IT7030, 80.0, 1, 80.0, 1), (2017, *R408, 888.0, 1, 0.0, 0),
    }
    shares = rows(summaries.small_business_share_by_vehicle(spark, golden).where("contract_name = 'ALPHA'"))
    assert shares == {("ALPHA", 2014, 999.0, 0.0, 0, 0.0), ("ALPHA", 2015, 355.0, 250.0, 0, 250 / 355), ("ALPHA", 2016, 880.0, 580.0, 0, 580 / 880), ("ALPHA", 2017, 888.0, 0.0, 0, 0.0)}
