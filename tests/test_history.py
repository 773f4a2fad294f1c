"""Hand-computed rows for spend history, suppliers and consolidation. All names, ids and amounts are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from spendscope import schema
from spendscope.operators import history, vehicles
from tests.test_vehicles import action, frame, inventory

TRAIN, TEST = dt.date(2015, 1, 1), dt.date(2016, 1, 1)


def recorded(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_history_takes_no_award_from_both_sources(spark):
    new = [action(1, piid="A1", vendor_duns="12", naics_code="NA"), action(2, piid="A2", date_signed=None)]
    old = [(10, "A1", "007", "5.00"), (11, "a1", "123", "$5"), (12, "NA", "12x", "7.00"), (13, None, "", None)]
    columns = ["x1", "a_aid_acontid_piid", "vend_dunsnumber", "obligatedamount"]
    legacy = spark.createDataFrame([tuple(dict(zip(columns, r)).get(c) for c in schema.LEGACY.fieldNames()) for r in old], schema.LEGACY)
    found = history.merge_legacy_history(frame(spark, new), legacy).select("source", "source_id", "piid", "vendor_duns", "naics_code", "fiscal_year", "dollars_obligated")
    assert {tuple(r) for r in found.collect()} == {
        ("current", 1, "A1", "12", None, 2016, Decimal("10.00")), ("current", 2, "A2", "100000002", "541611", None, Decimal("10.00")),
        ("legacy", 11, "a1", "000000123", None, None, None), ("legacy", 12, None, "12x", None, None, Decimal("7.00")), ("legacy", 13, None, None, None, None, None),
    }


def test_a_year_fills_up_after_its_end(spark):
    signed = dt.date(2015, 9, 30)
    rows = [
        action(1, piid="A", date_signed=signed, last_modified_ts=recorded("2015-09-30T23:59:59"), dollars_obligated=Decimal("10.00")),
        action(2, piid="A", date_signed=signed, last_modified_ts=recorded("2015-10-01T00:00:00"), dollars_obligated=Decimal("30.00")),  # at the cutoff: not known yet
        action(3, piid="B", date_signed=signed, last_modified_ts=recorded("2016-05-01T00:00:00"), dollars_obligated=None),
        action(4, piid="A", date_signed=dt.date(2015, 10, 1), last_modified_ts=recorded("2017-01-01T00:00:00"), dollars_obligated=Decimal("5.00")),  # moves to the next year
    ]
    found = {(r.fiscal_year, r.months_after): tuple(r)[2:] for r in history.fiscal_year_completeness(frame(spark, rows + rows[:1])).collect()}
    zero = Decimal("0.00")
    assert len(found) == 30
    assert found[2015, 0] == (1, Decimal("10.00"), 1, zero, None)
    assert found[2015, 3] == found[2015, 6] == (1, Decimal("30.00"), 1, zero, None)
    assert found[2015, 12] == (2, Decimal("30.00"), 1, zero, None)
    assert found[2015, 24] == (1, zero, 1, zero, None)
    assert found[2016, 0] == (0, zero, 1, Decimal("5.00"), 0.0)  # until January its action stood in the year before
    assert found[2016, 6] == found[2016, 24] == (1, Decimal("5.00"), 1, Decimal("5.00"), 1.0)
    assert found[2012, 0] == (0, zero, 0, zero, None)


def test_families_are_linked_through_names(spark):
    names = [("3", "Acme"), ("2", " ACME "), ("2", "Bolt"), ("9", "bolt"), ("5", None), ("6", "  "), ("7", "Other"), (None, "Acme"), ("", "Acme")]
    rows = [action(i, vendor_duns=d, vendor_name=n, dollars_obligated=Decimal(i)) for i, (d, n) in enumerate(names)]
    found = {r.vendor_duns: (r.family, r.family_size, int(r.dollars), int(r.family_dollars)) for r in history.vendor_families(frame(spark, rows)).collect()}
    assert found == {"3": ("2", 3, 0, 6), "2": ("2", 3, 3, 6), "9": ("2", 3, 3, 6), "5": ("5", 1, 4, 4), "6": ("6", 1, 5, 5), "7": ("7", 1, 6, 6)}


def test_a_long_chain_is_one_family(spark):
    rows = [action(2 * i + k, vendor_duns=f"{i:03d}", vendor_name=f"n{i + k}") for i in range(60) for k in (0, 1)]
    assert {(r.family, r.family_size) for r in history.vendor_families(frame(spark, rows)).collect()} == {("000", 60)}


def test_the_best_tier_of_a_contract_counts(spark):
    listed = inventory(spark, [("A", c, None, None, None) for c in ("C1", "C1", "C2", "C3")]).toPandas()
    listed["tier"] = ["TIER1", "BIC", "TIER2", None]
    table = spark.createDataFrame([tuple(r) for r in listed.astype(object).where(listed.notna(), None).itertuples(index=False)], schema.INVENTORY)
    rows = [action(i, reference_piid=c, level_1_category="IT", dollars_obligated=Decimal(x)) for i, (c, x) in enumerate([("C1", 10), ("C2", 5), ("C3", 3), (None, 2), ("c1", 1)])]
    rows.append(action(9, level_1_category=None, dollars_obligated=None))
    found = {r.level_1_category: tuple(r)[3:] for r in vehicles.spend_under_management(frame(spark, rows), table).collect()}
    dollars = lambda *x: tuple(map(Decimal, x))
    assert found == {"IT": (5, *dollars(10, 5, 0, 6, 21), 15 / 21), None: (1, *dollars(0, 0, 0, 0, 0), None)}


def test_consolidation_takes_the_best_vehicle_again_and_again(spark):
    draw = random.Random(4)
    pairs = [f"P{i:03d}" for i in range(40)]
    sold = {v: set(draw.sample(pairs, draw.randrange(1, 15))) for v in "ABCDEFGH"} | {"Twin": {"P001", "P002"}, "Twim": {"P001", "P002"}}
    worth = {p: draw.randrange(-20, 100) for p in pairs[:35]}
    rows = [dict(product_or_service_code=p, official_bic_contract=v, date_signed=TRAIN) for v, found in sold.items() for p in found]
    rows += [dict(product_or_service_code=p, date_signed=TEST, dollars_obligated=Decimal(x)) for p, x in worth.items()]
    rows.append(dict(product_or_service_code=None, date_signed=TEST, dollars_obligated=Decimal(50)))
    found = vehicles.vehicle_consolidation_order(frame(spark, [action(i, **x) for i, x in enumerate(rows)]))
    covered: set[str] = set()
    expected, total, market = [], 0, sum(worth.values()) + 50
    while True:
        gain, vehicle = min((-sum(worth.get(p, 0) for p in pairs_ - covered), v) for v, pairs_ in sold.items())
        if gain >= 0:
            break
        total -= gain
        expected.append((len(expected) + 1, vehicle, len(sold[vehicle] - covered), -gain, total, round(total / market, 9)))
        covered |= sold[vehicle]
    assert [(r.position, r.vehicle, r.added_combos, int(r.added_dollars), int(r.covered_dollars), round(r.covered_share, 9)) for r in found.orderBy("position").collect()] == expected
