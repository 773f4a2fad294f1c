"""Hand-computed rows for the vehicle reports. All names, ids and amounts are made up."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from spendscope import schema
from spendscope.operators import vehicles as ops
from spendscope.plans import vehicles
from tests.golden import action_row, write_golden


def action(number: int, **values) -> dict:
    """A base award of made-up values, with some of them replaced."""
    row = action_row((number, "2015-12-01", "R408", "541611", "O", "NO", "NO", "NO", None, None, None, None, "10.00"))
    return row | values


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in schema.ACTION_COLUMNS) for r in rows], schema.ACTIONS)


def inventory(spark, rows: list[tuple]):
    return spark.createDataFrame([(name, contract, None, None, None, start, end, ceiling) for name, contract, start, end, ceiling in rows], schema.INVENTORY)


def test_spellings_of_one_vehicle(spark):
    rows = [("Alpha", "ALPHA"), ("ALPHA", "ALPHA"), ("alpha ", ""), ("BETA", None), ("beta", "  "), (None, None), ("É", "é")]
    actions = frame(spark, [action(i, contract_name=a, official_bic_contract=b) for i, (a, b) in enumerate(rows)])
    listed = inventory(spark, [(x, "C1", None, None, None) for x in ("ALPHA ", "Gamma", "Gamma")])
    names = ops.vehicle_spellings(actions, listed)
    assert {tuple(r) for r in names.collect()} == {
        ("ALPHA", "ALPHA", 2, 0, True), ("Alpha", "ALPHA", 1, 0, True), ("alpha ", "ALPHA", 1, 0, True), ("ALPHA ", "ALPHA", 0, 1, True),
        ("BETA", "BETA", 1, 0, False), ("beta", "BETA", 1, 0, False), ("Gamma", "Gamma", 0, 2, True), ("É", "É", 1, 0, False), ("é", "É", 1, 0, False),
    }
    renamed = ops.rename_vehicles(actions, names, ops.ACTION_NAMES)
    assert renamed.columns == actions.columns
    assert [(r.contract_name, r.official_bic_contract) for r in renamed.orderBy("record_id").collect()] == [
        ("ALPHA", "ALPHA"), ("ALPHA", "ALPHA"), ("ALPHA", ""), ("BETA", None), ("BETA", "  "), (None, None), ("É", "É")
    ]


def test_second_run_changes_no_name(spark, sf0001, scratch):
    first = vehicles.harmonize_vehicle_names(spark, sf0001, f"{scratch}/one")
    assert first.where("name <> vehicle").count() > 0
    again = vehicles.harmonize_vehicle_names(spark, f"{scratch}/one", f"{scratch}/two")
    assert again.where("name <> vehicle").count() == 0
    assert again.count() == first.select("vehicle").distinct().count()


def test_ceilings_and_ordering_periods(spark):
    day = lambda text: dt.date.fromisoformat(text)
    rows = [
        action(1, reference_piid="C1", date_signed=day("2014-12-31"), dollars_obligated=Decimal("60.00")),  # a day early
        action(2, reference_piid="C1", date_signed=day("2015-01-01"), dollars_obligated=Decimal("50.00")),
        action(3, reference_piid="C1", date_signed=day("2015-12-31"), dollars_obligated=Decimal("-5.00")),
        action(4, reference_piid="C1", date_signed=day("2016-01-01"), modification_number="P00001", dollars_obligated=None),  # not an order
        action(5, reference_piid="C1", date_signed=None, dollars_obligated=None),
        action(6, reference_piid="c1", dollars_obligated=Decimal("999.00")),  # another id
    ]
    bounds = (day("2015-01-01"), day("2015-12-31"))
    listed = [("A", "C1", *bounds, Decimal("100.00")), ("A", "C1", *bounds, Decimal("100.00")), ("B", "C1", None, bounds[1], Decimal("105.00")), ("B", "C1", None, None, None), ("A", "C2", *bounds, Decimal("0.00"))]
    found = ops.contract_ceiling_audit(frame(spark, rows + rows[:1]), inventory(spark, listed))
    assert {(r.contract_name, r.unique_contract_id, r.ceiling_amount): tuple(r)[5:] for r in found.collect()} == {
        ("A", "C1", Decimal("100.00")): (Decimal("105.00"), True, 4, 1),
        ("B", "C1", Decimal("105.00")): (Decimal("105.00"), False, 4, 0),
        ("B", "C1", None): (Decimal("105.00"), None, 4, 0),
        ("A", "C2", Decimal("0.00")): (Decimal("0.00"), False, 0, 0),
    }


def test_migration_goes_to_the_strongest_seller(spark):
    train, test = dt.date(2015, 1, 1), dt.date(2016, 1, 1)
    sold = [("BETA", "100.00"), ("ALPHA", "70.00"), ("ALPHA", "30.00"), ("GAMMA", "99.99"), ("", "500.00"), (None, "500.00")]
    rows = [action(i, date_signed=train, official_bic_contract=name, dollars_obligated=Decimal(x), agency_id="1111") for i, (name, x) in enumerate(sold)]
    rows += [
        action(10, date_signed=test, official_bic_contract=None, dollars_obligated=Decimal("7.00")),
        action(11, date_signed=test, official_bic_contract="", dollars_obligated=None),
        action(12, date_signed=test, official_bic_contract="ALPHA", dollars_obligated=Decimal("1000.00")),  # already on a vehicle
        action(13, date_signed=test, naics_code=None),
        action(14, date_signed=test, naics_code="999999"),  # nobody sold it
    ]
    found = ops.vehicle_migration_plan(frame(spark, rows))
    assert [tuple(r) for r in found.collect()] == [("9700", "R408", "541611", Decimal("7.00"), 2, 3, "ALPHA", Decimal("100.00"))]


def test_concentration_of_vendors(spark):
    sums = {"v1": "50.00", "v2": "20.00", "v3": "20.00", "v4": "5.00", "v5": "5.00", "v6": "-40.00", "v7": "0.00", None: "900.00"}
    rows = [action(i, contract_name="ALPHA", vendor_duns=v, dollars_obligated=Decimal(x)) for i, (v, x) in enumerate(sums.items())]
    rows += [action(20, contract_name="BETA", vendor_duns="v1", dollars_obligated=None), action(21, contract_name=None), action(22, contract_name="BETA", date_signed=dt.date(2017, 10, 1))]
    found = ops.vendor_concentration(frame(spark, rows))
    assert {tuple(r) for r in found.collect()} == {("ALPHA", 2016, 5, Decimal("100.00"), Decimal("95.00"), 0.95), ("BETA", 2016, 0, Decimal("0.00"), Decimal("0.00"), None)}
    assert {r.top_dollars for r in ops.vendor_concentration(frame(spark, rows), top=1).collect()} == {Decimal("50.00"), Decimal("0.00")}


def test_each_task_keeps_the_largest_vendors_only(spark, tmp_path):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        vehicles.vendor_concentration(spark, write_golden(str(tmp_path))).explain()
    assert "Partial" in "".join(x for x in out.getvalue().splitlines() if "WindowGroupLimit" in x)
