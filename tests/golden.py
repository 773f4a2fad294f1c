"""A small hand-made table of contract actions and an inventory, written as Parquet.

All names, ids and amounts are made up for the tests. Train on FY2015,
test on FY2016. ``None`` is NULL and ``""`` is a blank field.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq

from spendscope import schema

# id, date, psc, naics, size, women, veteran, eight_a, contract, bic, piid, category, dollars
GOLDEN = [
    (1, "2014-09-30", "R408", "541611", "O", "NO", "NO", "NO", "ALPHA", "ALPHA", "A1", "Services", "999.00"),
    (2, "2014-10-01", "R408", "541611", "O", "NO", "NO", "NO", "ALPHA", "ALPHA", "A1", "Services", "100.00"),
    (3, "2015-03-15", "D302", "541512", "S", "YES", "NO", "YES", "ALPHA", "ALPHA", "A2", "IT", "200.00"),
    (4, "2015-09-30", "D302", "541512", "S", "YES", "YES", "NO", "ALPHA", "ALPHA", "A1", "IT", "50.00"),
    (5, "2015-06-01", "7030", "511210", "", None, "", None, "BETA", "BETA", "B1", None, "70.00"),
    (6, "2015-07-01", "R408", None, "O", "NO", "NO", "NO", "ALPHA", "ALPHA", "A1", "Services", "5.00"),
    (7, "2015-10-01", "R408", "541611", "O", "NO", "NO", "NO", "ALPHA", "ALPHA", "A1", "Services", "300.00"),
    (8, "2016-01-10", "R408", "541611", None, None, None, None, None, "", None, "Services", "40.00"),
    (9, "2016-02-10", "R408", "541611", "S", "YES", "NO", "NO", None, None, None, "Services", "25.00"),
    (10, "2016-03-10", "R408", "541611", "O", "NO", "NO", "NO", "BETA", "BETA", "B1", "Services", "-10.00"),
    (11, "2016-04-10", "D302", "541512", "S", "NO", "YES", "NO", "ALPHA", "ALPHA", "A2", "IT", "500.00"),
    (12, "2016-05-10", "D302", "541512", "O", "NO", "NO", "NO", None, None, None, "IT", "60.00"),
    (13, "2016-09-30", "7030", "511210", "S", "NO", "NO", "YES", "ALPHA", "ALPHA", "A1", "IT", "80.00"),
    (14, "2016-06-10", "R408", None, "O", "NO", "NO", "NO", None, None, None, "Services", "7.00"),
    (15, "2016-10-01", "R408", "541611", "O", "NO", "NO", "NO", "ALPHA", "ALPHA", "A1", "Services", "888.00"),
    (16, "2016-07-10", "D302", "541512", "", "NO", "NO", "NO", None, None, None, "IT", "9.00"),
]

# A duplicate row, a BIC of another agency, a vehicle without actions, a non-BIC vehicle.
INVENTORY = [
    ("ALPHA", "A1", "GSA", "BIC"),
    ("ALPHA", "A1", "GSA", "BIC"),
    ("ALPHA", "A2", "GSA", "BIC"),
    ("BETA", "B1", "OTHER", "BIC"),
    ("GAMMA", "G1", "GSA", "BIC"),
    ("DELTA", "D1", "GSA", "TIER2"),
]


def arrow_schema(spark_schema) -> pa.Schema:
    kinds = {
        "LongType()": pa.int64(),
        "StringType()": pa.string(),
        "DateType()": pa.date32(),
        "TimestampType()": pa.timestamp("us", tz="UTC"),
        "DecimalType(18,2)": pa.decimal128(18, 2),
    }
    return pa.schema([pa.field(f.name, kinds[str(f.dataType)]) for f in spark_schema.fields])


def action_row(r: tuple) -> dict:
    rid, date, psc, naics, size, women, vet, eighta, contract, bic, piid, cat, dollars = r
    signed = dt.date.fromisoformat(date) if date else None
    return {
        "record_id": rid,
        "agency_id": "9700",
        "piid": f"AWARD{rid:04d}",
        "modification_number": "0",
        "reference_piid": piid,
        "date_signed": signed,
        "last_modified_ts": dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=rid),
        "dollars_obligated": decimal.Decimal(dollars) if dollars is not None else None,
        "product_or_service_code": psc,
        "naics_code": naics,
        "co_bus_size_determination_code": size,
        "women_owned_flag": women,
        "veteran_owned_flag": vet,
        "eight_a_flag": eighta,
        "contract_name": contract,
        "official_bic_contract": bic,
        "managing_agency": "GSA" if contract else None,
        "level_1_category": cat,
        "vendor_duns": f"{100000000 + rid}",
        "vendor_name": f"Vendor {rid}",
        "funding_agency_name": "Office of Examples",
        "description_of_requirement": "made-up requirement text",
    }


def write_actions(rows: list[dict], path: str) -> None:
    table = pa.Table.from_pylist(rows, schema=arrow_schema(schema.ACTIONS))
    pq.write_table(table, path)


def write_golden(folder: str, rows: list[dict] | None = None) -> str:
    """Write the golden actions and inventory into ``folder`` as single Parquet files."""
    os.makedirs(folder, exist_ok=True)
    write_actions(rows if rows is not None else [action_row(r) for r in GOLDEN], f"{folder}/contract_actions.parquet")
    inv = [
        {
            "contract_name": n,
            "unique_contract_id": i,
            "managing_agency": a,
            "tier": t,
            "contract_type": "IDIQ",
            "effective_date": dt.date(2012, 1, 1),
            "expiration_date": dt.date(2020, 1, 1),
            "ceiling_amount": decimal.Decimal("1000000.00"),
        }
        for n, i, a, t in INVENTORY
    ]
    pq.write_table(pa.Table.from_pylist(inv, schema=arrow_schema(schema.INVENTORY)), f"{folder}/contract_inventory.parquet")
    return folder
