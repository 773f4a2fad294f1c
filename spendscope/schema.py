"""Declared schemas of the input tables.

Every reader binds these schemas instead of inferring types, because
inference turns a code such as ``0100`` into the integer 100.
"""

from __future__ import annotations

from pyspark.sql import types as T

DOLLARS = T.DecimalType(18, 2)

ACTIONS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("agency_id", T.StringType()),
        T.StructField("piid", T.StringType()),
        T.StructField("modification_number", T.StringType()),
        T.StructField("reference_piid", T.StringType()),
        T.StructField("date_signed", T.DateType()),
        T.StructField("last_modified_ts", T.TimestampType()),
        T.StructField("dollars_obligated", DOLLARS),
        T.StructField("product_or_service_code", T.StringType()),
        T.StructField("naics_code", T.StringType()),
        T.StructField("co_bus_size_determination_code", T.StringType()),
        T.StructField("women_owned_flag", T.StringType()),
        T.StructField("veteran_owned_flag", T.StringType()),
        T.StructField("eight_a_flag", T.StringType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("official_bic_contract", T.StringType()),
        T.StructField("managing_agency", T.StringType()),
        T.StructField("level_1_category", T.StringType()),
        T.StructField("vendor_duns", T.StringType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("funding_agency_name", T.StringType()),
        T.StructField("description_of_requirement", T.StringType()),
    ]
)

ACTION_COLUMNS = ACTIONS.fieldNames()

# An action is one (agency, award, modification); versions of it share this key.
ACTION_KEY = ["agency_id", "piid", "modification_number"]

INVENTORY = T.StructType(
    [
        T.StructField("contract_name", T.StringType()),
        T.StructField("unique_contract_id", T.StringType()),
        T.StructField("managing_agency", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
        T.StructField("ceiling_amount", DOLLARS),
    ]
)

# The legacy export: a row index and 13 text columns under their old names.
LEGACY_TEXT_COLUMNS = [
    "a_aid_acontid_piid",
    "ag_name",
    "bureau_name",
    "cd_contactiontype",
    "cd_descofcontreq",
    "funding_agency_name",
    "naics_code",
    "obligatedamount",
    "prod_or_serv_code",
    "refidvid_piid",
    "signeddate",
    "vend_contoffbussizedeterm",
    "vend_dunsnumber",
]

LEGACY = T.StructType(
    [T.StructField("x1", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LEGACY_TEXT_COLUMNS]
)

# Old legacy names mapped to the current names of the action table.
LEGACY_RENAMES = {
    "a_aid_acontid_piid": "piid",
    "ag_name": "agency_name",
    "bureau_name": "bureau_name",
    "cd_contactiontype": "action_type",
    "cd_descofcontreq": "description_of_requirement",
    "funding_agency_name": "funding_agency_name",
    "naics_code": "naics_code",
    "prod_or_serv_code": "product_or_service_code",
    "refidvid_piid": "reference_piid",
    "vend_contoffbussizedeterm": "co_bus_size_determination_code",
    "vend_dunsnumber": "vendor_duns",
}

EXTRACT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The 13 header fields of a tab-separated extract file, in file order.
EXTRACT_FIELDS = [
    "date_signed",
    "dollars_obligated",
    "product_or_service_code",
    "naics_code",
    "co_bus_size_determination_code",
    "women_owned_flag",
    "veteran_owned_flag",
    "eight_a_flag",
    "contract_name",
    "official_bic_contract",
    "reference_piid",
    "level_1_category",
    "managing_agency",
]

EXTRACT_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("date_signed", T.DateType()),
        T.StructField("dollars_obligated", DOLLARS),
    ]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_FIELDS[2:]]
)
