"""Explicit schemas for the source tables. Schema inference is not used."""

from collections.abc import Mapping

from lapsecast.functions.census import variable_range

Schema = Mapping[str, str]

LICENSE_SCHEMA = {
    "license_id": "bigint",
    "record_code": "string",
    "account_number": "bigint",
    "site_number": "bigint",
    "legal_name": "string",
    "dba_name": "string",
    "address": "string",
    "city": "string",
    "state_code": "string",
    "zip_code": "string",
    "ward": "int",
    "precinct": "int",
    "ward_precinct": "string",
    "police_district": "int",
    "license_code": "int",
    "license_description": "string",
    "business_activity_id": "string",
    "business_activity": "string",
    "license_number": "bigint",
    "application_type": "string",
    "application_created_date": "string",
    "requirements_complete_date": "string",
    "payment_date": "string",
    "conditional_approval": "string",
    "term_start_date": "string",
    "term_expiration_date": "string",
    "approved_date": "string",
    "date_issued": "string",
    "license_status": "string",
    "status_change_date": "string",
    "ssa": "int",
    "latitude": "double",
    "longitude": "double",
    "location_text": "string",
}

# Maps each license date string column to its column name after parsing.
LICENSE_DATE_COLUMNS = {
    "application_created_date": "application_created",
    "requirements_complete_date": "requirements_complete",
    "payment_date": "paid",
    "term_start_date": "term_start",
    "term_expiration_date": "term_end",
    "approved_date": "approved",
    "date_issued": "issued",
    "status_change_date": "status_changed",
}

LABEL = "not_renewed_2yrs"
SAVED_FEATURE_COLUMNS = (
    "in_ssa",
    "num_sites",
    "num_renewals",
    "total_pop",
    "medhhinc",
    "share_ba",
    "a35to64_share",
    "metro_gdp",
    "u3_ann_avg",
)


def _texts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


SCHEMAS: dict[str, Schema] = {
    "licenses": LICENSE_SCHEMA,
    "owners": {
        "account_number": "bigint",
        **_texts(
            "legal_name", "owner_first_name", "owner_middle_initial", "owner_last_name"
        ),
        **_texts("legal_entity_owner", "owner_title"),
    },
    "tract_shapes": {
        "feature_id": "bigint",
        "vintage": "int",
        **_texts("state_fips", "county_fips", "tract_code"),
        "land_area": "bigint",
        "water_area": "bigint",
        "geometry_json": "string",
    },
    "survey_detail": _texts("geo_index", "year_range", "b01001_001e", "b19013_001e"),
    "survey_subject": _texts(
        "geo_index",
        "year_range",
        *variable_range("s0101_c01_{:03}e", 1, 14),
        *variable_range("s0101_c02_{:03}e", 1, 14),
        "s1501_c02_015e",
    ),
    "survey_sheets": _texts(
        "geo_id2",
        "sheet",
        "geo_label",
        "hc01_est_vc01",
        *variable_range("hc01_est_vc{}", 10, 15),
    ),
    "census_2000": _texts(
        "geo_index",
        "p008001",
        *variable_range("p008{:03}", 28, 34),
        *variable_range("p008{:03}", 67, 73),
        "p037001",
        "p037015",
        "p037032",
        "p053001",
    ),
    "unemployment": {"month_start": "date", "u3_rate": "double"},
    "metro_output": {"time_period": "int", "data_value": "double"},
    "companies": {
        "list_rank": "int",
        "company": "string",
        "revenue_millions": "double",
        "employees": "int",
    },
    "saved_features": {
        "row_id": "bigint",
        "panel_year": "int",
        **dict.fromkeys(SAVED_FEATURE_COLUMNS, "double"),
        LABEL: "int",
    },
    "run_scores": {
        "run_id": "string",
        "run_name": "string",
        "started_at": "timestamp",
        "model_name": "string",
        "split_index": "int",
        "account_number": "bigint",
        "site_number": "bigint",
        "score": "double",
        "outcome": "int",
        "renewals_seen": "int",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
