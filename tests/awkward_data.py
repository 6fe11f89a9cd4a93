"""The smallest sample tables with edge cases injected. All added text is synthetic test data."""

import json
import random
from datetime import datetime, timezone
from pathlib import Path

from lapsecast.sources.schemas import (
    LICENSE_DATE_COLUMNS,
    SAVED_FEATURE_COLUMNS,
    SCHEMAS,
)
from tests.support import read_rows, sample_dir, write_tables

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_TEXTS = [
    "",
    " ",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "a,b",
]
EDGE_CASE_TEXTS += ["Ünï 𝒳", "￿", "#1", "null", "TAXI chair"]
EDGE_CASE_DATES = ["2/29/2012", "12/31/18", "01/01/2019", "1/1/2002", "5/6/09"]
EDGE_CASE_DATES += ["", "2/30/2010", "1/1/1899", " 1/1/2010", "1/1/2010\n"]
EDGE_CASE_NUMBERS = ["", "0", "-666666666", "1e3", "12.", "7.25", "*", " 5"]

NON_NULLABLE_COLUMNS = {
    *(
        "license_id",
        "account_number",
        "site_number",
        "geo_index",
        "year_range",
        "geo_id2",
        "sheet",
        "list_rank",
    ),
    *(
        "row_id",
        "panel_year",
        "run_id",
        "run_name",
        "started_at",
        "model_name",
        "split_index",
    ),
    *("month_start", "time_period"),
}
EDGE_CASE_VALUES = {
    **dict.fromkeys(LICENSE_DATE_COLUMNS, EDGE_CASE_DATES),
    **dict.fromkeys(
        [*SAVED_FEATURE_COLUMNS, "u3_rate", "data_value"],
        [NAN, INFINITY, -INFINITY, 0.0, -3.5],
    ),
    **dict.fromkeys(
        [
            "legal_name",
            "dba_name",
            "address",
            "city",
            "state_code",
            "business_activity",
            "company",
        ],
        EDGE_CASE_TEXTS,
    ),
    **dict.fromkeys(
        ["license_description", "owner_first_name", "owner_last_name"],
        [*EDGE_CASE_TEXTS, "\tx\x0b y\xa0"],
    ),
    "zip_code": ["", ".0", "00501.0", "1.0.0", "1.05", "2.0\n"],
    "latitude": [NAN, 0.0, 90.0, 91.0, -INFINITY],
    "longitude": [NAN, 0.0, 180.0, -180.0, 181.0],
    "ssa": [0, -2, 100],
    "license_number": [1, 2],
    "application_type": ["renew", "RENEW ", "C_LOC"],
    "score": [NAN, INFINITY, -INFINITY, 0.0, 0.5, 1.0, -7.0],
    "outcome": [2, -1],
    "not_renewed_2yrs": [2],
    "renewals_seen": [-1, 0],
}


def _inject_edge_cases(row: dict, rng: random.Random, edge_case_values: dict) -> dict:
    mutated_row = dict(row)
    for column in row:
        if column not in NON_NULLABLE_COLUMNS and rng.random() < 0.04:
            mutated_row[column] = rng.choice([None, *edge_case_values.get(column, [])])
    return mutated_row


def _make_edge_case_shapes(shapes: list[dict]) -> list[dict]:
    large_polygon = {
        "type": "Polygon",
        "coordinates": [[[-110, 43.004], [-100, 43.004], [-105, 50], [-110, 43.004]]],
    }
    geometries = [
        json.dumps(large_polygon, indent=2),
        '{"type":"Point","coordinates":[1,2]}',
        '{"type":"Polygon","coordinates":[[[1,2],[3',
        '{"type":"Polygon"}',
        shapes[0]["geometry_json"] + " and more",
        "",
    ]
    return [
        {
            **shapes[0],
            "feature_id": -1 - i,
            "vintage": 2010,
            "tract_code": f"99{i}100",
            "geometry_json": geometry_json,
        }
        for i, geometry_json in enumerate(geometries)
    ] + [
        {**shapes[-2], "feature_id": -100},
        {**shapes[1], "feature_id": -101, "tract_code": "000001"},
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all source tables with nulls, duplicate rows, extreme numbers and adversarial strings injected."""
    rng, tables = random.Random(7), {
        name: read_rows(sample_dir("sf0.001"), name) for name in SCHEMAS
    }
    shapes = tables.pop("tract_shapes")
    # Rows sharing a license_id must stay identical, so deduplicate before injecting edge cases and add duplicates after.
    tables["licenses"] = list(
        {row["license_id"]: row for row in tables["licenses"]}.values()
    )
    for name in ("survey_detail", "survey_subject", "survey_sheets", "census_2000"):
        tables[name] = [
            _inject_edge_cases(row, rng, dict.fromkeys(row, EDGE_CASE_NUMBERS))
            for row in tables[name] + tables[name][::3]
        ]
    tables = {
        name: [_inject_edge_cases(row, rng, EDGE_CASE_VALUES) for row in rows]
        for name, rows in tables.items()
    }
    for name in ("licenses", "owners", "companies", "run_scores"):
        tables[name] += tables[name][::9] + tables[name][5:6] * 40
    tables["saved_features"] += [
        {**row, "row_id": -row["row_id"], "not_renewed_2yrs": 1}
        for row in tables["saved_features"][::5]
    ]
    started_at = datetime(2020, 1, 1, tzinfo=timezone.utc)
    for run_id, run_name, model_name in [
        ("", "grid-3", ""),
        ("a/b=c", "", "svm é\n"),
        ("a_b_c", "grid-7", "svm _\n"),
    ]:
        run_metadata = {
            "run_id": run_id,
            "run_name": run_name,
            "model_name": model_name,
            "started_at": started_at,
            "split_index": 1,
        }
        tables["run_scores"] += [
            {**row, **run_metadata} for row in tables["run_scores"][:230]
        ]
    return write_tables(
        output_dir, tract_shapes=shapes + _make_edge_case_shapes(shapes), **tables
    )
