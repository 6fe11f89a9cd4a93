"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.lapses`."""

from lapsecast.plans.common_sql import (
    OBSERVED_RECORDS,
    LICENSE_RECORDS,
    histogram_sql,
    with_ctes,
)
from lapsecast.plans.panel_sql import BUSINESS_YEAR_LABELS

RENEWAL_HISTORIES = with_ctes(
    """
    SELECT license_id, license_number, issue_year, renewal_years, len(renewal_years)::INT AS renewals
    FROM records JOIN histories USING (license_number)""",
    records=LICENSE_RECORDS,
    histories="""
    SELECT license_number, list(issue_year ORDER BY issue_year) AS renewal_years
    FROM records WHERE granted_renewal AND issued IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""",
)

LAPSED_LICENSE_RECORDS = f"""
SELECT license_id, license_number,
    (max(year(term_end)) FILTER (granted_renewal) OVER (PARTITION BY license_number))::INT AS lapse_year,
    account_number, site_number, ward, business_activity
FROM ({LICENSE_RECORDS}) WHERE license_number IS NOT NULL QUALIFY lapse_year <= 2018"""

_LAPSE_YEARS = f"""
SELECT DISTINCT license_number, '' AS column_name, lapse_year::DOUBLE AS x FROM ({LAPSED_LICENSE_RECORDS})"""

LAPSE_YEAR_HISTOGRAM = (
    f"SELECT * EXCLUDE (column_name) FROM ({histogram_sql(_LAPSE_YEARS, bins=20)})"
)

LAPSES_BY_WARD = f"""
SELECT ward, count(license_id) AS lapsed_records, count(DISTINCT license_number) AS lapsed_licenses,
    min(lapse_year) AS first_lapse_year, max(lapse_year) AS last_lapse_year
FROM (SELECT DISTINCT ward FROM licenses WHERE ward IS NOT NULL) LEFT JOIN ({LAPSED_LICENSE_RECORDS}) USING (ward)
GROUP BY 1"""

NONRENEWALS_BY_ACTIVITY = with_ctes(
    """
    SELECT business_activity, count(*) AS nonrenewals, 100 * count(*) / sum(count(*)) OVER () AS pct,
        row_number() OVER (ORDER BY count(*) DESC, business_activity) AS activity_rank
    FROM activities JOIN failed USING (account_number, site_number) WHERE business_activity IS NOT NULL GROUP BY 1""",
    activities=f"SELECT DISTINCT account_number, site_number, business_activity FROM ({OBSERVED_RECORDS})",
    failed=f"FROM ({BUSINESS_YEAR_LABELS}) WHERE not_renewed_2yrs = 1",
)
