"""DuckDB SQL equivalents of the queries in :mod:`lapsecast.plans.assembly`."""

from lapsecast.operators.enrichment import GOVERNMENT_MEASURES
from lapsecast.plans.census_sql import ANNUAL_MACRO_SERIES, DEMOGRAPHICS
from lapsecast.plans.common_sql import (
    POINT_TRACTS,
    LICENSE_RECORDS,
    format_per_column,
    with_ctes,
)

_MEASURES = ", ".join(GOVERNMENT_MEASURES)

RECORDS_WITH_TRACTS = f"SELECT * FROM ({LICENSE_RECORDS}) LEFT JOIN ({POINT_TRACTS}) USING (latitude, longitude)"

ASSIGN_LICENSES_TO_TRACTS = f"""
SELECT license_id, license_number, account_number, site_number, issued, geoid_2000, geoid_2010
FROM ({RECORDS_WITH_TRACTS}) WHERE geoid_2000 IS NOT NULL AND geoid_2010 IS NOT NULL"""

TRACT_JOIN_COVERAGE = f"""
SELECT CASE WHEN NOT located THEN 'no_coordinates' WHEN geoid_2000 IS NULL AND geoid_2010 IS NULL THEN 'outside'
        WHEN geoid_2000 IS NULL THEN 'only_2010' WHEN geoid_2010 IS NULL THEN 'only_2000' ELSE 'both' END AS placement,
    coalesce(city = 'VELMARRA', false) AS in_city, coalesce(state_code = 'ZL', false) AS in_state,
    count(*) AS records, count(DISTINCT account_number) AS accounts,
    count(*) FILTER (address = '[WITHHELD]') AS withheld
FROM ({RECORDS_WITH_TRACTS}) GROUP BY ALL"""

LICENSE_GOVERNMENT_DATA = with_ctes(
    f"""
    SELECT min(license_id) AS first_license_id, license_number, account_number, site_number, issue_year, geoid_2010,
        {_MEASURES}
    FROM placed JOIN periods ON issue_year BETWEEN first_year AND last_year
    JOIN demographics ON year_range = period AND geoid = if(issue_year < 2010, geoid_2000, geoid_2010)
    JOIN macro_series ON calendar_year = issue_year GROUP BY ALL""",
    placed=f"SELECT *, year(issued)::INT AS issue_year FROM ({ASSIGN_LICENSES_TO_TRACTS})",
    periods="""
    FROM (VALUES ('2002-04', 2002, 2004), ('2005-09', 2005, 2009), ('2010-14', 2010, 2014), ('2013-17', 2015, 2017))
        AS listed(period, first_year, last_year)""",
    demographics=DEMOGRAPHICS,
    macro_series=ANNUAL_MACRO_SERIES,
)

OWNER_BUSINESS_COUNTS = with_ctes(
    """
    SELECT account_number, full_name, count(*) AS owner_rows, (sum(count(*)) OVER same_name)::BIGINT AS num_businesses,
        count(*) OVER same_name AS num_accounts
    FROM named WHERE full_name NOT IN ('', 'Business Owner') GROUP BY 1, 2
    WINDOW same_name AS (PARTITION BY full_name)""",
    named=r"""
    SELECT account_number, trim(regexp_replace(
        concat_ws(' ', owner_first_name, owner_middle_initial, owner_last_name, legal_entity_owner),
        '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS full_name
    FROM owners""",
)

LICENSE_ATTRIBUTES = with_ctes(
    """
    SELECT license_id, account_number, site_number, issue_year, coalesce(issued - approved, 0)::INT AS days_to_issue,
        coalesce(ssa, 0) AS which_ssa, (coalesce(ssa, 0) > 0)::INT AS in_ssa, num_renewals, owner_businesses
    FROM counted JOIN accounts USING (account_number)""",
    counted=f"""
    SELECT *, count(license_number) FILTER (granted_renewal) OVER (PARTITION BY license_number, site_number)
        AS num_renewals
    FROM ({LICENSE_RECORDS})""",
    accounts=f"""
    SELECT account_number, max(num_businesses) AS owner_businesses FROM ({OWNER_BUSINESS_COUNTS}) GROUP BY 1""",
)

ASSEMBLE_JOINED_TABLE = with_ctes(
    f"""
    SELECT records.license_id, account_number, site_number, issued, issue_year, geoid_2010, {_MEASURES},
        which_ssa, in_ssa, num_renewals
    FROM records LEFT JOIN government USING (account_number, site_number, issue_year)
    LEFT JOIN attributes USING (account_number, site_number, issue_year) WHERE issued IS NOT NULL""",
    records=LICENSE_RECORDS,
    government=f"""
    FROM ({LICENSE_GOVERNMENT_DATA})
    QUALIFY row_number() OVER (PARTITION BY account_number, site_number, issue_year ORDER BY first_license_id) = 1""",
    attributes=f"""
    FROM ({LICENSE_ATTRIBUTES})
    QUALIFY row_number() OVER (PARTITION BY account_number, site_number, issue_year ORDER BY license_id) = 1""",
)

CLEAN_JOINED_TABLE = f"""
SELECT license_id, account_number, site_number, issued, issue_year, term_end, zip_code,
    {format_per_column("coalesce({0}, avg({0}) OVER ()) AS {0}", [*GOVERNMENT_MEASURES, "num_renewals"])},
    coalesce(which_ssa, 0) AS which_ssa, coalesce(in_ssa, 0) AS in_ssa
FROM ({ASSEMBLE_JOINED_TABLE}) JOIN (SELECT license_id, term_end, zip_code FROM ({LICENSE_RECORDS})) USING (license_id)"""
