"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.ingest`."""

from lapsecast.plans.common_sql import POINT_TRACTS, LICENSE_RECORDS, with_ctes

GEOCODE_BACKLOG = """
SELECT DISTINCT license_id, license_number, account_number, site_number,
    date_issued, address, city, state_code, zip_code
FROM licenses WHERE latitude IS NULL OR isnan(latitude)"""

GEOCODE_FROM_KNOWN_ADDRESSES = with_ctes(
    f"""
    SELECT license_id, CASE WHEN key IS NULL THEN 'no_address' WHEN donors IS NULL THEN 'unmatched' ELSE 'matched' END
        AS outcome, latitude, longitude, coalesce(donors, 0) AS donors, geoid_2010
    FROM (SELECT license_id, key FROM keyed WHERE latitude IS NULL OR isnan(latitude))
    LEFT JOIN best USING (key) LEFT JOIN ({POINT_TRACTS}) USING (latitude, longitude)""",
    tidied=rf"""
    SELECT *, [trim(regexp_replace(translate(part, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        '[ \t-\r]+', ' ', 'g'), ' ') FOR part IN [address, city, state_code]] AS parts FROM ({LICENSE_RECORDS})""",
    keyed="""
    SELECT *, CASE WHEN parts[1] NOT IN ('', '[WITHHELD]') AND parts[2] <> '' AND parts[3] <> '' THEN parts END AS key
    FROM tidied""",
    best="""
    SELECT key, latitude, longitude, count(*) AS donors FROM keyed WHERE located AND (latitude <> 0 OR longitude <> 0)
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, max(license_id) DESC) = 1""",
)
