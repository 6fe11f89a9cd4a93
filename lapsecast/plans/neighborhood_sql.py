"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.neighborhood`, using brute-force distance joins."""

from lapsecast.plans.common_sql import LAND_TRACTS, POINT_TRACTS, with_ctes
from lapsecast.plans.panel_sql import BUSINESS_YEAR_LABELS, SITE_LOCATIONS

SITE_TRACTS = f"SELECT * FROM ({SITE_LOCATIONS}) LEFT JOIN ({POINT_TRACTS}) USING (latitude, longitude)"

_PANEL = f"""
SELECT *, not_renewed_2yrs = 1 AS failed
FROM ({BUSINESS_YEAR_LABELS}) LEFT JOIN ({SITE_TRACTS}) USING (account_number, site_number)"""

_DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))"""

NONRENEWALS_IN_TRACT = f"""
SELECT account_number, site_number, panel_year, geoid_2010,
    count(geoid_2010) FILTER (failed) OVER (PARTITION BY geoid_2010, panel_year) AS num_not_renewed_geo
FROM ({_PANEL})"""

NONRENEWALS_IN_ZIP = f"""
SELECT account_number, site_number, panel_year, zip_code,
    count(zip_code) FILTER (failed) OVER area AS num_not_renewed_zip,
    count(zip_code) FILTER (failed) OVER area - (failed AND zip_code IS NOT NULL)::INT AS num_others_not_renewed
FROM ({_PANEL}) WINDOW area AS (PARTITION BY zip_code, panel_year)"""

NONRENEWALS_WITHIN_RADIUS = with_ctes(
    f"""
    SELECT a.account_number, a.site_number, a.panel_year,
        count(*) FILTER (b.failed) AS num_not_renewed_1km, count(*) FILTER (NOT b.failed) AS num_renewed_1km
    FROM panel a LEFT JOIN panel b ON a.panel_year = b.panel_year AND {_DISTANCE_KM} <= 1 GROUP BY ALL""",
    panel=_PANEL,
)

PRIOR_NONRENEWALS_NEARBY = with_ctes(
    f"""
    SELECT a.account_number, a.site_number, a.panel_year,
        count(*) FILTER (years_ago = 1) AS failed_last_year, count(years_ago) AS failed_past_two_years
    FROM panel a LEFT JOIN (SELECT *, unnest([1, 2]) AS years_ago FROM panel WHERE failed) b
        ON a.panel_year = b.panel_year + years_ago AND {_DISTANCE_KM} <= 1.609344
    GROUP BY ALL""",
    panel=_PANEL,
)

NONRENEWAL_HOTSPOTS = with_ctes(
    """
    WITH RECURSIVE reached(site, panel_year, other) AS (
        SELECT site, panel_year, site FROM failures
        UNION SELECT site, panel_year, there FROM reached JOIN links ON here = other
    )
    SELECT site[1] AS account_number, site[2] AS site_number, panel_year, min(other)[1] AS hotspot_account,
        min(other)[2] AS hotspot_site, count(*) AS hotspot_size
    FROM reached GROUP BY site, panel_year""",
    failures=f"SELECT *, [account_number, site_number] AS site FROM ({_PANEL}) WHERE failed AND latitude IS NOT NULL",
    links=f"""
    SELECT a.site AS here, b.site AS there
    FROM failures a JOIN failures b ON a.panel_year = b.panel_year AND {_DISTANCE_KM} <= 0.2""",
)

WARD_YEAR_NONRENEWALS = with_ctes(
    """
    SELECT *, nonrenewals / nullif(businesses, 0) AS share_not_renewed,
        coalesce(sum(nonrenewals) OVER (years RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS previous_year,
        coalesce(sum(nonrenewals) OVER (years RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS past_two_years
    FROM counts WINDOW years AS (PARTITION BY ward ORDER BY panel_year)""",
    panel=_PANEL,
    grid="""
    SELECT ward, unnest((SELECT list(DISTINCT panel_year) FROM panel)) AS panel_year
    FROM (SELECT DISTINCT ward FROM panel WHERE ward IS NOT NULL)""",
    counts="""
    SELECT ward, panel_year, count(failed) AS businesses, count(*) FILTER (failed) AS nonrenewals
    FROM grid LEFT JOIN panel USING (ward, panel_year) GROUP BY ALL""",
)

TRACT_NONRENEWAL_MAP = f"""
SELECT *, ln(1 + nonrenewals) AS log_nonrenewals, row_number() OVER (ORDER BY nonrenewals DESC, geoid) AS tract_rank
FROM (
    SELECT geoid, count(failed) AS businesses, count(*) FILTER (failed) AS nonrenewals
    FROM ({LAND_TRACTS}) LEFT JOIN ({_PANEL}) ON geoid = geoid_2010 AND panel_year = 2016 GROUP BY 1
)"""
