"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.panel`.

The ``*_PER_SET`` queries read records from a table named ``used`` and process each ``set_id`` independently.
"""

from lapsecast.operators.sites import ACTIVITY_TERMS
from lapsecast.plans.common_sql import OBSERVED_RECORDS, LICENSE_RECORDS, with_ctes

LABELS_PER_SET = """
SELECT set_id, account_number, site_number, panel_year::INT AS panel_year,
    count(*) OVER (PARTITION BY set_id, account_number, panel_year) AS num_sites,
    (panel_year = last_year + 1)::INT AS not_renewed_2yrs
FROM (
    SELECT *, unnest(generate_series(first_year, last_year + 1)) AS panel_year
    FROM (
        SELECT set_id, account_number, site_number, min(issue_year) AS first_year, max(issue_year) AS last_year,
            count(term_end) AS expiries, max(max(issue_year)) OVER (PARTITION BY set_id) - 1 AS threshold
        FROM used GROUP BY 1, 2, 3
    )
) WHERE expiries > 0 AND panel_year < threshold"""

LOCATIONS_PER_SET = """
SELECT set_id, account_number, site_number, address, city, state_code, zip_code, ward, coalesce(ssa, 0) AS which_ssa,
    latitude, longitude,
    count(DISTINCT (address, city, state_code, zip_code, latitude, longitude)) OVER site AS location_count
FROM used WHERE located
WINDOW site AS (PARTITION BY set_id, account_number, site_number)
QUALIFY row_number() OVER (site ORDER BY issued DESC, license_id DESC) = 1"""

_ACTIVITY_FLAG_COLUMNS = ", ".join(
    f"bool_or(business_activity ILIKE '%{term}%') AS has_{term.replace(' ', '_')}"
    for term in ACTIVITY_TERMS
)
FLAGS_PER_SET = f"SELECT set_id, account_number, site_number, {_ACTIVITY_FLAG_COLUMNS} FROM used GROUP BY ALL"

OBSERVED_RECORDS_AS_SET = f"SELECT *, 2018 AS set_id FROM ({OBSERVED_RECORDS})"


def cumulative_sets_sql(*years: int) -> str:
    """Return SQL selecting the records issued from 2002 through each given year, with that year as ``set_id``."""
    return f"FROM (SELECT *, unnest({list(years)}) AS set_id FROM ({LICENSE_RECORDS})) WHERE issue_year BETWEEN 2002 AND set_id"


def _over_observed_records(per_set_sql: str) -> str:
    return with_ctes(
        f"SELECT * EXCLUDE (set_id) FROM ({per_set_sql})", used=OBSERVED_RECORDS_AS_SET
    )


BUSINESS_YEAR_LABELS = _over_observed_records(LABELS_PER_SET)
SITE_LOCATIONS = _over_observed_records(LOCATIONS_PER_SET)
ACTIVITY_FLAGS = _over_observed_records(FLAGS_PER_SET)

SITE_LIFESPANS = f"""
SELECT account_number, site_number, count(*) AS records, min(issued) AS first_issued, max(issued) AS last_issued,
    max(term_end) AS last_expiry, coalesce(max(term_end) >= DATE '2019-01-01', true) AS survived
FROM ({LICENSE_RECORDS}) WHERE issued IS NOT NULL GROUP BY ALL"""

CENSORED_LABELS = with_ctes(
    """
    SELECT account_number, site_number, panel_year::INT AS panel_year,
        CASE WHEN expiry_year < threshold THEN panel_year > last_year
            WHEN expiry_year <= threshold + 1 THEN last_year < threshold END::INT AS not_renewed_2yrs
    FROM (SELECT *, unnest(generate_series(first_year, last_year + 1)) AS panel_year FROM sites)""",
    sites=f"""
    SELECT account_number, site_number, min(issue_year) AS first_year, max(issue_year) AS last_year,
        year(max(term_end)) AS expiry_year, max(max(issue_year)) OVER () - 1 AS threshold
    FROM ({LICENSE_RECORDS}) WHERE city = 'VELMARRA' AND issue_year <= 2016 AND term_end > term_start GROUP BY 1, 2""",
)

NONRENEWALS_OVER_TIME = f"""
SELECT panel_year, count(*) FILTER (not_renewed_2yrs = 0) AS renewed,
    count(*) FILTER (not_renewed_2yrs = 1) AS not_renewed, avg(not_renewed_2yrs) AS share_not_renewed
FROM ({BUSINESS_YEAR_LABELS}) GROUP BY 1"""

BASELINE_FAILURE_RATES = with_ctes(
    f"""
    SELECT if(set_id = 2010, 'train', 'test') AS set_role, panel_year,
        count(*) FILTER (not_renewed_2yrs = 0) AS renewed,
        count(*) FILTER (not_renewed_2yrs = 1) AS not_renewed, avg(not_renewed_2yrs) AS share_not_renewed
    FROM ({LABELS_PER_SET}) GROUP BY set_id, panel_year
    QUALIFY set_id = 2010 OR panel_year = max(panel_year) OVER (PARTITION BY set_id)""",
    used=cumulative_sets_sql(2010, 2018),
)

SITE_HISTORY_FEATURES = f"""
SELECT p.account_number, p.site_number, panel_year, count(*) FILTER (granted_renewal) AS prior_renewals,
    count(*) FILTER (application_type = 'C_LOC') > 0 AS has_moved,
    count(*) FILTER (application_type = 'C_EXPA') > 0 AS has_expanded,
    max(issued - coalesce(approved, issued))::INT AS max_days_to_issue
FROM ({BUSINESS_YEAR_LABELS}) p LEFT JOIN ({LICENSE_RECORDS}) r
    ON r.account_number = p.account_number AND r.site_number = p.site_number AND issue_year < panel_year
GROUP BY ALL"""

RENEWAL_BACKTEST_COHORTS = with_ctes(
    """
    SELECT cutoff_year, window_kind, account_number, site_number, count(*) FILTER (in_history) AS history_records,
        max(term_end) FILTER (in_history) AS last_expiry,
        bool_or(granted_renewal AND issue_year - cutoff_year IN (0, 1)) AS renewed
    FROM (
        SELECT *, issue_year < cutoff_year AND (window_kind = 'expanding' OR issue_year >= cutoff_year - 2)
            AS in_history
        FROM (SELECT *, unnest(['expanding', 'sliding']) AS window_kind FROM per_cutoff)
    ) GROUP BY ALL HAVING year(last_expiry) - cutoff_year IN (0, 1)""",
    per_cutoff=f"SELECT *, unnest(range(2007, 2018, 2))::INT AS cutoff_year FROM ({LICENSE_RECORDS}) WHERE issued IS NOT NULL",
)
