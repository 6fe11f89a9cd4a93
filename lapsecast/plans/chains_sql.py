"""DuckDB SQL equivalents of the queries in :mod:`lapsecast.plans.chains` that need no fuzzy matching."""

from lapsecast.plans.common_sql import LICENSE_RECORDS, with_ctes

CHAIN_SITE_STATUS = with_ctes(
    """
    SELECT *, count(*) OVER account AS chain_sites, count(*) FILTER (expired) OVER account AS chain_expired
    FROM sites WINDOW account AS (PARTITION BY account_number) QUALIFY chain_sites >= 2""",
    sites=f"""
    SELECT account_number, site_number, min(issued) AS first_issued, max(term_end) AS last_expiry,
        coalesce(max(term_end) < DATE '2019-06-01', false) AS expired
    FROM ({LICENSE_RECORDS}) WHERE license_status = 'AAI' GROUP BY ALL""",
)

CHAIN_NAME_SHARE = """
SELECT lower(company) AS company_name, count(DISTINCT license_id) AS records,
    count(DISTINCT account_number) AS accounts,
    count(DISTINCT license_id) / (SELECT nullif(count(DISTINCT license_id), 0) FROM licenses) AS share_of_records
FROM companies LEFT JOIN licenses ON lower(legal_name) = lower(company) WHERE company IS NOT NULL GROUP BY 1"""
