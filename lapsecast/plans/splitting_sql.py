"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.splitting`."""

from lapsecast.plans.common_sql import LICENSE_RECORDS, with_ctes

SPLIT_SETS = "SELECT range::INT AS split_index, unnest(['train', 'test']) AS set_role FROM range(1, 7)"

TEMPORAL_SPLITS = f"""
SELECT split_index, set_role, 'exists as of 12/31/' || (2011 + split_index) AS split_name, count(license_id) AS records,
    count(DISTINCT (account_number, site_number)) FILTER (license_id IS NOT NULL) AS sites,
    min(issued) AS first_issued, max(issued) AS last_issued
FROM ({SPLIT_SETS}) LEFT JOIN ({LICENSE_RECORDS}) ON issue_year BETWEEN 2002 AND split_index + if(set_role = 'train', 2009, 2011)
GROUP BY ALL"""

DATE_HOLDOUTS = with_ctes(
    """
    SELECT license_id, issued, if(issued >= DATE '2015-01-01', 'test', 'train') AS fixed_role, recent_start,
        if(issued >= recent_start, 'test', 'train') AS recent_role
    FROM records WHERE issued IS NOT NULL""",
    records=f"SELECT *, (max(issued) OVER () - INTERVAL 1 YEAR)::DATE AS recent_start FROM ({LICENSE_RECORDS})",
)
