"""DuckDB SQL for the results of :mod:`lapsecast.plans.exploration`."""

from lapsecast.plans.common_sql import LICENSE_RECORDS, parse_date_sql, with_ctes
from lapsecast.sources.schemas import LICENSE_DATE_COLUMNS, LICENSE_SCHEMA


def _column_profile_sql(column: str, data_type: str) -> str:
    is_null = (
        f"{column} IS NULL OR isnan({column})"
        if data_type == "double"
        else f"{column} IS NULL"
    )
    bad_dates = (
        f"count({column}) - count({parse_date_sql(column)})"
        if column in LICENSE_DATE_COLUMNS
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS records, count(*) FILTER ({is_null}) AS null_count,
        avg(({is_null})::INT) AS null_share, count(*) FILTER ({column}::TEXT = '') AS empty_count,
        {bad_dates} AS bad_dates
    FROM distinct_rows"""


LICENSE_NULL_PROFILE = with_ctes(
    " UNION ALL ".join(_column_profile_sql(*field) for field in LICENSE_SCHEMA.items()),
    distinct_rows="SELECT DISTINCT * FROM licenses",
)

LICENSES_BY_TYPE_AND_YEAR = f"""
SELECT application_type, issue_year, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY issue_year) AS pct_of_year,
    application_type IN ('ISSUE', 'RENEW') AND issue_year BETWEEN 2007 AND 2018 AS in_chart
FROM ({LICENSE_RECORDS}) WHERE city = 'VELMARRA' AND application_type IS NOT NULL AND issued IS NOT NULL GROUP BY 1, 2"""

LICENSE_DURATION_HISTOGRAM = with_ctes(
    """
    SELECT since_2007, if(hi = lo, 0, least(bins * (duration - lo) // nullif(hi - lo, 0), bins - 1))::INT AS bin_index,
        count(*) AS records, min(duration)::INT AS min_days, max(duration)::INT AS max_days,
        count(*) FILTER (duration <= 730) AS within_two_years,
        count(*) / sum(count(*)) OVER (PARTITION BY since_2007) AS share_of_era
    FROM ranged GROUP BY 1, 2""",
    terms=f"""
    SELECT issue_year >= 2007 AS since_2007, term_end - term_start AS duration
    FROM ({LICENSE_RECORDS}) WHERE city = 'VELMARRA' AND issued IS NOT NULL AND term_end >= term_start""",
    ranged="""
    SELECT *, min(duration) OVER era AS lo, max(duration) OVER era AS hi,
        greatest(ceil(max(duration) OVER () / 30), 1)::BIGINT AS bins
    FROM terms WINDOW era AS (PARTITION BY since_2007)""",
)

CATEGORY_FREQUENCIES = f"""
SELECT column_name, category, count(*) AS records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS category_rank
FROM ({LICENSE_RECORDS})
    UNPIVOT (category FOR column_name IN (license_description, business_activity, license_status, state_code))
GROUP BY 1, 2"""

ACTIVITY_MIX_BY_TERM = with_ctes(
    f"""
    SELECT term_band, business_activity, count(*) AS records, 100 * count(*) / sum(count(*)) OVER band AS pct,
        (row_number() OVER (band ORDER BY count(*) DESC, business_activity))::INT AS activity_rank
    FROM ({LICENSE_RECORDS}) JOIN bands ON year(term_end) - year(term_start) BETWEEN shortest AND longest
    WHERE business_activity IS NOT NULL GROUP BY 1, 2
    WINDOW band AS (PARTITION BY term_band) QUALIFY activity_rank <= 20""",
    bands="""
    FROM (VALUES ('under_1', -999, 0), ('from_1', 1, 999), ('from_6', 6, 999))
        AS listed(term_band, shortest, longest)""",
)

LICENSE_DESCRIPTION_PROFILE = f"""
SELECT license_description, count(*) AS records, count(*) - count(business_activity) AS missing_activity,
    avg((business_activity IS NULL)::INT) AS missing_share,
    count(*) FILTER (application_type = 'C_CAPA') AS capacity_changes,
    count(DISTINCT account_number) FILTER (state_code IS DISTINCT FROM 'ZL') AS other_state_accounts
FROM ({LICENSE_RECORDS}) WHERE city = 'VELMARRA' AND state_code IS DISTINCT FROM 'QW' AND license_description IS NOT NULL
GROUP BY 1"""
