"""DuckDB SQL equivalents of the queries in :mod:`lapsecast.plans.trends`."""

from lapsecast.plans.common_sql import LICENSE_RECORDS, with_ctes
from lapsecast.plans.history_sql import LATEST_RUNS
from lapsecast.plans.panel_sql import SITE_LIFESPANS, SITE_LOCATIONS

SITE_SURVIVAL_CURVES = with_ctes(
    """
    SELECT license_description, age_days, at_risk, closed, censored,
        product(1 - closed / at_risk) OVER (PARTITION BY license_description ORDER BY age_days) AS survival
    FROM (
        SELECT *,
            (sum(closed + censored) OVER (PARTITION BY license_description ORDER BY age_days DESC))::BIGINT AS at_risk
        FROM ages
    )""",
    first_records=f"""
    FROM ({LICENSE_RECORDS}) WHERE issued IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_number, site_number ORDER BY issued, license_id) = 1""",
    ages=f"""
    SELECT license_description,
        if(survived, DATE '2019-01-01' - first_issued, greatest(last_expiry - first_issued, 0))::INT AS age_days,
        count(*) FILTER (NOT survived) AS closed, count(*) FILTER (survived) AS censored
    FROM ({SITE_LIFESPANS}) JOIN first_records USING (account_number, site_number)
    WHERE last_expiry IS NOT NULL AND first_issued < DATE '2019-01-01'
        AND application_type = 'ISSUE' AND license_description IS NOT NULL
    GROUP BY ALL""",
)

RISK_CHANGE_BY_SERVICE_AREA = with_ctes(
    """
    SELECT *, mean_change - max(mean_change) FILTER (which_ssa = 0) OVER (PARTITION BY model_name, from_split)
        AS excess_change
    FROM changes""",
    site_scores=f"""
    SELECT *, dense_rank() OVER (PARTITION BY model_name ORDER BY split_index) AS step
    FROM (
        SELECT model_name, split_index, account_number, site_number, max(score) AS score
        FROM run_scores
        WHERE isfinite(score)
            AND run_id IN (SELECT run_id FROM ({LATEST_RUNS}) WHERE regexp_full_match(run_name, 'grid-[1-7]'))
        GROUP BY ALL
    )""",
    changes=f"""
    SELECT model_name, a.split_index AS from_split, b.split_index AS to_split, which_ssa, count(*) AS sites,
        count(*) FILTER (b.score > a.score) AS worsened, avg(a.score) AS mean_before,
        avg(b.score - a.score) AS mean_change
    FROM site_scores a JOIN site_scores b USING (model_name, account_number, site_number)
        JOIN ({SITE_LOCATIONS}) USING (account_number, site_number)
    WHERE b.step = a.step + 1 GROUP BY ALL""",
)
