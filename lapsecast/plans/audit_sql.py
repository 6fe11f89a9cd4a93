"""DuckDB SQL equivalents of the queries in :mod:`lapsecast.plans.audit` that need no model fitting."""

from lapsecast.plans.census_sql import DEMOGRAPHICS
from lapsecast.plans.common_sql import with_ctes
from lapsecast.plans.neighborhood_sql import SITE_TRACTS
from lapsecast.plans.scores_sql import CONFUSION_COUNTS, RANKED_SCORES, SCORING_SET_KEY

_BAND = "(1 + len([cut FOR cut IN quartiles IF cut < x]))::INT"

SUBGROUP_CROSSTAB = with_ctes(
    f"""
    SELECT *, tp / nullif(tp + fn, 0) AS tpr, fn / nullif(tp + fn, 0) AS fnr, tn / nullif(tn + fp, 0) AS tnr,
        fp / nullif(tn + fp, 0) AS fpr, tp / nullif(tp + fp, 0) AS precision, fp / nullif(tp + fp, 0) AS fdr,
        tn / nullif(tn + fn, 0) AS npv, fn / nullif(tn + fn, 0) AS omission_rate, (tp + fp) / group_size AS pprev,
        (tp + fn) / group_size AS prevalence, (tp + fp) / nullif(sum(tp + fp) OVER (PARTITION BY {SCORING_SET_KEY}), 0) AS ppr
    FROM (SELECT {SCORING_SET_KEY}, {_BAND} AS band, count(*) AS group_size, {CONFUSION_COUNTS} FROM flagged GROUP BY ALL)""",
    flagged=f"""
    SELECT *, place <= 2 * n // 100 AS predicted,
        quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY {SCORING_SET_KEY}) AS quartiles
    FROM (SELECT *, coalesce(renewals_seen, 0) AS x FROM ({RANKED_SCORES}))""",
)

INCOME_GROUP_DISPARITIES = with_ctes(
    f"""
    SELECT band.*, band.flag_rate / nullif(richest.flag_rate, 0) AS flag_rate_disparity,
        band.fpr / nullif(richest.fpr, 0) AS fpr_disparity, band.fnr / nullif(richest.fnr, 0) AS fnr_disparity
    FROM rates band LEFT JOIN (FROM rates WHERE income_band = 4) richest USING ({SCORING_SET_KEY})""",
    incomes=f"""
    SELECT geoid, medhhinc AS x, quantile_cont(medhhinc, [0.25, 0.5, 0.75]) OVER () AS quartiles
    FROM ({DEMOGRAPHICS}) WHERE year_range = '2013-17' AND medhhinc IS NOT NULL""",
    sites=f"""
    SELECT account_number, site_number, {_BAND} AS band FROM ({SITE_TRACTS}) JOIN incomes ON geoid = geoid_2010""",
    rates=f"""
    SELECT {SCORING_SET_KEY}, coalesce(band, 0) AS income_band, count(*) AS group_size, sum(flag)::BIGINT AS flagged,
        avg(flag) AS flag_rate, avg(flag) FILTER (outcome = 0) AS fpr, avg(1 - flag) FILTER (outcome = 1) AS fnr
    FROM (SELECT *, (place <= 2 * n // 100)::INT AS flag FROM ({RANKED_SCORES}))
    LEFT JOIN sites USING (account_number, site_number) GROUP BY ALL""",
)
