"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.preparation`."""

from lapsecast.plans.common_sql import FINITE_FEATURES, format_per_column, with_ctes
from lapsecast.plans.splitting_sql import SPLIT_SETS

_FROM_SPLIT_SETS = f"""
FROM ({SPLIT_SETS}) JOIN ({FINITE_FEATURES})
    ON if(set_role = 'train', panel_year <= 2007 + split_index, panel_year = 2009 + split_index)
WINDOW own_set AS (PARTITION BY split_index, set_role)"""

SPLIT_MEAN_IMPUTATION = f"""
SELECT split_index, set_role, row_id, {format_per_column("coalesce({0}, avg({0}) OVER own_set) AS {0}")} {_FROM_SPLIT_SETS}"""

_SCALING_TEMPLATE = """
{0} / nullif(max({0}) OVER own_set, 0) AS {0}_scaled,
CASE WHEN min({0}) OVER own_set = max({0}) OVER own_set THEN 0 * {0}
    ELSE ({0} - avg({0}) OVER own_set) / stddev_pop({0}) OVER own_set END AS {0}_z"""

SPLIT_SCALING = f"""
SELECT split_index, set_role, row_id, {format_per_column(_SCALING_TEMPLATE, ["medhhinc", "total_pop", "num_renewals"])} {_FROM_SPLIT_SETS}"""

MEDIAN_IMPUTATION = f"""
SELECT row_id, {format_per_column("coalesce(f.{0}, median(f.{0}) OVER ()) AS {0}")},
    {format_per_column("(f.{0} IS NULL)::INT", separator=" + ")} AS missing_count
FROM ({FINITE_FEATURES}) f"""

FEATURE_BINS = with_ctes(
    """
    SELECT row_id, CASE WHEN step > 0 AND least_income + step * 10000 < greatest_income THEN step END AS income_bin,
        CASE WHEN total_pop IS NOT NULL THEN least(greatest(tenth, 1), 10) END::INT AS pop_bin
    FROM placed""",
    placed=f"""
    SELECT *, min(medhhinc) OVER () AS least_income, max(medhhinc) OVER () AS greatest_income,
        ceil((medhhinc - min(medhhinc) OVER ()) / 10000)::BIGINT AS step,
        ceil(10 * (total_pop - min(total_pop) OVER ()) / nullif(max(total_pop) OVER () - min(total_pop) OVER (), 0))
            AS tenth
    FROM ({FINITE_FEATURES})""",
)

_CATEGORY_CODE_TEMPLATE = (
    "if({0} IS NULL, -1, dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1)"
)

CATEGORY_ENCODING = f"""
SELECT DISTINCT license_id, {_CATEGORY_CODE_TEMPLATE.format("license_description")} AS description_code,
    {_CATEGORY_CODE_TEMPLATE.format("city")} AS city_code, {_CATEGORY_CODE_TEMPLATE.format("legal_name")} AS name_code,
    if(application_type = 'RENEW', 1, 0) AS is_renewal, coalesce(ssa, 0) AS ssa_clean
FROM licenses"""
