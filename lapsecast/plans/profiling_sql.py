"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.profiling`."""

from lapsecast.plans.common_sql import (
    FEATURE_VALUES,
    FINITE_FEATURES,
    format_per_column,
    histogram_sql,
    with_ctes,
)
from lapsecast.plans.profiling import NUMERIC_COLUMNS

_UNPIVOTED_FEATURES = with_ctes(
    format_per_column(
        "SELECT '{0}' AS column_name, row_id, {0}::DOUBLE AS x FROM (SELECT 1) LEFT JOIN features ON true",
        NUMERIC_COLUMNS,
        " UNION ALL ",
    ),
    features=FINITE_FEATURES,
)

FEATURE_SUMMARY = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM ({_UNPIVOTED_FEATURES}) GROUP BY 1"""

FEATURE_CORRELATIONS = with_ctes(
    """
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
        CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id GROUP BY 1, 2""",
    cells=_UNPIVOTED_FEATURES,
)

FEATURE_HISTOGRAMS = histogram_sql(FEATURE_VALUES, bins=10)

FEATURE_OUTLIERS = with_ctes(
    """
    SELECT row_id, column_name, x AS feature_value,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers JOIN quartiles USING (column_name) WHERE x < lower_fence - 1e-9 OR x > upper_fence + 1e-9""",
    numbers=FEATURE_VALUES,
    quartiles="SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM numbers GROUP BY 1",
)
