"""DuckDB SQL equivalents of the queries in :mod:`lapsecast.plans.classifiers` that need no model fitting."""

from lapsecast.plans.common_sql import (
    COMPLETE_FEATURES,
    FEATURE_VALUES,
    format_per_column,
    with_ctes,
)

NEAREST_NEIGHBOR_SCORES = with_ctes(
    """
    SELECT row_id, k, not_renewed_2yrs, list_avg([neighbor.label FOR neighbor IN nearest[:k]]) AS score,
        nearest[:k][-1].distance AS kth_distance
    FROM (SELECT *, unnest([10, 50, 100]) AS k FROM searched)""",
    complete=COMPLETE_FEATURES,
    pairs=f"""
    SELECT a.row_id, a.not_renewed_2yrs, b.row_id AS neighbor_id, b.not_renewed_2yrs AS label,
        sqrt({format_per_column("(a.{0} - b.{0}) ** 2", separator=" + ")}) AS distance
    FROM complete a JOIN complete b ON a.panel_year = 2015 AND b.panel_year <= 2013""",
    searched="""
    SELECT row_id, not_renewed_2yrs, min(struct_pack(distance, neighbor_id, label), 100) AS nearest
    FROM pairs GROUP BY ALL""",
)

BEST_STUMP_PER_FEATURE = with_ctes(
    "FROM near_best QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY threshold) = 1",
    sides=f"""
    SELECT DISTINCT column_name, x AS threshold, count(*) OVER up_to AS left_rows,
        count(*) OVER whole - count(*) OVER up_to AS right_rows, avg(label) OVER up_to AS left_rate,
        (sum(label) OVER whole - sum(label) OVER up_to) / (count(*) OVER whole - count(*) OVER up_to) AS right_rate
    FROM ({FEATURE_VALUES})
    JOIN (SELECT row_id, not_renewed_2yrs AS label FROM ({COMPLETE_FEATURES}) WHERE panel_year <= 2013) USING (row_id)
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)""",
    near_best="""
    SELECT column_name, threshold,
        2 * (left_rows * left_rate * (1 - left_rate) + right_rows * right_rate * (1 - right_rate))
            / (left_rows + right_rows) AS impurity,
        left_rows, right_rows, left_rate, right_rate
    FROM sides WHERE right_rows > 0 QUALIFY impurity <= min(impurity) OVER (PARTITION BY column_name) + 1e-12""",
)
