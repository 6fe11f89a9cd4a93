"""DuckDB SQL for the results of :mod:`lapsecast.plans.history`."""

from lapsecast.plans.scores_sql import METRICS_AT_K

LATEST_RUNS = """
SELECT run_name, first(run_id ORDER BY started_at DESC, run_id DESC) AS run_id, count(DISTINCT run_id) AS runs_seen
FROM run_scores GROUP BY run_name"""

COMBINE_RUN_EVALUATIONS = f"""
SELECT k_bp, model_name,
    (row_number() OVER (PARTITION BY k_bp ORDER BY round(avg(recall), 9) DESC, model_name))::INT AS model_rank,
    count(*) AS evaluations, avg(recall) AS mean_recall
FROM ({METRICS_AT_K}) JOIN ({LATEST_RUNS}) USING (run_id)
WHERE k_bp IN (5, 500) AND regexp_full_match(run_name, 'grid-[1-7]')
GROUP BY k_bp, model_name QUALIFY model_rank <= 5"""
