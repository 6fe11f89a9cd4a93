"""DuckDB SQL equivalents of the plans in :mod:`lapsecast.plans.scores`."""

from lapsecast.operators.metrics import K_BASIS_POINTS
from lapsecast.plans.common_sql import LAND_TRACTS, LICENSE_RECORDS, with_ctes
from lapsecast.plans.neighborhood_sql import SITE_TRACTS

SCORING_SET_KEY = "run_id, model_name, split_index"

RANKED_SCORES = f"""
SELECT *, count(*) OVER own_set AS n,
    row_number() OVER (own_set ORDER BY score DESC, account_number, site_number, outcome, coalesce(renewals_seen, 0))
        AS place
FROM run_scores WHERE isfinite(score) AND outcome IN (0, 1) WINDOW own_set AS (PARTITION BY {SCORING_SET_KEY})"""

CONFUSION_COUNTS = """
count(*) FILTER (predicted AND outcome = 1) AS tp, count(*) FILTER (predicted AND outcome = 0) AS fp,
count(*) FILTER (NOT predicted AND outcome = 0) AS tn, count(*) FILTER (NOT predicted AND outcome = 1) AS fn"""

_CLASSIFICATION_METRICS = """
(tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

METRICS_AT_K = with_ctes(
    f"SELECT {SCORING_SET_KEY}, k_bp, tp + fp AS flagged, tp AS true_positives, threshold, {_CLASSIFICATION_METRICS} FROM counts",
    per_cut=f"SELECT *, unnest({list(K_BASIS_POINTS)}) AS k_bp FROM ({RANKED_SCORES})",
    counts=f"""
    SELECT {SCORING_SET_KEY}, k_bp, {CONFUSION_COUNTS}, max(score) FILTER (NOT predicted) AS threshold
    FROM (SELECT *, place <= n * k_bp // 10000 AS predicted FROM per_cut) GROUP BY ALL""",
)

# Rank-sum (Mann-Whitney U) formulation of AUC; tied scores get their average rank.
ROC_AUC = with_ctes(
    f"""
    SELECT {SCORING_SET_KEY}, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
        (sum(mean_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM ranks GROUP BY {SCORING_SET_KEY}""",
    ranks=f"SELECT *, avg(n + 1 - place) OVER (PARTITION BY {SCORING_SET_KEY}, score) AS mean_rank FROM ({RANKED_SCORES})",
)

PRECISION_RECALL_CURVES = with_ctes(
    f"FROM points UNION ALL SELECT DISTINCT {SCORING_SET_KEY}, 0, NULL, 1, 0 FROM scores",
    scores=RANKED_SCORES,
    points=f"""
    SELECT DISTINCT {SCORING_SET_KEY}, dense_rank() OVER from_top AS point_index, score AS threshold,
        avg(outcome) OVER from_top AS precision, sum(outcome) OVER from_top / sum(outcome) OVER own_set AS recall
    FROM scores WINDOW own_set AS (PARTITION BY {SCORING_SET_KEY}), from_top AS (PARTITION BY {SCORING_SET_KEY} ORDER BY score DESC)
    QUALIFY score >= min(score) FILTER (outcome = 1) OVER own_set""",
)

THRESHOLD_METRICS = with_ctes(
    f"SELECT *, {_CLASSIFICATION_METRICS} FROM counts",
    per_cut=f"SELECT *, unnest([5, 10, 20, 50, 100]) AS top_percent FROM ({RANKED_SCORES})",
    decisions="""
    SELECT *, CASE WHEN place <= round_even(n * top_percent / 100, 0)
        THEN if(model_name LIKE 'svm%', score > 0, score >= 0.5) END AS predicted
    FROM per_cut""",
    counts=f"SELECT {SCORING_SET_KEY}, top_percent, count(predicted) AS row_count, {CONFUSION_COUNTS} FROM decisions GROUP BY ALL",
)

BEST_MODELS = with_ctes(
    """
    SELECT run_id, k_bp, model_name,
        (row_number() OVER (PARTITION BY run_id, k_bp ORDER BY round(mean_precision, 9) DESC, model_name))::INT
            AS model_rank,
        splits, mean_precision, mean_base_rate, mean_precision / nullif(mean_base_rate, 0) AS lift
    FROM means QUALIFY model_rank <= 5""",
    means=f"""
    SELECT run_id, k_bp, model_name, count(*) AS splits, avg(precision) AS mean_precision,
        avg(positives / (positives + negatives)) AS mean_base_rate
    FROM ({METRICS_AT_K}) JOIN ({ROC_AUC}) USING ({SCORING_SET_KEY}) WHERE k_bp IN (10, 1000) GROUP BY ALL""",
)

_RANKED_SITES = f"""
SELECT {SCORING_SET_KEY}, account_number, site_number, max(score) AS score, count(*) OVER own_set AS n,
    row_number() OVER (own_set ORDER BY max(score) DESC, account_number, site_number) AS risk_rank
FROM run_scores WHERE isfinite(score) GROUP BY {SCORING_SET_KEY}, account_number, site_number
WINDOW own_set AS (PARTITION BY {SCORING_SET_KEY})"""

AT_RISK_LISTS = with_ctes(
    f"""
    SELECT {SCORING_SET_KEY}, account_number, site_number, risk_rank, score, legal_name, dba_name
    FROM ({_RANKED_SITES}) LEFT JOIN latest USING (account_number, site_number) WHERE risk_rank <= 2 * n // 100""",
    latest=f"""
    FROM ({LICENSE_RECORDS}) WHERE issued IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_number, site_number ORDER BY issued DESC, license_id DESC) = 1""",
)

RISK_BY_TRACT = with_ctes(
    f"""
    SELECT *, row_number() OVER worst_first AS tract_rank, row_number() OVER worst_first <= 10 AS is_top
    FROM sums WINDOW worst_first AS (PARTITION BY {SCORING_SET_KEY} ORDER BY predicted_failures DESC, geoid)""",
    sums=f"""
    SELECT {SCORING_SET_KEY}, geoid, count(*) AS sites, sum(score) AS score_sum,
        count(*) FILTER (risk_rank <= n // 100) AS predicted_failures
    FROM ({_RANKED_SITES}) JOIN ({SITE_TRACTS}) USING (account_number, site_number)
    JOIN ({LAND_TRACTS}) ON geoid = geoid_2010 GROUP BY ALL""",
)
