"""Ranking and classification metrics for failure risk scores.

A scores DataFrame has ``score`` (higher is riskier) and ``outcome`` (1 for failure, 0 otherwise). The ``by``
columns identify its scoring sets, and the ``tie_breakers`` columns order rows with equal scores. The top-k
fraction ``k_bp`` is given in basis points (hundredths of a percent) so that cut-offs are exact integers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    rint,
    struct,
    try_divide,
    when,
)

from lapsecast.functions.arrays import conditional_array
from lapsecast.functions.numbers import (
    BASIS_POINTS,
    exceeds_threshold,
    is_finite,
    ratio_or_zero,
    top_k_row_count,
    integer_divide,
)
from lapsecast.operators.joins import union_by_name, join_group_summary
from lapsecast.operators.ranking import top_n_per_group, with_rank, with_running_totals
from lapsecast.sources.workspace import materialize

SCORING_SET_KEY = ("run_id", "model_name", "split_index")

# The default cut-offs use each step twice: once in basis points and once in percent.
K_STEPS = (1, 2, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90)
K_BASIS_POINTS = (*K_STEPS, *(100 * step for step in K_STEPS))
MEASURES_AT_K = (
    "flagged",
    "true_positives",
    "threshold",
    "accuracy",
    "precision",
    "recall",
    "f1",
)


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a finite score and a known outcome."""
    return scores_df.where(is_finite("score") & col("outcome").isin(0, 1))


def rank_by_score(
    scores_df: DataFrame,
    by: Sequence[str],
    tie_breakers: Sequence[str],
    rank_column: str = "rank",
) -> DataFrame:
    """Rank each set by descending score, keeping ``by``, ``score`` and ``tie_breakers`` and adding ``group_rows``."""
    return with_rank(
        scores_df.select(*by, "score", *tie_breakers),
        by,
        [desc("score"), *tie_breakers],
        rank_column,
    )


def is_in_top_k(k_bp: int, rank_column: str = "rank") -> Column:
    """Return whether a row from :func:`rank_by_score` is in the top ``k_bp`` of its set."""
    return col(rank_column) <= top_k_row_count("group_rows", k_bp)


def flag_top_k(
    scores_df: DataFrame, by: Sequence[str], tie_breakers: Sequence[str], k_bp: int
) -> DataFrame:
    """Rank the scores and set ``is_flagged`` for exactly the top ``k_bp``, even if that splits tied scores."""
    return (
        rank_by_score(scores_df, by, tie_breakers)
        .withColumn("is_flagged", is_in_top_k(k_bp))
        .drop("group_rows")
    )


def confusion_counts(predicted: Column, among: Column | None = None) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``tn`` and ``fn``, optionally restricted to rows matching ``among``."""
    failed = col("outcome") == 1
    conditions = {
        "tp": predicted & failed,
        "fp": predicted & ~failed,
        "tn": ~predicted & ~failed,
        "fn": ~predicted & failed,
    }
    return [
        count_if(condition if among is None else among & condition).alias(name)
        for name, condition in conditions.items()
    ]


def _class_counts() -> list[Column]:
    return [
        F.sum("outcome").alias("positives"),
        F.sum(1 - col("outcome")).alias("negatives"),
    ]


def _classification_metrics() -> dict[str, Column]:
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def metrics_in_top(
    scores_df: DataFrame,
    by: Sequence[str],
    tie_breakers: Sequence[str],
    k_bp: Sequence[int] = K_BASIS_POINTS,
) -> DataFrame:
    """Compute :data:`MEASURES_AT_K` and ``base_rate`` when the top ``k_bp`` of each set is flagged.

    ``threshold`` is the score of the highest-ranked unflagged row.
    """
    ranked_df = rank_by_score(
        filter_valid_scores(scores_df), by, [*tie_breakers, "outcome"]
    )
    # Bucket rows by the smallest cut-off that flags them, so one pass handles any number of cut-offs.
    min_k_bp = integer_divide(col("rank") * BASIS_POINTS - 1, col("group_rows")) + 1
    buckets_df = ranked_df.groupBy(*by, min_k_bp.alias("layer")).agg(
        *_class_counts(), F.max("score").alias("score")
    )
    is_flagged = col("layer") <= col("k_bp")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    counts_df = (
        buckets_df.withColumn("k_bp", explode(lit(sorted(set(k_bp)))))
        .groupBy(*by, "k_bp")
        .agg(
            sum_if("positives", is_flagged).alias("tp"),
            sum_if("negatives", is_flagged).alias("fp"),
            sum_if("negatives", ~is_flagged).alias("tn"),
            sum_if("positives", ~is_flagged).alias("fn"),
            F.max(when(~is_flagged, col("score"))).alias("threshold"),
            (F.sum("positives") / F.sum(col("positives") + col("negatives"))).alias(
                "base_rate"
            ),
        )
    )
    metrics = {
        "flagged": col("tp") + col("fp"),
        "true_positives": col("tp"),
        **_classification_metrics(),
    }
    return counts_df.withColumns(metrics).select(
        *by, "k_bp", *MEASURES_AT_K, "base_rate"
    )


def predict_failure(is_margin: Column, threshold: float = 0.5) -> Column:
    """Predict failure when a margin score is positive or a probability score is at least ``threshold``."""
    return when(is_margin, exceeds_threshold("score", 0)).otherwise(
        exceeds_threshold("score", threshold, inclusive=True)
    )


def metrics_at_threshold(
    scores_df: DataFrame,
    by: Sequence[str],
    tie_breakers: Sequence[str],
    predicted: Column,
    top_percents: Sequence[int],
) -> DataFrame:
    """Compute confusion counts and classification metrics for a fixed decision rule within each top percentage."""
    ranked_df = rank_by_score(
        filter_valid_scores(scores_df), by, [*tie_breakers, "outcome"]
    ).withColumn("_predicted", predicted)

    def aggregate_top_percent(percent: int) -> Column:
        is_in_top = col("rank") <= rint(col("group_rows") * percent / 100)
        counts = confusion_counts(col("_predicted"), among=is_in_top)
        return struct(
            lit(percent).alias("top_percent"),
            count_if(is_in_top).alias("row_count"),
            *counts,
        )

    counts_df = ranked_df.groupBy(*by).agg(
        array(*map(aggregate_top_percent, top_percents)).alias("tops")
    )
    return counts_df.select(*by, inline_outer("tops")).withColumns(
        _classification_metrics()
    )


def score_steps(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per set and distinct score.

    Includes running totals of ``positives``, ``negatives`` and ``steps`` in descending score order.
    """
    counts_df = (
        filter_valid_scores(scores_df)
        .groupBy(*by, "score")
        .agg(*_class_counts(), lit(1).alias("steps"))
    )
    return with_running_totals(
        counts_df, by, [desc("score")], ["positives", "negatives", "steps"]
    )


def area_under_roc(steps_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC-AUC from :func:`score_steps`. Ties count as half; single-class sets yield null."""
    concordant_pairs = F.sum(
        col("negatives") * (col("running_positives") - col("positives") / 2)
    )
    return steps_df.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(
            concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("roc_auc"),
    )


def precision_recall_curve(steps_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the precision-recall curve from :func:`score_steps`, stopping once full recall is reached.

    Point 0 is the curve's endpoint, at precision 1 and recall 0.
    """
    true_positives = col("running_positives")
    index = col("running_steps")

    def make_point(*values: Column) -> Column:
        return struct(*values).cast(
            "struct<point_index bigint, threshold double, precision double, recall double>"
        )

    precision = true_positives / (true_positives + col("running_negatives"))
    recall = try_divide(true_positives, "total_positives")
    curve_point = make_point(index, col("score"), precision, recall)
    endpoint = make_point(*map(lit, (0, None, 1, 0)))
    is_needed = true_positives - col("positives") < col("total_positives")
    return steps_df.select(
        *by,
        inline(conditional_array([(index == 1, endpoint), (is_needed, curve_point)])),
    )


def approximate_pr_curve(
    scores_df: DataFrame, by: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute exact precision and recall at 100 approximate percentile thresholds, without sorting the input.

    A quantile sketch picks the thresholds with a relative rank error of 1/``accuracy``. A second pass buckets
    each row by binary search over the thresholds, leaving about a hundred counts per set to sum.
    """
    valid_df = filter_valid_scores(scores_df).select(*by, "score", "outcome")
    descending_thresholds = percentile_approx(
        "score", [1 - percent / 100 for percent in range(1, 101)], accuracy
    )
    # Sketch results depend on merge order, so materialize the thresholds before using them twice.
    thresholds_df = materialize(
        valid_df.groupBy(*by).agg(descending_thresholds.alias("cuts"))
    )

    valid_df = join_group_summary(valid_df, thresholds_df, by).withColumn(
        "above", lit(0)
    )
    for stride in (64, 32, 16, 8, 4, 2, 1):
        is_below_threshold = get("cuts", col("above") + (stride - 1)) > col("score")
        valid_df = valid_df.withColumn(
            "above", col("above") + when(is_below_threshold, stride).otherwise(0)
        )
    buckets_df = valid_df.groupBy(*by, "above").agg(
        count("*").alias("rows"), F.sum("outcome").alias("positives")
    )

    set_window = Window.partitionBy(*by)
    flagged, true_positives = (
        F.sum(column).over(set_window.orderBy("above"))
        for column in ("rows", "positives")
    )
    points_df = union_by_name(
        [
            thresholds_df.select(*by, posexplode("cuts").alias("above", "threshold")),
            buckets_df,
        ]
    ).select(
        *by,
        (col("above") + 1).alias("top_percent"),
        "threshold",
        flagged.alias("flagged"),
        ratio_or_zero(true_positives, flagged).alias("precision"),
        ratio_or_zero(true_positives, F.sum("positives").over(set_window)).alias(
            "recall"
        ),
    )
    return points_df.dropna(subset="threshold")


def metric_column_name(metric: str, k_bp: int) -> str:
    """Return the column name for a metric at one cut-off in a wide evaluation table."""
    return f"{metric}_at_{k_bp}bp"


def pivot_metrics(
    metrics_df: DataFrame, by: Sequence[str], k_bp: Sequence[int] = K_BASIS_POINTS
) -> DataFrame:
    """Pivot the output of :func:`metrics_in_top` to one row per set, with a column per metric and cut-off."""
    metrics_by_cutoff = map_from_entries(
        collect_list(struct("k_bp", struct(*MEASURES_AT_K)))
    )
    columns = (
        f"by_cut[{k}].{metric} AS {metric_column_name(metric, k)}"
        for k in k_bp
        for metric in MEASURES_AT_K
    )
    return (
        metrics_df.groupBy(*by)
        .agg(metrics_by_cutoff.alias("by_cut"))
        .selectExpr(*by, *columns)
    )


def unpivot_metrics(
    evaluations_df: DataFrame,
    id_columns: Sequence[str],
    metric: str,
    k_bp: Sequence[int],
) -> DataFrame:
    """Unpivot one metric of a wide evaluation table to one row per set and cut-off."""
    cutoff_structs = (
        struct(lit(k).alias("k_bp"), col(metric_column_name(metric, k)).alias(metric))
        for k in k_bp
    )
    return evaluations_df.select(*id_columns, inline(array(*cutoff_structs)))


def rank_models(
    metrics_df: DataFrame,
    by: Sequence[str],
    metric: str,
    limit: int = 5,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the top models by ``mean_<metric>`` across ``splits``, ranked in ``model_rank``.

    Means equal to nine decimal places are tied and ordered by model name. ``also`` lists extra columns to average.
    """
    means_df = metrics_df.groupBy(*by, "model_name").agg(
        count("*").alias("splits"),
        *(avg(column).alias(f"mean_{column}") for column in (metric, *also)),
    )
    return top_n_per_group(
        means_df,
        by,
        [F.round(f"mean_{metric}", 9).desc(), "model_name"],
        limit,
        "model_rank",
    )
