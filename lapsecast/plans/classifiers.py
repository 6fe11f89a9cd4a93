"""Evaluate each classifier family on the saved training set: train on earlier years and score a later one."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from lapsecast.models.grid import expand_grid
from lapsecast.models.nearest import neighbor_vote
from lapsecast.models.training import (
    FIT_SCHEMA,
    FitResult,
    drop_incomplete_rows,
    fit_grid,
    score_grid,
)
from lapsecast.operators.metrics import (
    area_under_roc,
    predict_failure,
    metrics_at_threshold,
    score_steps,
)
from lapsecast.operators.neighbors import nearest_neighbors
from lapsecast.operators.profiling import find_best_thresholds
from lapsecast.operators.splits import (
    TEST,
    TRAIN,
    Split,
    hold_out_random,
    build_year_splits,
)
from lapsecast.sources.outputs import resolve_output_dir, write_output
from lapsecast.sources.schemas import LABEL, SAVED_FEATURE_COLUMNS
from lapsecast.sources.tables import load_table, create_small_table
from lapsecast.sources.workspace import materialize

(NEXT_TEST_YEAR,) = build_year_splits([2013])
COSTS = (0.01, 0.1, 1, 10, 100)
QUICK_COMPARISON = {
    "logistic": {},
    "svm": {},
    "knn": {"n_neighbors": 100, "weights": "distance"},
    "tree": {"criterion": "entropy", "max_depth": 7, "max_features": "sqrt"},
    "forest": {"criterion": "entropy"},
    "bagging": {},
    "adaboost": {"n_estimators": 10},
}


def _load_train_test(
    spark: SparkSession, data_dir: str, split: Split = NEXT_TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    features = drop_incomplete_rows(
        load_table(spark, data_dir, "saved_features"), SAVED_FEATURE_COLUMNS, LABEL
    )
    return features.where(split.train.contains("panel_year")), features.where(
        split.test.contains("panel_year")
    )


def fit_and_score_grid(
    spark: SparkSession, data_dir: str, grid: Mapping, split: Split = NEXT_TEST_YEAR
) -> tuple[list[FitResult], DataFrame]:
    """Fit a parameter grid and score the test year. Models trained on a single class cannot rank and produce no scores."""
    train, test = _load_train_test(spark, data_dir, split)
    fits = fit_grid(train, expand_grid(grid), SAVED_FEATURE_COLUMNS, LABEL, ["row_id"])
    return fits, score_grid(
        [fit for fit in fits if fit.saw_both_classes], test, ["row_id", LABEL]
    )


def logistic_regression_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with L1 and L2 logistic regressions at five regularization strengths, and write their coefficients."""
    fits, scores = fit_and_score_grid(
        spark, data_dir, {"logistic": {"C": COSTS, "penalty": ["l1", "l2"]}}
    )
    weight_rows = (
        {"model_name": fit.spec.name, "term": term, "weight": weight}
        for fit in fits
        if (classifier := fit.classifier)
        for term, weight in [
            ("intercept", classifier.model.intercept),
            *zip(SAVED_FEATURE_COLUMNS, classifier.model.weights),
        ]
    )
    weights = create_small_table(
        spark, weight_rows, "model_name string, term string, weight double"
    )
    write_output(
        weights.coalesce(1),
        f"{resolve_output_dir(spark, output_dir)}/logistic_weights",
        csv=True,
    )
    return scores


def linear_svm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the signed margins of linear SVMs at five regularization strengths."""
    return fit_and_score_grid(spark, data_dir, {"svm": {"C": COSTS}})[1]


def decision_tree_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with decision trees at four maximum depths, using the Gini and entropy split criteria."""
    return fit_and_score_grid(
        spark,
        data_dir,
        {"tree": {"criterion": ["gini", "entropy"], "max_depth": [1, 5, 10, 30]}},
    )[1]


def gradient_boosting_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with gradient-boosted trees at several learning rates, and report which rates were skipped and why."""
    fits, scores = fit_and_score_grid(
        spark, data_dir, {"boosting": {"learning_rate": [0.1, 0.5, 2.0]}}
    )
    fit_summary = create_small_table(
        spark, (fit.describe() for fit in fits), FIT_SCHEMA
    )
    write_output(
        fit_summary.coalesce(1),
        f"{resolve_output_dir(spark, output_dir)}/boosting_fits",
        csv=True,
    )
    return scores


def random_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with random forests at two ensemble sizes and three maximum depths."""
    return fit_and_score_grid(
        spark,
        data_dir,
        {"forest": {"n_estimators": [10, 100], "max_depth": [1, 5, 10]}},
    )[1]


def bagged_trees_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with bagging ensembles of ten fully grown trees, at three bootstrap sample sizes."""
    return fit_and_score_grid(
        spark, data_dir, {"bagging": {"max_samples": [0.1, 0.5, 1.0]}}
    )[1]


def adaboost_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with an AdaBoost ensemble of ten stumps, and write each stump's weighted error and vote weight."""
    fits, scores = fit_and_score_grid(
        spark, data_dir, {"adaboost": {"n_estimators": [10]}}
    )
    stump_rows = (
        {
            "model_name": fit.spec.name,
            "stump": stump_number,
            "weighted_error": error,
            "vote_weight": vote_weight,
        }
        for fit in fits
        if (classifier := fit.classifier)
        for stump_number, (error, vote_weight) in enumerate(
            zip(classifier.model.errors, classifier.model.votes), start=1
        )
    )
    stumps = create_small_table(
        spark,
        stump_rows,
        "model_name string, stump int, weighted_error double, vote_weight double",
    )
    write_output(
        stumps.coalesce(1),
        f"{resolve_output_dir(spark, output_dir)}/adaboost_stumps",
        csv=True,
    )
    return scores


def validate_classifiers(
    spark: SparkSession,
    data_dir: str,
    grid: Mapping = QUICK_COMPARISON,
    threshold: float = 0.5,
    top_percents: Sequence[int] = (5, 10, 20, 50, 100),
) -> DataFrame:
    """Compare classifiers on a random holdout set, using metrics at a fixed threshold and ROC-AUC."""
    features = drop_incomplete_rows(
        load_table(spark, data_dir, "saved_features"), SAVED_FEATURE_COLUMNS, LABEL
    )
    train, test = (
        hold_out_random(features, ["row_id"]).where(col("set_role") == role)
        for role in (TRAIN, TEST)
    )
    fits = fit_grid(train, expand_grid(grid), SAVED_FEATURE_COLUMNS, LABEL, ["row_id"])
    scores = materialize(
        score_grid(fits, test, ["row_id", LABEL]).withColumnRenamed(LABEL, "outcome")
    )
    is_margin_score = col("model_name").isin(
        [fit.spec.name for fit in fits if fit.spec.family == "svm"]
    )
    group_keys = ["model_name"]
    metrics = metrics_at_threshold(
        scores,
        group_keys,
        ["row_id"],
        predict_failure(is_margin_score, threshold),
        top_percents,
    )
    return metrics.join(
        area_under_roc(score_steps(scores, group_keys), group_keys).select(
            *group_keys, "roc_auc"
        ),
        group_keys,
    )


def _rename_to_neighbor_columns(train: DataFrame) -> DataFrame:
    return train.withColumnsRenamed({"row_id": "neighbor_id", LABEL: "neighbor_label"})


def nearest_neighbor_scores(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (10, 50, 100)
) -> DataFrame:
    """Score each test row by the failure rate of its exact k nearest training rows, using unscaled features."""
    feature_vector = array(*SAVED_FEATURE_COLUMNS).alias("point")
    train, test = (
        df.select("row_id", LABEL, feature_vector)
        for df in _load_train_test(spark, data_dir)
    )
    neighbors = nearest_neighbors(
        test, _rename_to_neighbor_columns(train), max(ks)
    ).withColumn("k", explode(lit(list(ks))))
    top_k = neighbors.withColumn("neighbors", F.slice("neighbors", 1, col("k")))
    kth_distance = element_at("neighbors", -1)["distance"].alias("kth_distance")
    return top_k.select(
        "row_id",
        "k",
        LABEL,
        neighbor_vote(col("neighbors")).alias("score"),
        kth_distance,
    )


def nearest_neighbors_approx(
    spark: SparkSession, data_dir: str, k: int = 10, thoroughness: float = 0.6
) -> DataFrame:
    """Return the approximate ``k`` nearest training rows for each test row, with features scaled to unit variance.

    Distances are exact, but the outer part of each search region is pruned, so a few neighbors may be missed.
    """
    train, test = _load_train_test(spark, data_dir)
    stddevs = train.agg(
        *(
            when(F.min(name) < F.max(name), stddev_pop(name))
            for name in SAVED_FEATURE_COLUMNS
        )
    )
    scaled_features = [
        col(name) / stddev
        for name, stddev in zip(SAVED_FEATURE_COLUMNS, stddevs.first())
        if stddev
    ]
    feature_vector = array(*scaled_features or [lit(0.0)]).alias("point")
    train = _rename_to_neighbor_columns(train.select("row_id", LABEL, feature_vector))
    test = test.select("row_id", feature_vector)
    neighbors = nearest_neighbors(test, train, k, thoroughness)
    pairs = neighbors.select("row_id", posexplode("neighbors").alias("at", "pair"))
    rank = (col("at") + 1).alias("neighbor_rank")
    return pairs.select(
        "row_id", rank, "pair.neighbor_id", "pair.neighbor_label", "pair.distance"
    )


def best_stump_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split threshold on the training years, to show which features predict failure alone."""
    return find_best_thresholds(
        _load_train_test(spark, data_dir)[0], SAVED_FEATURE_COLUMNS, LABEL
    )
