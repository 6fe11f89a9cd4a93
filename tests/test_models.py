import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql.functions import col

from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import expand_grid
from lapsecast.models.training import fit_grid, score_grid
from lapsecast.models.vectors import FeatureEncoder
from lapsecast.operators import ranking
from lapsecast.session import run_in_parallel
from tests.support import brute_force_roc_auc, make_df, to_sorted_tuples

FEATURES = ["a", "b", "c", "constant"]
ALL_FAMILIES = {
    "logistic": {"C": [0.02], "penalty": ["l1", "l2"]},
    "svm": {"loss": ["squared_hinge", "hinge"], "C": 0.05},
    "knn": {"n_neighbors": [15, 40]},
    "tree": {"criterion": ["gini", "entropy"], "max_depth": [1, 3]},
    "forest": {"max_depth": [4]},
    "bagging": {"max_samples": [0.5], "max_depth": 4},
    "boosting": {"learning_rate": [0.5, 2.0], "n_estimators": 5},
    "adaboost": {"n_estimators": [4]},
}


@pytest.fixture(scope="module")
def table():
    """Return a synthetic dataset where label 1 is the minority class on both sides of any single split."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, 40, (3000, 3)).astype(float), columns=FEATURES[:3]
    )
    probabilities = 1 / (1 + np.exp(5.5 - 0.09 * pdf.a - 0.08 * pdf.b))
    return pdf.assign(
        constant=0.1, id=pdf.index, y=(rng.random(len(pdf)) < probabilities).astype(int)
    )


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def fit(spark, pdf, grid):
    return {
        result.spec.name: result
        for result in fit_grid(
            to_spark(spark, pdf), expand_grid(grid), FEATURES, "y", ["id"]
        )
    }


def collect_scores(spark, fits, pdf):
    scores = (
        score_grid(fits.values(), to_spark(spark, pdf), ["id"]).toArrow().to_pandas()
    )
    return scores.pivot(index="id", columns="model_name", values="score")


@pytest.fixture(scope="module")
def train(table):
    return table[:2000]


@pytest.fixture(scope="module")
def fits(spark, train):
    invalid_pdf = pd.concat(
        [
            train[:50].assign(a=np.inf),
            train[:50].assign(b=np.nan),
            train[:50].assign(y=2),
        ]
    )
    return fit(
        spark, pd.concat([train, invalid_pdf.assign(id=range(-150, 0))]), ALL_FAMILIES
    )


@pytest.fixture(scope="module")
def scores(spark, fits, table):
    return collect_scores(spark, fits, table)


def greedy_tree_scores(pdf, weights, criterion, depth):
    """Return the weighted positive rate of each row's leaf in a tree built by exhaustive split search."""

    def weighted_impurity(mask):
        positive_rate = np.clip(
            np.average(pdf.y[mask], weights=weights[mask]), 1e-15, 1 - 1e-15
        )
        entropy = -positive_rate * np.log(positive_rate) - (1 - positive_rate) * np.log(
            1 - positive_rate
        )
        return weights[mask].sum() * (
            positive_rate * (1 - positive_rate) if criterion == "gini" else entropy
        )

    if depth == 0 or pdf.y.nunique() == 1:
        return pd.Series(np.average(pdf.y, weights=weights), pdf.index)
    split_masks = [
        pdf[name] <= threshold
        for name in FEATURES
        for threshold in np.unique(pdf[name])[:-1]
    ]
    left = min(
        split_masks, key=lambda mask: weighted_impurity(mask) + weighted_impurity(~mask)
    )
    return pd.concat(
        greedy_tree_scores(pdf[mask], weights[mask], criterion, depth - 1)
        for mask in (left, ~left)
    )


def test_all_model_families_meet_minimum_holdout_auc(fits, scores, table):
    assert {result.train_rows for result in fits.values()} == {2000}
    assert len(scores.columns) == len(fits) - 2
    for name, values in scores[2000:].items():
        assert brute_force_roc_auc(table.y[2000:], values) > (
            0.62 if "max_depth1" in name else 0.72
        ), name
        assert name.startswith("svm") or values.between(0, 1).all()


def test_unsupported_model_is_skipped_with_reason(fits):
    skipped = fits["boosting-learning_rate2.0"].describe()
    assert (
        skipped["status"] == "skipped" and "learning rate of 2.0" in skipped["reason"]
    )
    assert "plain hinge" in fits["svm-losssquared_hinge"].reason


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
@pytest.mark.parametrize("depth", [1, 3])
def test_trees_match_exhaustive_search(scores, train, criterion, depth):
    expected = greedy_tree_scores(
        train, pd.Series(1.0, train.index), criterion, depth
    ).sort_index()
    assert expected.nunique() == 2**depth
    assert np.allclose(
        scores[f"tree-criterion{criterion}-max_depth{depth}"][:2000], expected
    )


@pytest.mark.parametrize("window_rows", [10, 10**6])
def test_stumps_are_exact_on_continuous_and_sparse_values(
    spark, train, monkeypatch, window_rows
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", window_rows)
    pdf = train[:300]
    pdf = pdf.assign(a=(pdf.a - 20 + np.sin(pdf.id)) * (pdf.id % 3 > 0), b=-pdf.id / 7)
    for labels in (pdf.y, (pdf.id >= 298).astype(int), (pdf.a <= 0).astype(int)):
        labelled = pdf.assign(y=labels)
        actual = collect_scores(
            spark,
            fit(spark, labelled, {"tree": {"criterion": "entropy", "max_depth": 1}}),
            labelled,
        )
        expected = greedy_tree_scores(labelled, pd.Series(1.0, pdf.index), "entropy", 1)
        assert np.allclose(actual["tree"], expected.sort_index())


def test_tree_isolates_single_positive_in_a_million_rows(spark):
    is_positive = (col("id") == 777).cast("int")
    df = spark.range(1_100_000).select(
        "id", is_positive.alias("x"), is_positive.alias("y")
    )
    fits = fit_grid(
        df, expand_grid({"tree": {"max_depth": [1, 100]}}), ["x"], "y", ["id"]
    )
    scores = score_grid(fits, df.where("id in (776, 777)"), ["id"])
    assert to_sorted_tuples(scores.drop("model_name").distinct()) == [
        (776, 0),
        (777, 1),
    ]
    assert [result.describe()["depth_limit"] for result in fits] == [1, 30]


def test_adaboost_matches_reference_implementation(fits, scores, train):
    weights = pd.Series(1.0, train.index)
    alphas = []
    positive_votes = 0
    for _ in range(4):
        y_pred = greedy_tree_scores(train, weights, "gini", 1).sort_index() > 0.5
        error = np.average(y_pred != train.y, weights=weights)
        alphas.append(np.log((1 - error) / error))
        weights = weights * np.exp(alphas[-1] * (y_pred != train.y))
        positive_votes = positive_votes + alphas[-1] * y_pred
    assert fits["adaboost-n_estimators4"].classifier.model.votes == pytest.approx(
        alphas
    )
    assert np.allclose(
        scores["adaboost-n_estimators4"][:2000], positive_votes / sum(alphas)
    )


def test_svm_converges_near_objective_minimum(fits, train):
    model = fits["svm-losshinge"].classifier.model
    values = train[FEATURES[:3]].to_numpy()
    signs = 2 * train.y - 1
    standardised = np.column_stack(
        [(values - values.mean(0)) / values.std(0, ddof=1), np.ones(len(values))]
    )
    coefs = np.append(
        model.weights[:3] * values.std(0, ddof=1),
        model.intercept + model.weights[:3] @ values.mean(0),
    )

    def objective(weights):
        return (
            0.05 * np.maximum(1 - signs * (standardised @ weights), 0).sum()
            + weights[:3] @ weights[:3] / 2
        )

    perturbations = np.random.default_rng(0).normal(scale=0.05, size=(300, 4))
    assert objective(coefs) <= 1.0001 * min(
        objective(coefs + delta) for delta in perturbations
    )


def test_logistic_regression_converges_to_objective_minimum(fits, train):
    name = "logistic-C0.02-penaltyl2"
    model = fits[name].classifier.model
    values = train[FEATURES[:3]].to_numpy()
    signs = 2 * train.y.to_numpy() - 1
    margins = signs * (values @ model.weights[:3] + model.intercept)
    slopes = 1 / (1 + np.exp(margins))
    standardised = np.column_stack(
        [(values - values.mean(0)) / values.std(0, ddof=1), np.ones(len(values))]
    )
    neg_loss_gradient = fits[name].spec["C"] * (signs * slopes) @ standardised
    assert neg_loss_gradient == pytest.approx(
        [*(model.weights[:3] * values.std(0, ddof=1)), 0], abs=1e-3
    )
    assert model.weights[3] == 0


def test_bagged_trees_use_distinct_bootstrap_samples(fits):
    (part,) = fits["bagging-max_samples0.5"].classifier.model.parts
    trees = RandomForestRegressionModel.load(part.folder).trees
    sizes = [tree._java_obj.rootNode().impurityStats().count() for tree in trees]
    assert (
        len(sizes) == 10
        and len(set(sizes)) > 5
        and sizes == pytest.approx([1000] * 10, rel=0.12)
    )


def test_trees_on_continuous_features_are_independent_of_parallelism_and_row_order(
    spark, monkeypatch
):
    pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(60_000, 4)), columns=FEATURES
    )
    pdf = pdf.assign(
        id=pdf.index, y=(pdf.a * pdf.b + np.sin(pdf.index) > 0.8).astype(int)
    )
    grid = {"tree": {"max_depth": 6}, "forest": {"max_depth": 5}}
    results = []
    for cores, ordered_pdf in ((2, pdf), (8, pdf[::-1])):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        fits = fit_grid(
            to_spark(spark, ordered_pdf).repartition(cores),
            expand_grid(grid),
            FEATURES,
            "y",
            ["id"],
        )
        results.append(
            to_sorted_tuples(score_grid(fits, to_spark(spark, pdf[:2000]), ["id"]))
        )
    assert results[0] == results[1]


def test_knn_row_is_its_own_neighbor_among_duplicate_points(spark, train):
    pdf = train[:40].assign(
        a=1.0, b=2.0, c=3.0, y=lambda pdf: (pdf.id % 13 == 5).astype(int)
    )
    scores = collect_scores(
        spark, fit(spark, pdf, {"knn": {"n_neighbors": [1, 2, 40]}}), pdf
    )
    assert scores["knn-n_neighbors1"].tolist() == pdf.y.tolist()
    assert (scores["knn-n_neighbors2"][pdf.y == 1] >= 0.5).all() and np.allclose(
        scores["knn-n_neighbors40"], 3 / 40
    )


def test_fully_grown_tree_separates_all_distinct_rows(spark, train):
    pdf = train[:120]
    scores = collect_scores(spark, fit(spark, pdf, {"tree": {}}), pdf)
    assert np.allclose(scores["tree"], pdf.groupby(FEATURES).y.transform("mean"))


def test_save_load_round_trip_preserves_scores(spark, fits, scores, table, tmp_path):
    test_df = to_spark(spark, table[2000:2200])

    def round_trip_and_score(name):
        fits[name].classifier.save(spark, str(tmp_path / name))
        scored_df = Classifier.load(spark, str(tmp_path / name)).score(test_df)
        return [score for _, score in to_sorted_tuples(scored_df.select("id", "score"))]

    reloaded_scores = run_in_parallel(
        spark, [lambda name=name: round_trip_and_score(name) for name in scores.columns]
    )
    assert np.array_equal(np.transpose(reloaded_scores), scores[2000:2200])


def test_handles_empty_and_single_class_training_sets(spark, train):
    grid = {"tree": {}, "logistic": {}}
    empty_set_fits = fit(spark, train.assign(a=np.nan), grid)
    assert {result.reason for result in empty_set_fits.values()} == {
        "there are no complete train rows"
    }
    single_class_fits = fit(spark, train[:20].assign(y=1), grid)
    assert single_class_fits["logistic"].reason == "the train rows lack a class"
    assert collect_scores(spark, single_class_fits, train[:3]).to_dict("list") == {
        "tree": [1, 1, 1]
    }


def test_handles_separable_data_and_constant_features(spark, train):
    grid = {"adaboost": {}, "svm": {"C": 100}, "tree": {}}
    pdf = train[:100]
    separable_pdf = pdf.assign(y=(pdf.a > 20).astype(int))
    for _, values in collect_scores(
        spark, fit(spark, separable_pdf, grid), separable_pdf
    ).items():
        assert brute_force_roc_auc(separable_pdf.y, values) == 1
    constant_pdf = pdf.assign(a=0.0, b=0.0, c=0.0, y=pdf.id % 2)
    scores = collect_scores(spark, fit(spark, constant_pdf, grid), constant_pdf[:1])
    assert scores.iloc[0].to_dict() == pytest.approx(
        {"adaboost": 0.5, "svm": 0, "tree": 0.5}
    )


def test_encoder_vocabulary_is_fixed_at_training_time(spark):
    schema = "x boolean, names array<string>"
    train = make_df(spark, schema, [(True, ["b", "a"]), (False, ["c"])])
    test = make_df(spark, schema, [(None, ["c", "new"])])
    encoder = FeatureEncoder.learn(train, ["x", "names"])
    assert encoder.input_names == ["x", "a", "b", "c"]
    assert encoder.encode(test).first().features.toArray().tolist() == [0, 0, 0, 1]


def test_high_cardinality_feature_gets_one_column_per_category(spark):
    df = spark.range(5000).selectExpr(
        "id", "array(concat('city=', id)) AS names", "int(id % 4 = 0) AS y"
    )
    fits = fit_grid(
        df,
        expand_grid({"svm": {"max_iter": 10}, "logistic": {"max_iter": 10}}),
        ["names"],
        "y",
        ["id"],
    )
    encoder = fits[0].classifier.encoder
    unseen_vector = (
        encoder.encode(make_df(spark, "names array<string>", [(["city=new"],)]))
        .first()
        .features
    )
    assert (
        len(set(encoder.input_names)) == len(unseen_vector) == 5000
        and unseen_vector.numNonzeros() == 0
    )
    for _, scored_pdf in (
        score_grid(fits, df, ["y"]).toArrow().to_pandas().groupby("model_name")
    ):
        assert brute_force_roc_auc(scored_pdf.y, scored_pdf.score) == 1
