import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from lapsecast.llm import queries
from lapsecast.llm.corpus import load
from lapsecast.llm.logistic import SparseRows, fit_logistic
from lapsecast.llm.toxicity import ClassifierChain, count_features, fit_chain
from tests.llm.samples import documents, sort_rows_null_safe, make_edge_case_rows, prose
from tests.support import make_df, read_rows, sample_dir

LABEL_SCHEMA = "doc_id bigint, insult int, threat int"


@pytest.fixture(scope="module")
def chain(spark):
    # Synthetic toxic text: insult words start with "grumb", and a threat is an insult that also contains "smash".
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(500):
        is_insult = rng.random() < 0.4
        has_smash = rng.random() < 0.5
        rows.append(
            (
                doc_id,
                prose(doc_id, 30)
                + f" Grumb{doc_id}!" * is_insult
                + " smash" * has_smash,
            )
        )
        labels.append(
            (
                doc_id,
                int(is_insult),
                int(is_insult and has_smash) if doc_id % 9 else None,
            )
        )
    labels += [
        labels[1],
        (None, 1, 1),
        (77_777, 1, 1),
        (9003, 0, 0),
        (9000, None, None),
    ]
    return fit_chain(
        documents(spark, rows + make_edge_case_rows()),
        documents(spark, labels, LABEL_SCHEMA),
        ["insult", "threat"],
    )


def test_downstream_classifier_uses_upstream_predictions(spark, chain):
    texts = [
        "you GRUMBLY thing",
        f"{prose(1, 40_000, 20)} grumbo smash",
        "smash hit",
        "kind words",
    ]
    scores = (
        chain.score(documents(spark, [*enumerate(texts)])).orderBy("doc_id").collect()
    )
    assert [row.insult > 0.5 for row in scores] == [True, True, False, False]
    assert [row.threat > 0.5 for row in scores] == [False, True, False, False]
    assert chain.links[1].chain_weights[0] > 0.5


def test_edge_case_rows_are_scored_and_retained(spark, chain):
    docs = documents(spark, [*make_edge_case_rows(), (9003, "grumbly")])
    assert (
        chain.score(docs)
        .where("insult between 0 and 1 and threat between 0 and 1")
        .count()
        == docs.count()
    )
    filtered_df = chain.reject(docs, ["insult", "threat"])
    assert filtered_df.columns == docs.columns
    assert sort_rows_null_safe(
        filtered_df.select("doc_id", "text")
    ) == sort_rows_null_safe(make_edge_case_rows())


def test_chain_save_load_round_trip(spark, chain, tmp_path):
    chain.save(spark, str(tmp_path))
    assert ClassifierChain.load(spark, str(tmp_path)) == chain


def test_chain_fit_without_labels_rejects_nothing(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    untrained_chain = fit_chain(
        docs, make_df(spark, LABEL_SCHEMA, []), ["insult", "threat"]
    )
    assert untrained_chain.reject(docs, ["insult", "threat"]).count() == 2
    assert untrained_chain.score(documents(spark, [])).count() == 0


def test_fit_logistic_minimizes_regularized_loss():
    features = np.column_stack(
        [np.ones(900), np.random.default_rng(0).normal(size=(900, 5))]
    ).astype(np.float32)
    for labels in (features[:, 1] > 1, features[:, 1] + 2 * np.sin(np.arange(900)) > 1):
        blocks = [
            SparseRows(np.full(300, 6), np.tile(np.arange(6), 300), part.ravel())
            for part in np.split(features, 3)
        ]
        weights = fit_logistic(blocks, labels.astype(int), 6, cost=2)
        negative_loss_gradient = (
            2 * (labels - 1 / (1 + np.exp(-features @ weights))) @ features
        )
        assert negative_loss_gradient == pytest.approx([0, *weights[1:]], abs=0.01)


def test_held_out_recall_and_precision(spark):
    data_dir = sample_dir("sf0.1")
    docs = load(spark, data_dir, "documents")
    is_held_out = col("doc_id") % 4 == 0
    scores_df = queries.toxicity_model(docs.where(~is_held_out), data_dir).score(
        docs.where(is_held_out)
    )
    predictions_df = scores_df.select(
        "doc_id", (col("toxic") >= queries.TOXIC_THRESHOLD).alias("flagged")
    )
    outcomes = (
        predictions_df.join(load(spark, data_dir, "labels"), "doc_id")
        .select("flagged", "toxic")
        .collect()
    )
    true_positives = sum(flagged and toxic for flagged, toxic in outcomes)
    assert true_positives / sum(toxic for _, toxic in outcomes) > 0.93
    assert true_positives / sum(flagged for flagged, _ in outcomes) > 0.95


def test_classifier_selects_all_informative_features(spark):
    # Synthetic toxic text with a vocabulary of 1,500 words.
    toxic_suffixes = [
        "".join(f" {word}grr" for word in range(group, 3000, 4)) * (group % 2)
        for group in range(4)
    ]
    rows = [
        (doc_id, prose(doc_id, 20) + toxic_suffixes[doc_id % 4])
        for doc_id in range(120)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2, 0) for doc_id in range(120)]
    )
    (classifier,) = fit_chain(documents(spark, rows), labels_df, ["insult"]).links
    assert all(classifier.weights[f"{word}grr."] > 0 for word in range(1, 3000, 2))


def test_chain_matches_reference_trained_on_out_of_fold_probabilities(spark):
    rng, n_docs = np.random.default_rng(0), 600
    has_word = rng.random((n_docs, 2)) < 0.5
    insult = has_word[:, 0] ^ (rng.random(n_docs) < 0.15)
    threat = (insult & has_word[:, 1]) ^ (rng.random(n_docs) < 0.1)
    # Synthetic words; equal-length texts keep feature selection simple in the reference implementation.
    texts = [
        " ".join(["grr" if a else "hum", "pow" if b else "tap"]) for a, b in has_word
    ]
    docs = documents(spark, [*enumerate(texts)])
    labels_df = make_df(
        spark, LABEL_SCHEMA, zip(range(n_docs), insult.astype(int), threat.astype(int))
    )
    chain = fit_chain(docs, labels_df, ["insult", "threat"])
    folds = np.array(
        docs.orderBy("doc_id").select(pmod(F.hash("doc_id"), lit(3))).collect()
    ).ravel()

    def fit_predict(classifier, upstream_probs, labels, is_train):
        _, row_indices, feature_indices, values = count_features(
            pa.array(texts), list(classifier.weights)
        )
        x = np.column_stack(
            [
                np.zeros((n_docs, len(classifier.weights))),
                *upstream_probs,
                np.ones(n_docs),
            ]
        )
        x[row_indices, feature_indices] = values
        weights = np.zeros(len(x.T))
        penalty = np.diag([0.1] * (len(x.T) - 1) + [0])
        x_train = x[is_train]
        for _ in range(25):
            probs = 1 / (1 + np.exp(-x_train @ weights))
            gradient = x_train.T @ (probs - labels[is_train]) + penalty @ weights
            weights -= np.linalg.solve(
                x_train.T * (probs * (1 - probs)) @ x_train + penalty, gradient
            )
        return 1 / (1 + np.exp(-x @ weights)), weights

    oof_probs = np.choose(
        folds,
        [
            fit_predict(chain.links[0], [], insult, folds != fold)[0]
            for fold in range(3)
        ],
    )
    in_sample_probs, _ = fit_predict(chain.links[0], [], insult, folds >= 0)
    chain_weights = [
        fit_predict(chain.links[1], [probs], threat, folds >= 0)[1][-2]
        for probs in (oof_probs, in_sample_probs)
    ]
    assert (
        chain_weights[0]
        == pytest.approx(chain.links[1].chain_weights[0], abs=0.01)
        != chain_weights[1]
    )


def test_job_scores_every_document(spark):
    data_dir = sample_dir("sf0.01")
    predictions = dict(
        queries.toxicity_scores(spark, data_dir).select("doc_id", "is_toxic").collect()
    )
    assert sorted(predictions) == sorted(
        doc["doc_id"] for doc in read_rows(data_dir, "documents")
    )
    assert (
        np.mean(
            [
                predictions[label["doc_id"]] == label["toxic"]
                for label in read_rows(data_dir, "labels")
            ]
        )
        > 0.95
    )
