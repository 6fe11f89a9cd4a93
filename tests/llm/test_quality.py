import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lapsecast.llm.quality import QualityRules, evaluate_quality
from lapsecast.llm.queries import quality_verdicts
from lapsecast.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    chi_square_cdf,
)
from tests.llm.samples import documents, sort_rows_null_safe, make_edge_case_rows, prose
from tests.support import make_df, read_rows, sample_dir, spark_settings

SCHEMA = "doc_id bigint, text string, lang string, source string"
BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def fitted(spark, groups, **params):
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    estimator = RobustCovariance(len(rows[0][1]), **params)
    points_df = make_df(spark, "group string, point array<double>", rows).repartition(3)
    return {row.group: row for row in estimator.fit(points_df).collect()}


def estimate(points, consistency_factor=1.0):
    return points.mean(axis=0), consistency_factor * np.cov(
        points.T, bias=True
    ) + np.eye(points.shape[1])


def squared_distances(points, center, covariance):
    return np.einsum(
        "ij,jk,ik->i", points - center, np.linalg.inv(covariance), points - center
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(prob, dof)
        for prob, dof in [(0.95, 1), (0.975, 2), (0.999, 7)]
    ]
    assert quantiles == pytest.approx([3.841, 7.378, 24.322], abs=1e-3)


def test_fit_finds_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(0)
    groups = {
        name: np.vstack([rng.normal(0, 9, (9, 2)), rng.normal(70, 20, (3, 2))])
        for name in "abcdef"
    }
    for name, row in fitted(spark, groups, tolerance=1e-9).items():
        subsets = (
            groups[name][list(indices)] for indices in combinations(range(12), 9)
        )
        assert row.raw_log_det == pytest.approx(
            min(np.linalg.slogdet(estimate(subset)[1])[1] for subset in subsets)
        )


def test_multi_block_fit_matches_reference_c_steps_and_is_robust_to_20_percent_outliers(
    spark,
):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[400, 300, 0], [300, 400, 0], [0, 0, 100]])
    clean_points = rng.multivariate_normal([50, 0, -20], true_covariance, 8000)
    points = np.vstack([clean_points, rng.normal([110, -60, 0], 4, (2000, 3))])
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = fitted(
            spark,
            {"hot": points, "same": np.ones((40, 3))},
            tolerance=1e-4,
            block_points=500,
        )

    subset = points[:8000]
    for _ in range(30):
        subset = points[np.argsort(squared_distances(points, *estimate(subset)))[:7500]]
    raw_factor, final_factor = (
        prob / chi_square_cdf(chi_square_quantile(prob, 3), 5) for prob in (0.75, 0.975)
    )
    inliers = points[
        squared_distances(points, *estimate(subset, raw_factor))
        <= chi_square_quantile(0.975, 3)
    ]
    center, covariance = estimate(inliers, final_factor)
    whitening = np.reshape(actual["hot"].whitening, (3, 3))
    assert actual["hot"].raw_log_det == pytest.approx(
        np.linalg.slogdet(estimate(subset)[1])[1], abs=1e-3
    )
    assert np.allclose(actual["hot"].center, center, atol=0.05) and np.allclose(
        center, [50, 0, -20], atol=1
    )
    assert np.allclose(np.linalg.inv(whitening.T @ whitening), covariance, atol=1.5)
    assert (actual["hot"].points, actual["same"].center, actual["same"].spread) == (
        10_000,
        [1] * 3,
        [1] * 3,
    )


def test_squared_distance_matches_mahalanobis(spark):
    covariance = np.array([[4.0, 1.5], [1.5, 2.0]])
    point = np.array([[3.0, -1.0]])
    values = point[0], [1.0, 1.0], np.linalg.inv(np.linalg.cholesky(covariance)).ravel()
    df = make_df(
        spark,
        "point array<double>, center array<double>, whitening array<double>",
        [map(list, values)],
    )
    actual = df.select(RobustCovariance(2).squared_distance(col("point"))).first()
    assert actual == pytest.approx(squared_distances(point, 1, covariance))


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    rng, fragments = random.Random(0), [
        "a",
        "A",
        "b",
        "#é|",
        "😀<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\u00a0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(300)
    ]
    rows += (
        [(300 + size, "a b " * size + "c") for size in range(8)]
        + [(310, prose(0, 400, 3))]
        + make_edge_case_rows()
    )
    rows_with_metadata = [
        (*row, rng.choice(["en", None]), rng.choice(["web", "", None])) for row in rows
    ]
    conflicting_columns = dict.fromkeys(
        ["n_words", "kept", "point", "group", "circles", "distance"], lit("extra")
    )
    results = evaluate_quality(
        documents(spark, rows_with_metadata, SCHEMA).withColumns(conflicting_columns)
    ).collect()
    expected = [expected_base_metrics(*row) for row in rows]
    assert sort_rows_null_safe(
        [row[name] for name in BASE_METRIC_COLUMNS] for row in results
    ) == sort_rows_null_safe(expected)
    assert not any(
        row.kept or row.distance is not None for row in results if row.base_failed
    )


def test_detects_outliers_within_peer_groups(spark):
    def make_table_text(seed):
        return prose(seed, 100 + seed % 150).replace(" ", " | ")

    rows = [
        (doc_id, prose(doc_id, 100 + doc_id), "en", "news") for doc_id in range(100)
    ]
    rows += [
        (doc_id, make_table_text(doc_id), "en", "news") for doc_id in range(100, 120)
    ]
    rows += [
        (doc_id, make_table_text(doc_id), "de", "tables") for doc_id in range(200, 260)
    ]
    rows += [
        (260, prose(260, 150), "de", "tables"),
        (261, prose(261, 150).upper(), "en", "news"),
    ]
    rows += [
        (300, prose(300, 150), "en", None),
        (301, make_table_text(301), "en", "rare"),
    ]
    rows.append((302, prose(302, 50_000), "en", "news"))
    # Duplicates must not define the source's baseline, even when they outnumber all its other documents.
    rows += [
        (doc_id, make_table_text(100), "en", "news") for doc_id in range(1000, 1600)
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(documents(spark, rows, SCHEMA)).collect()
    }
    assert {doc_id for doc_id, row in results.items() if row.kept} == {
        *range(100),
        *range(200, 260),
        300,
        302,
    }
    assert [results[doc_id].peers for doc_id in (0, 200, 301)] == [
        '["en","news"]',
        '["de","tables"]',
        '["en"]',
    ]
    assert [results[doc_id].oddest_statistic for doc_id in (100, 261)] == [
        "symbols",
        "capitals",
    ]


def test_skips_outlier_detection_for_small_groups_and_handles_empty_input(spark):
    rows = [
        (1, prose(1, 50), "en", "a"),
        (2, prose(2, 50).replace(" ", " ### "), "en", "a"),
        (3, "short", None, None),
    ]
    result_df = evaluate_quality(
        documents(spark, rows, SCHEMA), QualityRules(peer_columns=())
    )
    expected = [(1, True, None), (2, True, None), (3, False, None)]
    assert (
        sort_rows_null_safe(result_df.select("doc_id", "kept", "distance")) == expected
    )
    assert evaluate_quality(documents(spark, [], SCHEMA)).collect() == []


def test_quality_verdicts_match_unseen_labels(spark):
    data_dir = sample_dir("sf0.1")
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()}
    expected = [
        expected_base_metrics(doc["doc_id"], doc["text"])
        for doc in read_rows(data_dir, "documents")
    ]
    assert sort_rows_null_safe(
        [row[name] for name in BASE_METRIC_COLUMNS] for row in verdicts.values()
    ) == sort_rows_null_safe(expected)
    labeled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labeled_verdicts
                if quality == 1 and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labeled_verdicts
                if quality == 0 and not row.base_failed
            ]
        )
        < 0.05
    )
