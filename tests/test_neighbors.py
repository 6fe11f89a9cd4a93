import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsecast.models.grid import expand_grid
from lapsecast.models.nearest import neighbor_vote
from lapsecast.models.training import fit_grid, score_grid
from lapsecast.operators import block_directory, neighbors
from lapsecast.operators.neighbors import nearest_neighbors
from lapsecast.plans.classifiers import nearest_neighbors_approx
from lapsecast.sources.schemas import LABEL, SAVED_FEATURE_COLUMNS
from tests.support import make_df, sample_dir


def search(spark, queries, train, k, **options):
    train_rows = [(point, i, i % 2) for i, point in enumerate(train.tolist())]
    neighbors_df = nearest_neighbors(
        make_df(spark, "id int, point array<double>", enumerate(queries.tolist())),
        make_df(
            spark,
            "point array<double>, neighbor_id bigint, neighbor_label int",
            train_rows,
        ),
        k,
        **options,
    )
    return [
        [neighbor.neighbor_id for neighbor in nearest]
        for _, nearest in sorted(neighbors_df.collect())
    ]


def pairwise_distances(queries, train):
    return np.sqrt(((queries[:, None] - train) ** 2).sum(axis=2))


def brute_force_neighbors(queries, train, k):
    return np.argsort(pairwise_distances(queries, train), axis=1, kind="stable")[
        :, :k
    ].tolist()


@pytest.mark.parametrize("block_rows", [50_000, 200, 20])
def test_exact_search_with_ties_duplicates_and_outliers(spark, block_rows):
    rng = np.random.default_rng(0)
    lattice = rng.integers(0, 12, (1000, 3)) * [1, 1, 50] + 1e9
    train = np.vstack(
        [lattice, np.tile(lattice[0], (500, 1)), [[0, 0, 0], [3e12, 0, 1]]]
    )
    queries = np.vstack(
        [
            lattice[:150],
            lattice[:50] + 0.5,
            np.tile(lattice[0], (80, 1)),
            [[-5, 1, 1e9]],
        ]
    )
    assert search(
        spark, queries, train, 30, block_rows=block_rows
    ) == brute_force_neighbors(queries, train, 30)


def test_exact_search_in_high_dimensions(spark):
    points = np.random.default_rng(1).normal(size=(700, 40))
    assert search(
        spark, points[:100], points[100:], 5, block_rows=150
    ) == brute_force_neighbors(points[:100], points[100:], 5)


def test_block_size_is_bounded_for_wide_feature_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_MAX_VALUES_IN_MEMORY", 40 * 5000)
    points = np.random.default_rng(3).normal(size=(410, 5000))
    train = make_df(
        spark,
        "neighbor_id bigint, point array<double>",
        enumerate(points[10:].tolist()),
    )
    blocks, _ = block_directory.partition_into_blocks(train, 400, 5000, 40)
    assert blocks.groupBy("_block").count().agg(F.max("count")).first()[0] <= 80
    assert search(spark, points[:10], points[10:], 3) == brute_force_neighbors(
        points[:10], points[10:], 3
    )


def test_multilevel_directory_is_exact_and_not_collected_to_driver(spark, monkeypatch):
    points = np.random.default_rng(4).integers(0, 30, (3100, 3)).astype(float)
    collected, df_class = [], type(spark.range(1))
    monkeypatch.setattr(block_directory, "FANOUT", 6)
    for action in ("collect", "toArrow"):
        original = getattr(df_class, action)
        monkeypatch.setattr(
            df_class,
            action,
            lambda df, fetch=original: collected.append(fetch(df)) or collected[-1],
        )
    train = make_df(
        spark,
        "neighbor_id bigint, point array<double>",
        enumerate(points[100:].tolist()),
    )
    blocks, directory = block_directory.partition_into_blocks(train, 3000, 3, 100)
    assert (
        len(directory.levels) == 2
        and blocks.groupBy("_block").count().agg(F.max("count")).first()[0] <= 150
    )
    assert search(
        spark, points[:100], points[100:], 7, block_rows=100
    ) == brute_force_neighbors(points[:100], points[100:], 7)
    assert max(map(len, collected[:-1])) == 1


def test_knn_with_high_cardinality_sparse_features_matches_brute_force(spark):
    rng, num_rows = np.random.default_rng(5), 5200
    x = rng.normal(size=num_rows)
    labels = rng.integers(0, 2, num_rows)
    flags = np.column_stack(
        [np.arange(num_rows) % 5000, 5000 + rng.integers(0, 4, num_rows)]
    )
    names = [[f"city={city}", f"area={area}"] for city, area in flags]
    df = make_df(
        spark,
        "id int, x double, names array<string>, y int",
        zip(range(num_rows), x, names, labels),
    )
    fits = fit_grid(
        df.where("id < 5000"),
        expand_grid({"knn": {"weights": "distance"}}),
        ["x", "names"],
        "y",
        ["id"],
    )
    scores = [
        score
        for _, _, score in sorted(
            score_grid(fits, df.where("id >= 5000"), ["id"]).collect()
        )
    ]

    distances = np.sqrt(
        (x[5000:, None] - x[:5000]) ** 2
        + 2 * (flags[5000:, None] != flags[:5000]).sum(axis=2)
    )
    nearest = np.argsort(distances, axis=1)[:, :5]
    assert len(fits[0].classifier.encoder.input_names) == 5005
    assert np.allclose(
        scores,
        np.average(
            labels[nearest],
            axis=1,
            weights=1 / np.take_along_axis(distances, nearest, 1),
        ),
    )


def test_indicator_features_contribute_to_distance_across_blocks(spark):
    rng = np.random.default_rng(6)
    points = np.column_stack(
        [rng.integers(0, 6, (900, 2)), rng.random((900, 40)) < 0.06]
    ).astype(float)
    rows = [
        (i - 100, point[:2].tolist(), np.flatnonzero(point[2:]).tolist(), 0)
        for i, point in enumerate(points)
    ]
    rows = make_df(
        spark,
        "neighbor_id bigint, point array<double>, flags array<int>, neighbor_label int",
        rows,
    )
    queries = rows.where("neighbor_id < 0").selectExpr(
        "neighbor_id AS id", "point", "flags"
    )
    actual = sorted(
        nearest_neighbors(
            queries, rows.where("neighbor_id >= 0"), 6, block_rows=100
        ).collect()
    )
    assert [
        [neighbor.neighbor_id for neighbor in row.neighbors] for row in actual
    ] == brute_force_neighbors(points[:100], points[100:], 6)


def test_fewer_train_rows_than_neighbors(spark):
    assert search(spark, np.array([[5.0]]), np.array([[0.0], [4.0]]), 10) == [[1, 0]]
    assert search(spark, np.array([[5.0]]), np.empty((0, 1)), 10) == []


def test_approximate_search_across_blocks_has_high_recall(spark):
    points = np.random.default_rng(2).normal(size=(6300, 6))
    actual = search(
        spark, points[:300], points[300:], 10, thoroughness=0.6, block_rows=400
    )
    assert all(len(set(ids)) == 10 for ids in actual)
    assert (
        np.mean(
            [
                len({*a} & {*b})
                for a, b in zip(
                    actual, brute_force_neighbors(points[:300], points[300:], 10)
                )
            ]
        )
        >= 9.5
    )


def test_approximate_neighbors_report_exact_distances(spark):
    pdf = (
        pd.read_parquet(f"{sample_dir('sf0.01')}/saved_features.parquet")
        .dropna()
        .set_index("row_id")
    )
    features = pdf[list(SAVED_FEATURE_COLUMNS)]
    train = features[pdf.panel_year <= 2013]
    test = features[pdf.panel_year == 2015]
    train_std = train.std(ddof=0)
    exact_distances = pairwise_distances(
        (test / train_std).to_numpy(), (train / train_std).to_numpy()
    )

    pairs = nearest_neighbors_approx(spark, sample_dir("sf0.01")).toArrow().to_pandas()
    query_idx = test.index.get_indexer(pairs.row_id)
    neighbor_idx = train.index.get_indexer(pairs.neighbor_id)
    assert len(pairs) == 10 * len(test)
    assert np.allclose(
        pairs.distance, exact_distances[query_idx, neighbor_idx], rtol=1e-9
    )
    assert (
        pairs.neighbor_label.to_numpy() == pdf.loc[pairs.neighbor_id, LABEL].to_numpy()
    ).all()
    assert (
        pairs.distance <= np.sort(exact_distances)[query_idx, 9] + 1e-9
    ).mean() >= 0.95


def test_uniform_and_distance_weighted_voting(spark):
    neighbor_lists = [[(1.0, 1), (3.0, 0)], [(0.0, 0), (0.0, 1), (0.1, 1)]]
    df = make_df(
        spark,
        "at int, found array<struct<distance double, neighbor_label int>>",
        enumerate(neighbor_lists),
    )
    votes = df.orderBy("at").select(
        neighbor_vote(col("found")), neighbor_vote(col("found"), "distance")
    )
    assert np.allclose(votes.collect(), [(0.5, 0.75), (2 / 3, 0.5)])


@pytest.mark.parametrize("features", [["x", "z"], ["x", "z", "names"]])
def test_knn_matches_brute_force_with_multiple_training_blocks(
    spark, monkeypatch, features
):
    monkeypatch.setattr(neighbors, "_MAX_VALUES_IN_MEMORY", 2 * 100)
    points, labels = np.random.default_rng(5).normal(size=(300, 2)), np.arange(300) % 2
    rows = [
        (i, x, z, [f"city={i % 3}"], i % 2) for i, (x, z) in enumerate(points.tolist())
    ]
    df = make_df(spark, "id int, x double, z double, names array<string>, y int", rows)
    fits = fit_grid(df, expand_grid({"knn": {"n_neighbors": 7}}), features, "y", ["id"])
    if "names" in features:
        points = np.column_stack([points, np.eye(3)[np.arange(300) % 3]])
    scores = [row.score for row in sorted(score_grid(fits, df, ["id"]).collect())]
    assert scores == pytest.approx(
        labels[brute_force_neighbors(points, points, 7)].mean(axis=1)
    )
