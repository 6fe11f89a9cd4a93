from datetime import date

import pytest

from lapsecast.config import load_config, parse_config, parse_splits
from lapsecast.models.grid import default_grid, expand_grid
from lapsecast.operators.splits import SET_KEY, assign_splits
from lapsecast.operators.transforms import (
    bin_by_width,
    fill_with_mean,
    fill_with_median,
    standardize,
)
from tests.support import make_df, to_sorted_tuples

JANUARY = {"start": "01/01/2000", "end": "01/31/2000"}
MARCH = {"start": "2000-03-01", "end": date(2000, 3, 31)}
SPLIT = {"train": JANUARY, "test": MARCH}
VALID_CONFIG = {
    "name": "run",
    "models": {"tree": None},
    "split_column": "issued",
    "splits": [SPLIT],
}


def test_grids_expand_to_named_models():
    specs = expand_grid(
        {
            "LogisticRegression": {"C": [0.1, 1], "penalty": ["l1"], "n_jobs": -1},
            "tree": None,
        }
    )
    names = [spec.name for spec in specs]
    assert names == [
        "LogisticRegression-C0.1-penaltyl1",
        "LogisticRegression-C1-penaltyl1",
        "tree",
    ]
    assert (specs[0].family, specs[0]["C"], specs[2]["max_depth"]) == (
        "logistic",
        0.1,
        None,
    )


def test_default_grid_contains_expected_models():
    names = {spec.name for spec in default_grid()}
    assert len(names) == 22
    assert {
        "log-reg-l1-c0.001",
        "knn-k50",
        "boost-alpha2.0",
        "bagging-sample-frac1.0",
        "random-forest",
    } < names


@pytest.mark.parametrize("name, models", [("stump", 1), ("selection", 45)])
def test_bundled_configs_load(name, models):
    config = load_config(name)
    assert (len(config.models), len(config.splits)) == (models, 6)
    assert config.splits[0].name == "exists as of 12/31/2012"


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"nmae": "x"}, "unknown settings: nmae"),
        ({"models": None}, "missing settings: models"),
        ({"models": {"perceptron": {}}}, "unknown model family"),
        ({"models": {"tree": {"depth": [1]}}}, "no parameter 'depth'"),
        ({"models": {"tree": {"criterion": ["mse"]}}}, "criterion must be one of"),
        ({"models": {"forest": {"max_features": "half"}}}, "max_features must be"),
        ({"models": {"svm": {"C": [0]}}}, "C must be a positive number"),
        ({"features": ["not_renewed_2yrs"]}, "the target cannot be a feature"),
        ({"split_column": None}, "splits need a split_column"),
        ({"splits": [{"train": JANUARY}]}, "a train range, a test range"),
        (
            {"splits": [{"train": {"start": 2010, "end": 2009}, "test": {}}]},
            "no range from 2010 to 2009",
        ),
        ({"generators": ["weather"]}, "generators must be among"),
        ({"rank_at_bp": 3}, "rank_at_bp must be one of k_bp"),
    ],
)
def test_invalid_config_raises_descriptive_error(change, complaint):
    parse_config(VALID_CONFIG)
    with pytest.raises(ValueError, match=complaint):
        parse_config({**VALID_CONFIG, **change})


@pytest.mark.parametrize(
    "fill, in_overlap", [(fill_with_mean, 12.0), (fill_with_median, 4.0)]
)
def test_overlapping_sets_are_imputed_independently(spark, fill, in_overlap):
    splits = parse_splits(
        [
            {"name": "initial", "train": JANUARY, "test": MARCH},
            {"train": JANUARY, "test": {}},
        ]
    )
    assert [split.name for split in splits] == ["initial", "split 1"]
    dates = [
        date(2000, 1, 1),
        date(2000, 1, 2),
        date(2000, 1, 31),
        date(2000, 2, 1),
        date(2000, 3, 31),
    ]
    df = make_df(
        spark,
        "id int, day date, x double",
        zip(range(5), dates, [2, 4, None, 30, float("nan")]),
    )
    imputed_df = fill(assign_splits(df, "day", splits), ["x"], by=SET_KEY)
    assert to_sorted_tuples(imputed_df.where("id IN (2, 4)").drop("day")) == [
        (1, "test", 4, None),
        (1, "train", 2, 3.0),
        (2, "test", 2, in_overlap),
        (2, "test", 4, in_overlap),
        (2, "train", 2, 3.0),
    ]


def test_standardize_replaces_values_with_group_z_scores(spark):
    df = make_df(
        spark,
        "g int, x double",
        [(1, 1.0), (1, 3.0), (1, None), (2, 0.1), (2, 0.1), (2, 0.1)],
    )
    assert to_sorted_tuples(standardize(df, ["x"], by=["g"])) == [
        (1, None),
        (1, -1),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 0),
    ]


def test_fixed_width_bins_are_right_closed(spark):
    values = [0.0, 0.1, 0.15, 3 * 0.1, 0.45]
    binned_df = bin_by_width(
        make_df(spark, "at int, x double", enumerate(values)), "x", 0.1
    )
    assert [bin_number for _, bin_number in to_sorted_tuples(binned_df.drop("x"))] == [
        None,
        1,
        2,
        3,
        None,
    ]
