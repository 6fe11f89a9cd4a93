"""Expand hyperparameter grids into named model specs."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import Any

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# Parameters and defaults for each model family, using scikit-learn names.
_GROWTH_DEFAULTS = {"max_bins": 64, "min_samples_leaf": 1}
_TREE_DEFAULTS = {
    "criterion": "gini",
    "max_depth": None,
    "max_features": None,
    **_GROWTH_DEFAULTS,
}
FAMILIES: dict[str, dict[str, Any]] = {
    "logistic": {"C": 1.0, "penalty": "l2", "max_iter": 100, "ddof": 1},
    "svm": {"C": 1.0, "penalty": "l2", "loss": "hinge", "max_iter": 100, "ddof": 1},
    "knn": {"n_neighbors": 5, "weights": "uniform", "metric": "euclidean"},
    "tree": _TREE_DEFAULTS,
    "forest": {
        **_TREE_DEFAULTS,
        "n_estimators": 10,
        "max_features": "sqrt",
        "max_samples": 1.0,
    },
    "bagging": {**_TREE_DEFAULTS, "n_estimators": 10, "max_samples": 1.0},
    "boosting": {
        "n_estimators": 100,
        "max_depth": 3,
        "learning_rate": 0.1,
        **_GROWTH_DEFAULTS,
    },
    "adaboost": {"n_estimators": 50, "learning_rate": 1.0},
}

# scikit-learn class names accepted as aliases for the family names.
ALIASES = {
    "LogisticRegression": "logistic",
    "LinearSVC": "svm",
    "KNeighborsClassifier": "knn",
    "DecisionTreeClassifier": "tree",
    "RandomForestClassifier": "forest",
    "BaggingClassifier": "bagging",
    "GradientBoostingClassifier": "boosting",
    "AdaBoostClassifier": "adaboost",
}

# Single-machine solver settings, accepted for compatibility with existing grids but ignored.
IGNORED_PARAMETERS = ("n_jobs", "verbose", "solver", "algorithm")

# Named rules for the number of features considered at each split.
MAX_FEATURES_RULES = {"sqrt": math.sqrt, "auto": math.sqrt, "log2": math.log2}

_PARAMETER_CHOICES = {
    "penalty": ("l1", "l2"),
    "ddof": (0, 1),
    "loss": ("hinge", "squared_hinge"),
    "weights": ("uniform", "distance"),
    "metric": ("euclidean", "minkowski"),
    "criterion": ("gini", "entropy"),
}
_POSITIVE_PARAMETERS = (
    "C",
    "max_iter",
    "n_neighbors",
    "n_estimators",
    "max_depth",
    "max_samples",
    "learning_rate",
    *_GROWTH_DEFAULTS,
)


@dataclass(frozen=True)
class ModelSpec:
    """A single model configuration, with a value for every parameter of its family."""

    name: str
    family: str
    parameters: Mapping[str, Any]

    def __getitem__(self, parameter: str) -> Any:
        return self.parameters[parameter]

    @property
    def trees(self) -> int:
        """The number of estimators in an ensemble, or 1 for any other model."""
        return self.parameters.get("n_estimators", 1)

    @property
    def depth_limit(self) -> int | None:
        """The effective maximum tree depth, or None if the family has no ``max_depth`` parameter."""
        return (
            min(self["max_depth"] or MAX_DEPTH, MAX_DEPTH)
            if "max_depth" in self.parameters
            else None
        )


def model(name: str, family: str, **parameters: Any) -> ModelSpec:
    """Build a model spec, rejecting unknown families, unknown parameters and invalid values before fitting."""
    family = ALIASES.get(family, family)
    if family not in FAMILIES:
        raise ValueError(
            f"{name}: unknown model family; choose from {', '.join(FAMILIES)}"
        )
    values = {"random_state": 0, **FAMILIES[family]}
    for key, value in parameters.items():
        if key in IGNORED_PARAMETERS:
            continue
        if key not in values:
            raise ValueError(f"{name}: {family} has no parameter {key!r}")
        if key in _PARAMETER_CHOICES and value not in _PARAMETER_CHOICES[key]:
            raise ValueError(
                f"{name}: {key} must be one of {', '.join(map(str, _PARAMETER_CHOICES[key]))}"
            )
        is_unlimited = key == "max_depth" and value is None
        if (
            key in _POSITIVE_PARAMETERS
            and not is_unlimited
            and not (isinstance(value, (int, float)) and value > 0)
        ):
            raise ValueError(f"{name}: {key} must be a positive number")
        if key == "max_samples" and value > 1:
            raise ValueError(f"{name}: max_samples is a share of the rows, at most 1")
        if (
            key == "max_features"
            and isinstance(value, str)
            and value not in MAX_FEATURES_RULES
        ):
            raise ValueError(
                f"{name}: max_features must be a number or one of {', '.join(MAX_FEATURES_RULES)}"
            )
        values[key] = value
    return ModelSpec(name, family, values)


def expand_grid(grid: Mapping[str, Mapping[str, Any] | None]) -> list[ModelSpec]:
    """Return one spec per parameter combination in each family, named like ``logistic-C0.1-penaltyl1``.

    A scalar value applies to all of the family's models and is omitted from their names.
    """
    specs = {}
    for family, settings in grid.items():
        param_grid = {
            key: values
            for key, values in (settings or {}).items()
            if isinstance(values, (list, tuple))
        }
        for combination in product(*param_grid.values()):
            params = dict(zip(param_grid, combination))
            name = family + "".join(f"-{key}{value}" for key, value in params.items())
            specs[name] = model(name, family, **{**(settings or {}), **params})
    return list(specs.values())


def default_grid() -> list[ModelSpec]:
    """Return the 22 default model specs, intended as a baseline for a new dataset."""
    # (name pattern, family, parameter grid) for each group of default models.
    defaults = (
        (
            "log-reg-{penalty}-c{C}",
            "logistic",
            {"C": [0.001, 0.1, 1, 10, 100], "penalty": ["l1", "l2"]},
        ),
        ("knn-k{n_neighbors}", "knn", {"n_neighbors": [10, 50, 100]}),
        ("decision-tree-{criterion}", "tree", {"criterion": ["gini", "entropy"]}),
        ("boost-alpha{learning_rate}", "boosting", {"learning_rate": [0.1, 0.5, 2.0]}),
        (
            "bagging-sample-frac{max_samples}",
            "bagging",
            {"max_samples": [0.1, 0.5, 1.0]},
        ),
        ("random-forest", "forest", {}),
    )
    return [
        ModelSpec(pattern.format_map(spec.parameters), family, spec.parameters)
        for pattern, family, param_grid in defaults
        for spec in expand_grid({family: param_grid})
    ]
