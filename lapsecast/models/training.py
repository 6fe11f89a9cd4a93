"""Train a grid of models on one training set and score a test set with all of them."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from lapsecast.models.base import ModelFitError, Model
from lapsecast.models.bins import binned_set
from lapsecast.models.boosted_blocks import should_boost_in_blocks
from lapsecast.models.boosting import fit_adaboost, fit_gradient_boosting
from lapsecast.models.branches import MANY_TREES_THRESHOLD, should_grow_in_branches
from lapsecast.models.classifier import Classifier
from lapsecast.models.forest_parts import plan_sub_forests, stored_part
from lapsecast.models.forests import assemble_forest
from lapsecast.models.grid import ModelSpec
from lapsecast.models.linear import can_share_passes, fit_linear, fit_together
from lapsecast.models.nearest import fit_neighbors
from lapsecast.models.pool import Job, run_jobs
from lapsecast.models.stumps import value_counts
from lapsecast.models.trees import (
    driver_bytes,
    fit_tree,
    is_plain_stump,
    check_tree_trainable,
)
from lapsecast.models.vectors import TrainingSet, build_training_set
from lapsecast.operators.joins import union_by_name
from lapsecast.operators.transforms import is_complete
from lapsecast.sources.workspace import new_scoped_temp_path

log = logging.getLogger(__name__)

FIT_SCHEMA = "model_name string, train_rows bigint, train_positives bigint, depth_limit int, status string, reason string"

_TRAINERS = {
    "logistic": fit_linear,
    "svm": fit_linear,
    "knn": fit_neighbors,
    "tree": fit_tree,
    "forest": assemble_forest,
    "bagging": assemble_forest,
    "boosting": fit_gradient_boosting,
    "adaboost": fit_adaboost,
}


@dataclass(frozen=True)
class FitResult:
    """Result of fitting one model in a grid: the classifier, or the reason it was skipped."""

    spec: ModelSpec
    train_rows: int
    train_positives: int
    classifier: Classifier | None = None
    reason: str | None = None

    @property
    def saw_both_classes(self) -> bool:
        return 0 < self.train_positives < self.train_rows

    def describe(self) -> dict[str, Any]:
        """Return the result as a row matching :data:`FIT_SCHEMA`."""
        return {
            "model_name": self.spec.name,
            "train_rows": self.train_rows,
            "train_positives": self.train_positives,
            "depth_limit": self.spec.depth_limit,
            "status": "fitted" if self.classifier else "skipped",
            "reason": self.reason,
        }


def drop_incomplete_rows(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Keep only rows with no missing features and a label of 0 or 1."""
    return rows.where(is_complete(rows, features) & col(label).isin(0, 1))


def fit_grid(
    train: DataFrame,
    specs: Sequence[ModelSpec],
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
) -> list[FitResult]:
    """Fit every model on the complete training rows, which are identified by ``keys``.

    Models are fitted concurrently on one checkpointed copy of the data. A model that cannot be fitted is
    recorded as skipped. Trees and k-NN models can be fitted on a single class, in which case they predict
    a constant score.
    """
    data = build_training_set(
        drop_incomplete_rows(train, features, label),
        features,
        label,
        keys,
        requires_feature_vectors(specs),
    )
    return run_jobs(train.sparkSession, build_fit_jobs(data, specs))


def requires_feature_vectors(specs: Iterable[ModelSpec]) -> bool:
    """Return whether any of the models trains on encoded feature vectors."""
    return not all(map(is_plain_stump, specs))


def build_fit_jobs(
    data: TrainingSet,
    specs: Sequence[ModelSpec],
    on_complete: Callable[[FitResult], Any] = lambda result: result,
    grid: Sequence[ModelSpec] | None = None,
) -> list[Job]:
    """Build one job per model. Each job returns the result of calling ``on_complete`` on its :class:`FitResult`.

    Work shared by several models runs as a separate upstream job: training a sub-forest, counting values for all
    stumps, or fitting the linear models in shared passes. If ``specs`` are the remaining models of a ``grid``,
    sub-forests are planned from the full grid.
    """
    plans_by_model = plan_sub_forests(
        ensembles := _get_incremental_tree_specs(data, grid or specs), data
    )
    large_forest_parts = {
        plan.name
        for spec in ensembles
        if spec.trees >= MANY_TREES_THRESHOLD
        for plan in plans_by_model[spec.name]
    }
    parts_dir = f"{data.home or new_scoped_temp_path(data.rows.sparkSession, 'forests')}/forest_parts/{data.name}"

    def build_job(spec: ModelSpec, func: Callable[[], Any]) -> Job:
        return Job(
            func, cost=_estimate_passes(spec), driver_bytes=driver_bytes(data, spec)
        )

    @cache
    def get_binning_job(max_bins: int) -> Job:
        return Job(partial(binned_set, data, max_bins), cost=math.inf)

    def build_sub_forest_job(plan: ModelSpec) -> Job:
        fit_part = partial(
            stored_part,
            data,
            plan,
            parts_dir,
            among_many=plan.name in large_forest_parts,
        )
        if plan.name in large_forest_parts or should_grow_in_branches(data, plan):
            return Job(
                fit_part, [get_binning_job(plan["max_bins"])], _estimate_passes(plan)
            )
        return build_job(plan, fit_part)

    def run_fit(spec: ModelSpec, *shared: Any) -> Any:
        return on_complete(_fit_one(data, spec, shared))

    unique_plans = {
        plan.name: plan for plans in plans_by_model.values() for plan in plans
    }
    sub_forest_jobs = {
        name: build_sub_forest_job(plan) for name, plan in unique_plans.items()
    }
    dependencies = {
        name: [sub_forest_jobs[plan.name] for plan in plans]
        for name, plans in plans_by_model.items()
    }
    boosting_specs = [
        spec for spec in specs if _TRAINERS[spec.family] is fit_gradient_boosting
    ]
    is_large_grid = sum(spec.trees for spec in grid or specs) >= MANY_TREES_THRESHOLD
    dependencies |= {
        spec.name: [get_binning_job(spec["max_bins"])]
        for spec in boosting_specs
        if should_boost_in_blocks(data, spec, is_large_grid)
    }
    linear_specs = [
        spec
        for spec in specs
        if _TRAINERS[spec.family] is fit_linear and can_share_passes(data, spec)
    ]
    if linear_specs and data.has_both_classes:
        linear_job = build_job(
            max(linear_specs, key=_estimate_passes),
            partial(fit_together, data, linear_specs),
        )
        dependencies |= {spec.name: [linear_job] for spec in linear_specs}
    stump_specs = [
        spec
        for spec in specs
        if _TRAINERS[spec.family] is fit_tree and is_plain_stump(spec)
    ]
    if stump_specs and data.has_both_classes:
        value_counts_job = Job(partial(value_counts, data), cost=1)
        dependencies |= {spec.name: [value_counts_job] for spec in stump_specs}
    fit_calls = ((spec, partial(run_fit, spec)) for spec in specs)
    # Prioritize models whose dependencies are complete over starting more shared work.
    return [
        (
            Job(func, dependencies[spec.name], math.inf)
            if spec.name in dependencies
            else build_job(spec, func)
        )
        for spec, func in fit_calls
    ]


def _get_incremental_tree_specs(
    data: TrainingSet, specs: Sequence[ModelSpec]
) -> list[ModelSpec]:
    """Return trainable forest and bagging specs, plus non-stump trees that differ in depth or grow in branches."""
    ensembles = [spec for spec in specs if _TRAINERS[spec.family] is assemble_forest]
    trees = [
        spec
        for spec in specs
        if _TRAINERS[spec.family] is fit_tree and spec.depth_limit > 1
    ]
    has_multiple_depths = len({spec.depth_limit for spec in trees}) > 1
    incremental_trees = [
        spec
        for spec in trees
        if has_multiple_depths or should_grow_in_branches(data, spec)
    ]
    return [
        spec
        for spec in (*ensembles, *incremental_trees)
        if data.has_both_classes and not check_tree_trainable(data, spec)
    ]


def _estimate_passes(spec: ModelSpec) -> int:
    """Estimate the number of passes a fit makes over the training data."""
    return spec.parameters.get("max_iter") or spec.trees * (spec.depth_limit or 1)


def _fit_one(data: TrainingSet, spec: ModelSpec, shared: Sequence) -> FitResult:
    trainer = _TRAINERS[spec.family]
    if trainer in (fit_tree, assemble_forest):
        # An ensemble with no planned sub-forests falls back to the single-tree trainer.
        trainer = assemble_forest if shared and not is_plain_stump(spec) else fit_tree
    try:
        if not data.size:
            raise ModelFitError("there are no complete train rows")
        if not data.has_both_classes and trainer not in (fit_tree, fit_neighbors):
            raise ModelFitError("the train rows lack a class")
        return FitResult(
            spec,
            data.size,
            data.positives,
            Classifier(spec, data.encoder, trainer(data, spec, *shared)),
        )
    except ModelFitError as error:
        log.warning("skipping %s: %s", spec.name, error)
        return FitResult(spec, data.size, data.positives, reason=str(error))


def score_grid(
    results: Iterable[FitResult], rows: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Run :func:`score_classifiers` on the successfully fitted models from one :func:`fit_grid` call."""
    return score_classifiers(
        [result.classifier for result in results if result.classifier],
        rows,
        keep_columns,
    )


def score_classifiers(
    classifiers: Sequence[Classifier], rows: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``model_name``, ``keep_columns`` and ``score`` for each input row and classifier.

    All classifiers must come from the same training set. Models of the same type are scored in a single pass.
    """
    if not classifiers:
        return rows.select(
            lit("").alias("model_name"), *keep_columns, lit(0.0).alias("score")
        ).where(lit(False))
    return score_encoded(classifiers, classifiers[0].encoder.encode(rows), keep_columns)


def score_encoded(
    classifiers: Sequence[Classifier], rows: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`score_classifiers`, for rows that already have ``features`` from the classifiers' encoder."""
    encoded = rows.select(*keep_columns, "features")
    by_type = defaultdict(list)
    for classifier in classifiers:
        by_type[type(classifier.model)].append(classifier)

    def score_model_type(
        model_type: type[Model], classifiers: list[Classifier]
    ) -> DataFrame:
        models = {
            f"_score_{index}": classifier.model
            for index, classifier in enumerate(classifiers)
        }
        names = lit([classifier.spec.name for classifier in classifiers])
        scores = model_type.with_scores(encoded, models).select(
            *keep_columns, posexplode(array(*models)).alias("_at", "score")
        )
        return scores.select(
            names[col("_at")].alias("model_name"), *keep_columns, "score"
        )

    return union_by_name(
        score_model_type(model_type, classifiers)
        for model_type, classifiers in by_type.items()
    )
