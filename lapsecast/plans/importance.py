"""Feature importance reports for stored models."""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lapsecast.config import FEATURE_TABLE, RunConfig
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import expand_grid
from lapsecast.operators.splits import build_year_splits
from lapsecast.plans.runs import Run, execute_run, resolve_run_pointer
from lapsecast.session import run_in_parallel
from lapsecast.sources.outputs import resolve_output_dir, write_output
from lapsecast.sources.schemas import SAVED_FEATURE_COLUMNS
from lapsecast.sources.tables import load_table, create_small_table

EXPLAINED_MODELS = {"tree": {"max_depth": [1, 2, 3]}, "logistic": {"C": [1], "ddof": 0}}

_REPORT_SCHEMA = "split_index int, model_name string, column_name string, weight double, importance double, feature_rank int"


def rank_features(spark: SparkSession, classifier: Classifier) -> list[dict]:
    """Rank a model's features by descending ``importance``, then by name.

    Importances are normalized to sum to 1, unless all are 0. Linear models use the absolute ``weight`` on the
    standardised features; trees and forests use the impurity decrease on the training rows. Returns an empty list
    for models without importances, such as nearest neighbors.
    """
    feature_names = classifier.encoder.input_names
    if (
        raw_importances := classifier.model.importances(spark, len(feature_names))
    ) is None:
        return []
    importances = (raw_importances / (np.sum(raw_importances) or 1)).tolist()
    weights = getattr(classifier.model, "standard_weights", None) or [None] * len(
        feature_names
    )
    ranked = sorted(
        zip(importances, feature_names, weights),
        key=lambda feature: (-feature[0], feature[1]),
    )
    return [
        {
            "column_name": name,
            "weight": weight,
            "importance": importance,
            "feature_rank": rank,
        }
        for rank, (importance, name, weight) in enumerate(ranked, start=1)
    ]


def explain_run(
    spark: SparkSession, run: Run | str, output_dir: str | None = None
) -> DataFrame:
    """Write ranked feature importances for a run's stored models that were trained on both classes, without refitting.

    ``run`` may be the path to a run directory or to its ``<name>-LATEST`` pointer.
    """
    run = (
        run
        if isinstance(run, Run)
        else resolve_run_pointer(spark, run) or Run(spark, run)
    )
    fitted = run.table("evaluations").where(
        "status = 'fitted' AND train_positives BETWEEN 1 AND train_rows - 1"
    )

    def explain_model(model_name: str, split_index: int) -> list[dict]:
        features = rank_features(spark, run.ledger.classifier(model_name, split_index))
        return [
            {"split_index": split_index, "model_name": model_name, **feature}
            for feature in features
        ]

    model_keys = fitted.select("model_name", "split_index").collect()
    model_reports = run_in_parallel(
        spark, [partial(explain_model, *key) for key in model_keys]
    )
    report = create_small_table(
        spark, (row for rows in model_reports for row in rows), _REPORT_SCHEMA
    )
    return write_output(
        report, f"{resolve_output_dir(spark, output_dir)}/feature_importance"
    )


def feature_importance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Mapping = EXPLAINED_MODELS,
) -> DataFrame:
    """Publish a run on six splits of the saved features and report its feature importances.

    The default grid contains shallow trees and a logistic regression.
    """
    config = RunConfig(
        name="explained",
        models=expand_grid(grid),
        output_dir=resolve_output_dir(spark, output_dir),
        input_kind=FEATURE_TABLE,
        keys=["row_id"],
        features=SAVED_FEATURE_COLUMNS,
        split_column="panel_year",
        splits=build_year_splits(range(2008, 2014)),
    )
    run = execute_run(spark, config, load_table(spark, data_dir, "saved_features"))
    return explain_run(spark, run, config.output_dir)
