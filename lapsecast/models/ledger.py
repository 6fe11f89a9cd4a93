"""Persist completed fits so that an interrupted run can resume without repeating them."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lapsecast.models.classifier import Classifier
from lapsecast.models.training import FitResult
from lapsecast.sources import filesystem
from lapsecast.sources.outputs import find_current_version, new_version

_ENTRY_FILE = "fit.json"


@dataclass(frozen=True)
class FitLedger:
    """Stores each fitted model and its fit metadata in one directory per model and split.

    Neither is visible until the directory is marked complete, so a partially written fit counts as incomplete.
    Each fit writes to its own path, so fits can be recorded concurrently.
    """

    spark: SparkSession
    folder: str

    def model_path(self, model_name: str, split_index: int) -> str:
        """Return the path of a fitted model, for use with :meth:`Classifier.load`."""
        return f"{self.folder}/{model_name}/split-{split_index}"

    def entry(self, model_name: str, split_index: int) -> dict[str, Any] | None:
        """Return the metadata written by :meth:`record`, or None if the fit is incomplete."""
        version_dir = find_current_version(
            self.spark, self.model_path(model_name, split_index)
        )
        return version_dir and filesystem.read_json(
            self.spark, f"{version_dir}/{_ENTRY_FILE}"
        )

    def record(self, split_index: int, attempt: int, fit: FitResult) -> dict[str, Any]:
        """Save a fit from the given run ``attempt`` and return its entry. Skipped fits also count as complete."""
        entry = {**fit.describe(), "split_index": split_index, "fitted_in": attempt}
        with new_version(
            self.spark, self.model_path(fit.spec.name, split_index)
        ) as version_dir:
            if fit.classifier:
                fit.classifier.write(self.spark, version_dir)
            filesystem.write_json(self.spark, f"{version_dir}/{_ENTRY_FILE}", entry)
        return entry

    def classifier(self, model_name: str, split_index: int) -> Classifier:
        """Load the classifier recorded for a model and split."""
        return Classifier.load(self.spark, self.model_path(model_name, split_index))
