"""Modelling run configuration, loaded from YAML and validated before any data is read."""

from collections.abc import Mapping, Sequence
from dataclasses import MISSING, dataclass, fields
from datetime import date, datetime
from importlib import resources
from pathlib import Path
from typing import Any

import yaml

from lapsecast.functions.numbers import BASIS_POINTS
from lapsecast.models.grid import ModelSpec, default_grid, expand_grid
from lapsecast.operators.features import FeatureBuilder
from lapsecast.operators.generators import GENERATORS, FeatureGenerator
from lapsecast.operators.metrics import K_BASIS_POINTS
from lapsecast.operators.neighborhood import TRACT_COUNT, AreaCountFeature
from lapsecast.operators.records import OBSERVED_UNTIL
from lapsecast.operators.splits import (
    ENTIRE_DATASET,
    Bound,
    Span,
    Split,
    build_as_of_splits,
)
from lapsecast.sources.schemas import LABEL

LICENSE_RECORDS = "license_records"
FEATURE_TABLE = "feature_table"
RANKING_MEASURES = ("precision", "recall", "accuracy", "f1")


@dataclass(frozen=True)
class RunConfig:
    """The input, train/test splits, models and model selection criteria for a run.

    When ``input_kind`` is ``license_records``, the run builds business-year features, and ``features``
    lists the record columns to take from the previous year. When it is ``feature_table``, rows are used
    as is, and ``features`` lists the model inputs, defaulting to all columns except the target, the keys and
    the split column. Without splits, the whole table is used as both the train and the test set.

    Input changes are detected from file names, sizes and modification times. If files can be replaced
    without changing any of these, set ``compare_rows`` to read and compare the rows as well.
    """

    name: str
    models: Sequence[ModelSpec]
    input_path: str | None = None
    output_dir: str | None = None
    input_kind: str = LICENSE_RECORDS
    target: str = LABEL
    positive_label: Any = None
    keys: Sequence[str] = ()
    features: Sequence[str] = ()
    area_counts: Sequence[AreaCountFeature] = (TRACT_COUNT,)
    generators: Sequence[str] = ()
    observed_until: date = OBSERVED_UNTIL
    split_column: str | None = None
    splits: Sequence[Split] = (ENTIRE_DATASET,)
    k_bp: Sequence[int] = K_BASIS_POINTS
    rank_by: str = "precision"
    rank_at_bp: int = 10
    summarize: bool = False
    keep_test_sets: bool = False
    compare_rows: bool = False

    def __post_init__(self) -> None:
        spans = [span for split in self.splits for span in (split.train, split.test)]
        bound_types = {
            type(bound)
            for span in spans
            for bound in (span.start, span.end)
            if bound is not None
        }
        uses_licenses = self.input_kind == LICENSE_RECORDS
        splits_by_issue_date = self.split_column in (
            None,
            "issued",
        ) and bound_types <= {date}
        checks = {
            "name must be text without slashes": isinstance(self.name, str)
            and self.name
            and "/" not in self.name,
            "at least one model is needed": self.models,
            "model names must differ": len({spec.name for spec in self.models})
            == len(self.models),
            "at least one split is needed": self.splits,
            f"input_kind must be {LICENSE_RECORDS} or {FEATURE_TABLE}": uses_licenses
            or self.input_kind == FEATURE_TABLE,
            "the target cannot be a feature": self.target not in self.features,
            f"the target of license records is {LABEL}": not uses_licenses
            or self.target == LABEL,
            f"generators must be among {', '.join(GENERATORS)}": set(self.generators)
            <= set(GENERATORS),
            "splits need a split_column": self.split_column or not bound_types,
            "splits cannot mix days and years": len(bound_types) <= 1,
            "license records are split by days of the column issued": not uses_licenses
            or splits_by_issue_date,
            f"k_bp must be whole numbers from 1 to {BASIS_POINTS}": set(self.k_bp)
            <= set(range(1, BASIS_POINTS + 1)),
            f"rank_by must be one of {', '.join(RANKING_MEASURES)}": self.rank_by
            in RANKING_MEASURES,
            "rank_at_bp must be one of k_bp": self.rank_at_bp in self.k_bp,
        }
        if errors := [message for message, passed in checks.items() if not passed]:
            raise ValueError(
                f"invalid configuration {self.name!r}: {'; '.join(errors)}"
            )

    def model(self, name: str | None = None) -> ModelSpec:
        """Return the model spec with the given name, which may be omitted if only one model is configured."""
        matches = [spec for spec in self.models if name in (None, spec.name)]
        if len(matches) != 1:
            raise ValueError(
                f"name one model of {self.name!r}: {', '.join(spec.name for spec in self.models)}"
            )
        return matches[0]

    def feature_builder(
        self, extra_generators: Sequence[FeatureGenerator] = ()
    ) -> FeatureBuilder:
        """Create the builder for this run's business-year features."""
        generators = [
            *(GENERATORS[name] for name in self.generators),
            *extra_generators,
        ]
        return FeatureBuilder(
            self.features, self.area_counts, generators, self.observed_until
        )


def parse_config(settings: Mapping[str, Any]) -> RunConfig:
    """Build a configuration from parsed YAML settings. ``models: default`` selects the default grid."""
    field_defaults = {field.name: field.default for field in fields(RunConfig)}
    if unknown_keys := [key for key in settings if key not in field_defaults]:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    if missing_keys := [
        key
        for key, default in field_defaults.items()
        if default is MISSING and not settings.get(key)
    ]:
        raise ValueError(f"missing settings: {', '.join(missing_keys)}")
    parsed = {
        "models": (
            default_grid()
            if settings["models"] == "default"
            else expand_grid(settings["models"])
        )
    }
    if "splits" in settings:
        parsed["splits"] = parse_splits(settings["splits"])
    if "area_counts" in settings:
        parsed["area_counts"] = [
            AreaCountFeature(**entry) for entry in settings["area_counts"]
        ]
    if "observed_until" in settings:
        parsed["observed_until"] = _parse_bound(settings["observed_until"])
    return RunConfig(**{**settings, **parsed})


def parse_splits(
    entries: Sequence[Mapping[str, Any]] | Mapping[str, Any],
) -> list[Split]:
    """Parse a list of ``train`` and ``test`` ranges, or ``{first_day, train_years}`` for expanding-window splits.

    Unnamed splits are named after their zero-based index.
    """
    if isinstance(entries, Mapping):
        return build_as_of_splits(
            **{**entries, "first_day": _parse_bound(entries.get("first_day"))}
        )
    splits = []
    for index, entry in enumerate(entries):
        name = entry.get("name") or f"split {index}"
        if set(entry) - {"name"} != {"train", "test"}:
            raise ValueError(
                f"{name}: a split has a train range, a test range and perhaps a name"
            )
        splits.append(
            Split(
                name,
                _parse_span(name, entry["train"]),
                _parse_span(name, entry["test"]),
            )
        )
    return splits


def _parse_span(name: str, bounds: Mapping[str, Any]) -> Span:
    if not set(bounds) <= {"start", "end"}:
        raise ValueError(f"{name}: a range has only a start and an end")
    start = _parse_bound(bounds.get("start"))
    end = _parse_bound(bounds.get("end"))
    if (
        start is not None
        and end is not None
        and (type(start) is not type(end) or start > end)
    ):
        raise ValueError(f"{name}: there is no range from {start} to {end}")
    return Span(start, end)


def _parse_bound(value: Any) -> Bound:
    """Parse an ISO or month/day/year string into a date. Years and date objects are returned unchanged."""
    if not isinstance(value, str):
        return value
    return (
        datetime.strptime(value, "%m/%d/%Y").date()
        if "/" in value
        else date.fromisoformat(value)
    )


def read_settings(source: str) -> dict[str, Any]:
    """Read raw settings from a YAML file path or the name of a bundled configuration."""
    is_path = source.endswith((".yml", ".yaml"))
    file = (
        Path(source)
        if is_path
        else resources.files("lapsecast") / "configs" / f"{source}.yml"
    )
    return yaml.safe_load(file.read_text(encoding="utf-8"))


def load_config(source: RunConfig | str) -> RunConfig:
    """Load a configuration from any source :func:`read_settings` accepts, or return a ``RunConfig`` unchanged."""
    return (
        source if isinstance(source, RunConfig) else parse_config(read_settings(source))
    )
