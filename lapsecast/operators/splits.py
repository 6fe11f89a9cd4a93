"""Train/test splitting. All sets share one DataFrame, and a row may belong to multiple sets."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_sub, inline, lit, struct, when

from lapsecast.functions.arrays import conditional_array
from lapsecast.functions.numbers import all_of, stable_uniform
from lapsecast.operators.joins import with_group_stats

TRAIN, TEST = "train", "test"
SET_KEY = ("split_index", "set_role")

Bound = date | int | None


@dataclass(frozen=True)
class Span:
    """An inclusive range of dates or years. A bound of None leaves that side unbounded."""

    start: Bound = None
    end: Bound = None

    def contains(self, column: str | None) -> Column:
        """Return whether the column's value is in the range. ``column`` may be None if both sides are unbounded."""
        conditions = [] if self.start is None else [col(column) >= self.start]
        return all_of(
            conditions
            if self.end is None
            else [*conditions, col(column) < self.following]
        )

    @property
    def following(self) -> Bound:
        """The exclusive upper bound: the first value after the range."""
        return (
            None
            if self.end is None
            else self.end + (timedelta(days=1) if isinstance(self.end, date) else 1)
        )

    def until(self, end_date: date) -> "Span":
        """Truncate the range at ``end_date``, inclusive."""
        return Span(self.start, min(self.end or end_date, end_date))


@dataclass(frozen=True)
class Split:
    """A named pair of train and test ranges, which may overlap."""

    name: str
    train: Span
    test: Span


class SplitSet(NamedTuple):
    """The train or test set of a split. ``split_index`` is 1-based."""

    split_index: int
    role: str
    name: str
    span: Span

    def key(self) -> Column:
        """Return the set's ``split_index`` and ``set_role`` as a struct."""
        return struct(
            lit(self.split_index).alias("split_index"), lit(self.role).alias("set_role")
        )


ENTIRE_DATASET = Split("entire dataset", Span(), Span())


def get_split_sets(splits: Sequence[Split]) -> list[SplitSet]:
    """Return the train and test sets of every split."""
    return [
        SplitSet(index, role, split.name, span)
        for index, split in enumerate(splits, start=1)
        for role, span in ((TRAIN, split.train), (TEST, split.test))
    ]


def build_as_of_splits(
    first_day: date, train_years: Iterable[int], horizon_years: int = 2
) -> list[Split]:
    """Build cumulative splits: train on all data as of a year end, test on all data ``horizon_years`` later."""

    def span_through(year: int) -> Span:
        return Span(first_day, date(year, 12, 31))

    return [
        Split(
            f"exists as of 12/31/{year + horizon_years}",
            span_through(year),
            span_through(year + horizon_years),
        )
        for year in train_years
    ]


def build_year_splits(
    train_years: Iterable[int], horizon_years: int = 2
) -> list[Split]:
    """Build yearly panel splits: train through a year, test on the first year after its labels are known."""
    return [
        Split(
            f"test year {year + horizon_years}",
            Span(end=year),
            Span(year + horizon_years, year + horizon_years),
        )
        for year in train_years
    ]


def containing_span_indices(column: str, spans: Sequence[Span]) -> Column:
    """Return the indices of the ``spans`` that contain the column's value."""
    return conditional_array(
        (span.contains(column), lit(index)) for index, span in enumerate(spans)
    )


def assign_splits(
    rows: DataFrame, column: str | None, splits: Sequence[Split]
) -> DataFrame:
    """Explode each row into one per matching set, adding ``split_index`` and ``set_role``. Does not shuffle."""
    set_keys = conditional_array(
        (subset.span.contains(column), subset.key())
        for subset in get_split_sets(splits)
    )
    return rows.select(inline(set_keys), "*")


def filter_split_set(rows: DataFrame, split_index: int, role: str) -> DataFrame:
    """Return the rows of one train or test set, without the set key columns."""
    return rows.where(
        (col("split_index") == split_index) & (col("set_role") == role)
    ).drop(*SET_KEY)


def _set_role(is_test: Column) -> Column:
    return when(is_test, TEST).when(~is_test, TRAIN)


def hold_out_from_date(
    rows: DataFrame, column: str, test_start_date: date, role: str = "set_role"
) -> DataFrame:
    """Assign rows on or after ``test_start_date`` to the test set and earlier rows to the train set."""
    return rows.withColumn(role, _set_role(col(column) >= test_start_date))


def hold_out_recent(
    rows: DataFrame,
    column: str,
    months: int = 12,
    days: int = 0,
    role: str = "set_role",
) -> DataFrame:
    """Hold out the trailing period up to the table's latest date, adding its start date as ``recent_start``."""
    rows = with_group_stats(
        rows, [], recent_start=date_sub(add_months(F.max(column), -months), days)
    )
    return rows.withColumn(role, _set_role(col(column) >= col("recent_start")))


def hold_out_random(
    rows: DataFrame, keys: Sequence[str], test_fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Assign ``set_role`` from a hash of the keys, so it does not depend on row order, file layout or retries."""
    return rows.withColumn(
        "set_role", _set_role(stable_uniform(keys, seed) < test_fraction)
    )
