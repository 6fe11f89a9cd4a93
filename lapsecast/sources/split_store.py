"""Store overlapping train and test sets without duplicating rows.

The boundaries of all ranges divide time into periods, so each set covers consecutive whole periods.
Rows are partitioned by period, so loading a set reads only that set's files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsecast.functions.numbers import row_sum
from lapsecast.operators.splits import Split, get_split_sets
from lapsecast.sources import filesystem
from lapsecast.sources.outputs import (
    new_version,
    read_files,
    require_current_version,
    write_files,
)

_PERIOD_COLUMN = "period"
_SETS_FILE = "_sets.json"


def write_split_sets(
    df: DataFrame, time_column: str, splits: Sequence[Split], path: str
) -> DataFrame:
    """Write all train and test sets, storing each row once, and return the stored rows."""
    split_sets = get_split_sets(splits)
    bounds = sorted(
        {
            bound
            for split_set in split_sets
            for bound in (split_set.span.start, split_set.span.following)
            if bound is not None
        }
    )
    period_ranges = {
        f"{split_set.split_index}/{split_set.role}": [
            (
                0
                if split_set.span.start is None
                else bounds.index(split_set.span.start) + 1
            ),
            (
                len(bounds)
                if split_set.span.end is None
                else bounds.index(split_set.span.following)
            ),
        ]
        for split_set in split_sets
    }
    period = row_sum(
        [lit(0), *((col(time_column) >= bound).cast("int") for bound in bounds)]
    )
    used_periods = {
        period_index
        for first, last in period_ranges.values()
        for period_index in range(first, last + 1)
    }
    with new_version(df.sparkSession, path) as version_dir:
        stored_df = write_files(
            df.withColumn(_PERIOD_COLUMN, period).where(
                col(_PERIOD_COLUMN).isin(used_periods)
            ),
            version_dir,
            [_PERIOD_COLUMN],
        )
        filesystem.write_json(
            df.sparkSession, f"{version_dir}/{_SETS_FILE}", period_ranges
        )
    return stored_df.drop(_PERIOD_COLUMN)


def read_split_set(
    spark: SparkSession, path: str, split_index: int, role: str
) -> DataFrame:
    """Load one set written by :func:`write_split_sets`."""
    version_dir = require_current_version(spark, path)
    first, last = filesystem.read_json(spark, f"{version_dir}/{_SETS_FILE}")[
        f"{split_index}/{role}"
    ]
    return (
        read_files(spark, version_dir)
        .where(col(_PERIOD_COLUMN).between(first, last))
        .drop(_PERIOD_COLUMN)
    )
