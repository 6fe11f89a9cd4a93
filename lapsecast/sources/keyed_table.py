"""A merge-on-read table maintained through numbered upsert batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by

from lapsecast.operators.joins import salted_lookup_join
from lapsecast.sources.segments import SegmentLog
from lapsecast.sources.workspace import materialize

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as Parquet change sets, deduplicated on read to the latest batch for each key.

    An upsert writes only the changed rows, so its cost scales with the batch size rather than the table size.
    When ``max_change_sets`` is exceeded, it compacts the most recent small change sets to bound read cost.
    Files are sorted by the keys, so the first key should be the one with the narrowest value range per batch.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_change_sets: int = 20

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        return self._log.snapshot().notes.get("batch")

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Batch IDs must increase; replaying a batch is a no-op."""
        snapshot = self._log.snapshot()
        if snapshot.folders and batch_id <= snapshot.notes["batch"]:
            return
        df = changes.withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint"))
        with self._log.deliver(snapshot, batch=batch_id) as (
            segment_dir,
            dirs_to_compact,
        ):
            if dirs_to_compact:
                df = self._latest(
                    df.unionByName(changes.sparkSession.read.parquet(*dirs_to_compact))
                )
            df.sortWithinPartitions(*self.keys).write.parquet(segment_dir)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        change_set_dirs = self._change_sets()
        df = self.spark.read.parquet(*change_set_dirs)
        return (self._latest(df) if len(change_set_dirs) > 1 else df).drop(
            _BATCH_COLUMN
        )

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest rows matching ``lookup_keys``, whose columns are a subset of the keys. Nulls never match.

        Min/max filters on the lookup keys are pushed down to the Parquet scan, and only matching rows are merged.
        """
        lookup_keys, df = materialize(lookup_keys.distinct()), self.spark.read.parquet(
            *self._change_sets()
        )
        key_ranges = lookup_keys.agg(
            *(array(F.min(key), F.max(key)) for key in lookup_keys.columns)
        ).first()
        for key, (min_value, max_value) in zip(lookup_keys.columns, key_ranges):
            df = df.where(col(key).between(min_value, max_value))
        matched = salted_lookup_join(
            df, lookup_keys, lookup_keys.columns, self.keys, "semi"
        ).select(*df.columns)
        return self._latest(matched).drop(_BATCH_COLUMN)

    def unmerged(self) -> DataFrame:
        """Read all change sets without deduplicating, which avoids a shuffle.

        The result may include superseded rows, so it is suited to values that never decrease.
        """
        return self.spark.read.parquet(*self._change_sets()).drop(_BATCH_COLUMN)

    def superseded_folders(self) -> list[str]:
        """List obsolete change set directories. The table owner may delete them once in-flight reads finish."""
        return self._log.superseded_folders()

    @property
    def _log(self) -> SegmentLog:
        return SegmentLog(self.spark, self.path, self.max_change_sets + 1)

    def _change_sets(self) -> list[str]:
        if change_set_dirs := self._log.snapshot().folders:
            return change_set_dirs
        raise FileNotFoundError(f"no batch has been applied to {self.path}")

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, _BATCH_COLUMN).alias(name)
            for name in df.columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*latest_values).select(*df.columns)
