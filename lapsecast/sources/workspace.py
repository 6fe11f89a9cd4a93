"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts a plan's lineage, outlives any executor, and tells the optimizer its true size.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from lapsecast.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

_setup_lock = threading.Lock()
_local_temp_dirs: list[tempfile.TemporaryDirectory] = []
_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, this defaults to a temporary directory that lasts until Python exits.
    On a cluster, a local directory would not be visible to all executors, so the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            _local_temp_dirs.append(
                tempfile.TemporaryDirectory(
                    prefix="lapsecast-", ignore_cleanup_errors=True
                )
            )
            checkpoint_dir = _local_temp_dirs[-1].name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_scratch_path` that is deleted when the enclosing :func:`temporary_tables` block exits."""
    path = new_scratch_path(spark, prefix)
    _tables_in_scope.get([]).append(path)
    return path


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back, so it is computed only once.

    ``options`` are passed to the Parquet writer.
    """
    path = new_scoped_temp_path(rows.sparkSession, "table")
    # Disabling dictionary encoding speeds up writes and makes file size a better estimate of in-memory size.
    write_options = {"parquet.enable.dictionary": False, **(options or {})}
    rows.write.options(**write_options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves the partitions and their row order."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _tables_in_scope.get([]).append(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables that :func:`materialize` writes within the block, and delete only those on exit.

    A lazy result may still depend on those tables, so either write it out within the block or pass it to
    the yielded function, which materializes it in the enclosing scope.
    """
    parent_context = copy_context()
    temp_paths: list[str] = []
    token = _tables_in_scope.set(temp_paths)
    try:
        yield lambda rows: parent_context.copy().run(materialize, rows)
    finally:
        _tables_in_scope.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = filesystem.resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def leaves_no_tables(job: Callable[..., T]) -> Callable[..., T]:
    """Wrap a job in :func:`temporary_tables`. It must take the session as its first argument and write out its result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        with temporary_tables(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def with_size_stats(summary_df: DataFrame) -> DataFrame:
    """Let the optimizer choose a join strategy from the actual size of an aggregate that is probably small.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side
    of the join before runtime statistics are available. Unless the estimate is already small enough to
    broadcast, the aggregate is materialized. It is then broadcast if small and shuffled otherwise.
    """
    return summary_df if fits_broadcast(summary_df) else materialize(summary_df)
