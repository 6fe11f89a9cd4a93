"""Helpers that build small tables and compare results."""

import json
import math
import os
import threading
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsecast.sources.schemas import SCHEMAS
from lapsecast.sources.tables import create_small_table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a directory as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a source table as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_small_table(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def make_license_row(
    license_id: int, account: int, date_issued: str | None, site: int = 1, **columns
) -> dict:
    """Build a license record with a far-future expiration date by default."""
    keys = {"license_id": license_id, "account_number": account, "site_number": site}
    return {
        **keys,
        "date_issued": date_issued,
        "term_expiration_date": "1/1/2030",
        **columns,
    }


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, sorting by floating-point columns last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _values_match(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b


def brute_force_roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC-AUC by comparing the scores of every positive-negative pair."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, object]):
    """Temporarily override Spark session configuration."""
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def described_as(spark: SparkSession, description: str):
    """Temporarily set the Spark job description for this thread and any concurrent jobs it launches."""
    spark.sparkContext.setJobDescription(description)
    try:
        yield
    finally:
        spark.sparkContext.setJobDescription(None)


def find_cartesian_joins(spark: SparkSession, prefix: str) -> set[str]:
    """Return the job descriptions with the given prefix whose plans contain a Cartesian or nested-loop join."""
    spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
        f"{spark.sparkContext.applicationId}*"
    )
    with event_log.open() as lines:
        events = [
            json.loads(line)
            for line in lines
            if "CartesianProduct" in line or "NestedLoopJoin" in line
        ]
    return {
        event["description"]
        for event in events
        if event.get("description", "").startswith(prefix)
    }


@contextmanager
def losing_executor_data(spark, first_after_seconds=0.4):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks at increasing intervals."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_executor_data():
        delay_seconds = first_after_seconds
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs().keys():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            delay_seconds *= 1.3

    fault_injector = threading.Thread(target=drop_executor_data)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
