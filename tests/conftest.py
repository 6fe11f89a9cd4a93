import pytest

from lapsecast.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables

# Tests read only SQL execution plans from the event log.
EXCLUDED_LISTENER_EVENTS = (
    *(
        f"SparkListener{name}"
        for name in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_LISTENER_EVENTS),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.stage.maxConsecutiveAttempts": "30",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        # Tests run thousands of tiny stages, so the optimising JIT compiler (C2) is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "3000",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
