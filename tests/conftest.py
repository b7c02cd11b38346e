from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from devicebook.session import build_session
from devicebook.sources.tables import scratch_namespace
from tests import made_up
from tests.support import simulate_large_tables

# Tests only read task events, and these would otherwise make up most of the event log.
_UNREAD_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a half-hour UTC offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(_UNREAD_EVENTS),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("devicebook-tests", "local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Return the root directory of the shop datasets at each scale factor. If unset, only synthetic-data tests run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR isn't set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_dir(tables_root: str) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_input_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each dataset's directory. The edge-case dataset exercises the large-table code paths."""
    dataset_dir = request.getfixturevalue(f"{request.param}_dir")
    if request.param == "awkward":
        with simulate_large_tables(spark):
            yield dataset_dir
    else:
        yield dataset_dir


@pytest.fixture
def table(spark: SparkSession) -> str:
    """Return an unused table name in a newly created scratch namespace."""
    return f"{scratch_namespace(spark)}.target"
