"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from datetime import date

import pytest

from tabulary.runtime import build_session
from tabulary.sinks import Warehouse
from tests import events
from tests.inputs import InputBuilder


@pytest.fixture(scope="session")
def event_log(tmp_path_factory):
    """Create the directory for the Spark event log, which records every executed plan."""
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many short queries, so the optimizing JIT compiler isn't worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def shuffling(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset, which covers eleven offices."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def inputs(tmp_path):
    return InputBuilder(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"), date(2025, 7, 1))


@pytest.fixture
def tasks_of(spark, event_log):
    """Return a helper that runs an action and collects each task's stage ID and metrics."""

    def collect_task_metrics(action):
        start_offset = events.get_log_offset(spark, event_log)
        action()
        task_events = events.since(spark, event_log, start_offset, "TaskEnd")
        return [
            (event["Stage ID"], event["Task Metrics"])
            for event in task_events
            if "Task Metrics" in event
        ]

    return collect_task_metrics
