"""Shared pytest fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cardledger.operators import joins, slices
from cardledger.session import build_session, session_settings
from cardledger.sinks.folders import Folder
from cardledger.sinks.scratch import scratch_scope
from tests.odd_warehouse import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session. Its time zone observes daylight saving time, which must not affect results."""
    session = build_session(
        "cardledger-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The tables are tiny, so full JIT optimization would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample warehouses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small tables: no broadcast joins, salted keys and sliced groups."""
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "PARTNERS_PER_SALT", 2)
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 5)
    monkeypatch.setattr(slices, "MAX_SLICE_ROWS", 20)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def executed_plans(spark):
    """Provide a function that returns the physical plan of every action run since the test started."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 50, 0), 50
        )
        return [recent.apply(i) for i in range(recent.size())]

    baseline_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda: [
            run.physicalPlanDescription()
            for run in list_executions()
            if run.executionId() > baseline_id
        ]


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Provide a context manager that fails writes under a matching path after the files are written, before commit."""

    @contextmanager
    def inject_failure(path_substring: str):
        original_mark = Folder.mark

        def mark_or_fail(folder, name):
            if path_substring in folder.path:
                raise OSError("stopped by the test")
            original_mark(folder, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "mark", mark_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a small warehouse of edge-case rows and return its path."""
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "odd"])
def any_warehouse(request, data_root, odd_folder) -> str:
    """Parametrize a test over the largest sample warehouse and the edge-case warehouse."""
    return str(data_root / "sf0.1") if request.param == "sample" else odd_folder
