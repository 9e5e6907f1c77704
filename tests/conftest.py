"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from practice_marts.operators.lookups import BROADCAST_SETTING
from practice_marts.operators.skew import HOT_KEY_SETTING
from practice_marts.session import build_session
from practice_marts.sources import files
from practice_marts.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving exposes results that depend on the session time zone.
    # Each task gets two attempts, so that tests can inject a failure into the first.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            # Checksum files would double the number of small files that the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # Tests create and drop namespaces, so they must never reach a configured metastore.
            "spark.sql.catalogImplementation": "in-memory",
            "spark.sql.catalog.spark_catalog": "builtin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_later_run(monkeypatch):
    """Return a callable that makes existing files appear to come from an earlier process."""
    return lambda: monkeypatch.setattr(files, "_OWN_FOLDERS", set())


@pytest.fixture
def as_if_large(spark):
    """Force large-table plans: lower the hot-key threshold, disable broadcasts and coalescing."""
    with settings(
        spark,
        {
            HOT_KEY_SETTING: "3",
            BROADCAST_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
