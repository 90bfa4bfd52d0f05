"""Shared fixtures for the Spark session and test data directories."""

import pytest

from hazeline.session import build_session
from tests.odd_tables import generate_edge_case_rows
from tests.support import get_env_folder_or_skip, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hazeline tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_env_folder_or_skip("TEST_DATA_DIR", "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_env_folder_or_skip("TEST_DATA_DIR", "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_env_folder_or_skip("TEST_DATA_DIR", "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory, spark):
    """Write the given rows as input tables in a new directory; the other tables are empty."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
