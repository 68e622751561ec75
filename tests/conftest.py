import os
from pathlib import Path

import pytest

from shelfline.operators.skew import HOT_KEY_ROWS_SETTING
from shelfline.session import build_session
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample tables, which come in several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and one product that has a third of the rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def small_tasks(spark):
    """Treat keys with more than 12 rows as hot keys, so that small tables exercise skew handling."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "12")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture
def fixed_shuffles(spark):
    """Disable AQE and automatic broadcast joins, so that small data is partitioned as it would be at scale."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the sample and edge-case datasets, splitting hot keys in the latter."""
    if request.param == "awkward":
        request.getfixturevalue("small_tasks")
    return request.getfixturevalue(f"{request.param}_dir")
