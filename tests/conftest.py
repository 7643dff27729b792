import os
from pathlib import Path

import pytest

from signalyard.operators.ancestry import TRACE_LIMIT_SETTING
from signalyard.operators.skew import MAX_GROUP_ROWS_CONF
from signalyard.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return EdgeCaseTableGenerator(seed=7).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["fleet_dir", "odd_dir"])
def data_dir(request) -> str:
    """Run the test against both the realistic and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_keys(configure):
    """Lower the per-task limits so that even tiny groups and traces trigger skew handling."""
    configure({MAX_GROUP_ROWS_CONF: "2", TRACE_LIMIT_SETTING: "6"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(params=["plain", "hot"])
def with_and_without_hot_keys(request):
    if request.param == "hot":
        request.getfixturevalue("hot_keys")
