import os
from pathlib import Path

import pytest

from gearhum.session import build_session
from gearhum.storage.paths import SharedPath
from gearhum.streaming.control import stop_all


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    stop_all(session)


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return the path of a dataset with enough labelled rows to evaluate a model."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, tmp_path).qualified()


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return SharedPath(spark, tmp_path / "inbox")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
