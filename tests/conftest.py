import os
from pathlib import Path

import pytest

from fitloom.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import write_tables


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with daylight saving time exposes any step that shifts wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, tiny) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), models_from=tiny)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, tiny) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), models_from=tiny)


@pytest.fixture(params=["small", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the rest of the current test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
