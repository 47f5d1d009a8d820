"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as property_settings

from starloom.session import build_session
from starloom.storage.store import TableStore
from tests.hostile import generate_edge_case_tables
from tests.support import write_tables

# Disable Hypothesis timing checks: Spark's load on the machine makes example timings unreliable.
property_settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
property_settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starloom tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "hostile", "empty"])
def location(request):
    """Return a dataset path, parametrized over realistic, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
