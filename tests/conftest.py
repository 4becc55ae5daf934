"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from epipanel.operators.hot_keys import HOT_ROWS_SETTING
from epipanel.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_data_dir

# Every example runs Spark jobs, so limit the number of examples and disable the deadline.
hypothesis_settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task, so that tests can force a task retry.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths: split hot keys and disable automatic broadcast joins."""
    with settings(
        spark, {HOT_ROWS_SETTING: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["whole", "split"])
def either_size(request):
    """Run a test once with default settings and once with :func:`as_if_huge`."""
    if request.param == "split":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over the data directories, applying :func:`as_if_huge` to the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
