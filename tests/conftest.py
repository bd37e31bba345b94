"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from pagemill.operators.skew import HOT_KEY_SETTING
from pagemill.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.dataset import Dataset, write_tables

# Forces the large-data code paths on small data: salting, slicing, many batches, no broadcasts.
SKEW_CONFIG = {
    HOT_KEY_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        action="append",
        help="compare the jobs on this folder of TEST_DATA_DIR alone; may be repeated",
    )
    parser.addoption(
        "--skewed",
        action="store_true",
        help="run every job as it would on large, skewed data",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        selected_samples = metafunc.config.getoption("--sample", None)
        metafunc.parametrize(
            "data", selected_samples or ["awkward", "sf0.001"], indirect=True
        )


@pytest.fixture(scope="session")
def spark(request):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    if request.config.getoption("--skewed", False):
        settings |= SKEW_CONFIG
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    """Return a small, hand-built dataset of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> Dataset:
    """Return the parametrized dataset: edge cases, a generated sample, or empty tables."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return Dataset(request.getfixturevalue("samples") / request.param)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the generated sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large_sample(samples) -> Dataset:
    """Return a generated dataset large enough to evaluate models and clustering."""
    return Dataset(samples / "sf0.1")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(autouse=True)
def awkward_tables_count_as_skewed(request):
    """Apply ``SKEW_CONFIG`` when ``data`` is the edge-case dataset, to cover large-data paths."""
    if (
        "data" in request.fixturenames
        and request.node.callspec.params["data"] == "awkward"
    ):
        for key, value in SKEW_CONFIG.items():
            request.getfixturevalue("configure")(key, value)


@pytest.fixture(params=["plain", "skewed"])
def either_path(request, configure):
    """Run a test twice: with the default settings and with ``SKEW_CONFIG``."""
    if request.param == "skewed":
        for key, value in SKEW_CONFIG.items():
            configure(key, value)
