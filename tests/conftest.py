"""Shared fixtures: a local Spark session and the data directories for end-to-end query tests."""

import os

import pytest

from tests.support import awkward, tiny_model
from tests.support.rows import write_data_dir
from txnscreen.session import build_session
from txnscreen.sources.store import Store


def pytest_addoption(parser):
    parser.addoption(
        "--folders",
        default="sf0.001,awkward,empty",
        help="data folders for whole queries: names below TEST_DATA_DIR, or the built awkward and empty",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("folders").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Don't coalesce small shuffles, so that results are merged across partitions as they are on a cluster.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # This zone has a DST transition on 2026-03-08, which must not affect timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def built_folders(tmp_path_factory, spark):
    return {
        "awkward": write_data_dir(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def data_dir(request, built_folders):
    return built_folders.get(request.param) or os.path.join(
        os.environ["TEST_DATA_DIR"], request.param
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory with enough rows to evaluate model and approximation quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_dir(built_folders):
    return built_folders["awkward"]


@pytest.fixture(scope="session")
def sentence_model_dir(tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("sentence-model")
    for filename, content in tiny_model.build_model_files().items():
        (model_dir / filename).write_bytes(content)
    return str(model_dir)
