"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.session import NO_BROADCASTS, build_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(str(tmp_path_factory.getbasetemp() / "shared"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def without_broadcasts(spark):
    with settings(spark, NO_BROADCASTS):
        yield
