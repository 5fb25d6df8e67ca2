"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session, work_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="ledgerlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark) -> str:
    """A fresh folder under the session's checkpoint folder for one test."""
    root = work_root(spark).removeprefix("file:")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=root)
