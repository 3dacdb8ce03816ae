"""Shared fixtures for the Spark session, test data directory and file scan tracking."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from tests.support.sessions import get_local_session
from wharfline.sources.scans import FileGroup


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return get_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def listed_paths(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record every path that is collected and passed to a Spark file source during the test."""

    def load_spy(group: FileGroup, *args: object) -> DataFrame:
        paths.extend(group.files["scan_path"].to_pylist())
        return original_load(group, *args)

    original_load, paths = FileGroup.load, []
    monkeypatch.setattr(FileGroup, "load", load_spy)
    return paths
