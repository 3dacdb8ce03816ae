"""Edge-case snapshot fixture shared by the query tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="package")
def snapshot_folder(
    data_folder: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    folder = tmp_path_factory.mktemp("odd-snapshot")
    write_edge_case_snapshot(data_folder / "sf0.001", folder)
    return folder
