"""Helpers for registering feeds, delivering files and inspecting results on a temporary test site."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from wharfline import Run, ingest

NOW = datetime(2025, 3, 6, tzinfo=UTC)
MOVE_TIMESTAMP = "20250306_000000"


def make_feed_config(config_id: int, name: str = "items", **settings: object) -> dict:
    """Build a feed config row. Defaults to appending CSV files with headers from /in/<name> to lake.shop.<name>."""
    defaults = {
        "config_id": config_id,
        "source_name": name.upper(),
        "file_name_pattern": "*",
        "file_format": "CSV",
        "delimiter_name": "COMMA",
        "header_flag": True,
        "infer_schema_flag": True,
        "source_path": f"/in/{name}",
        "target_catalog": "lake",
        "target_schema": "shop",
        "target_table": name,
        "load_type": "APPEND",
        "archive_path": f"/done/{name}",
        "error_path": f"/bad/{name}",
        "active_flag": True,
        "created_timestamp": NOW,
        "updated_timestamp": NOW,
    }
    return defaults | settings


def new_run() -> Run:
    """Create a run with its clock frozen at `NOW`."""
    return Run(clock=lambda: NOW)
