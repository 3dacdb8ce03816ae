"""Builders for synthetic audit rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wharfline.model import AUDIT_SCHEMA
from wharfline.runtime import create_small_dataframe


def make_audit_row(
    config_id: int,
    started_at: datetime,
    status: str = "SUCCESS",
    seconds: float = 1,
    **overrides: object,
) -> dict:
    """Build the audit row for one file. The run ID defaults to the start date."""
    file_name = f"{config_id}-{started_at:%Y%m%d-%H%M%S}"
    return {
        "audit_id": file_name,
        "run_id": f"{started_at:%Y%m%d}",
        "config_id": config_id,
        "source_name": "ITEMS",
        "source_file": file_name,
        "source_path": f"/in/items/{file_name}",
        "target_table": "lake.shop.items",
        "start_timestamp": started_at,
        "end_timestamp": started_at + timedelta(seconds=seconds),
        "records_read": 1,
        "records_written": int(status == "SUCCESS"),
        "status": status,
        "processed_timestamp": started_at,
    } | overrides


def make_audit_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the audit schema from the given rows."""
    return create_small_dataframe(
        spark,
        [[row.get(name) for name in AUDIT_SCHEMA.names] for row in rows],
        AUDIT_SCHEMA,
    )
