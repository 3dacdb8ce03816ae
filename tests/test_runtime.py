"""Tests for session configuration and scratch directories."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from wharfline import runtime


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_uri, second_uri = (
        runtime.new_scratch_folder_uri(spark, "test") for _ in range(2)
    )
    assert first_uri != second_uri
    assert first_uri.startswith(f"file:{spark.conf.get('spark.checkpoint.dir')}/")


def test_rejects_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda key: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_folder_uri(
            SimpleNamespace(sparkContext=sc, conf={}), "test"
        )


def test_configure_session_enforces_utc_and_preserves_user_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")

    runtime.configure_session(session)

    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_summarize_error_extracts_causes():
    error = RuntimeError(
        "Job aborted\n\tat a.B.c\nCaused by: IOException: disk full\n\tat d.E.f\n\n"
    )
    assert runtime.summarize_error(error) == "IOException: disk full"
    assert runtime.summarize_error(OSError("plain")) == "plain"
