"""Reconciliation, retention and lineage reports for the archive and error folders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from wharfline.functions.paths import file_name, parse_move_time, parent_folder
from wharfline.functions.sql import aggregate, with_columns, quoted, timestamp_literal
from wharfline.operators.keys import join_skewed
from wharfline.plans.discovery import summarize_moved_copies
from wharfline.plans.feeds import resolve_feeds
from wharfline.reports.audit import IS_ATTEMPT


def reconcile_moved_files(
    config: DataFrame, audit: DataFrame, moved_files: DataFrame
) -> DataFrame:
    """Return files whose copy count in the archive or error folder does not match their audited load attempts."""
    file_keys = ["config_id", "source_file"]
    attempts = aggregate(
        audit.filter(IS_ATTEMPT),
        [*file_keys, "audit_id"],
        failed="bool_or(status = 'FAILED')",
    )
    expected_counts = aggregate(
        attempts,
        file_keys,
        expected_archived="count_if(NOT failed)",
        expected_quarantined="count_if(failed)",
    )
    comparison = expected_counts.join(resolve_feeds(config), "config_id", "left")
    copy_counts = summarize_moved_copies(moved_files.select("file_path")).drop(
        "file_path"
    )
    for folder_col, count_col in (
        ("archive_folder", "found_archived"),
        ("error_folder", "found_quarantined"),
    ):
        comparison = join_skewed(
            comparison,
            copy_counts.toDF(folder_col, "source_file", count_col),
            [folder_col, "source_file"],
        )
    counts = comparison.select(
        *file_keys,
        "expected_archived",
        "found_archived",
        "expected_quarantined",
        "found_quarantined",
    )
    return counts.fillna(0).filter(
        "expected_archived != found_archived OR expected_quarantined != found_quarantined"
    )


def add_expiry_status(
    config: DataFrame,
    moved_files: DataFrame,
    now: datetime,
    archive_retention: timedelta = timedelta(days=30),
    quarantine_retention: timedelta = timedelta(days=45),
) -> DataFrame:
    """Return each moved file with its `folder`, `folder_kind`, `moved_at` and `expired` flag.

    Files in folders that no feed references, and files without a move timestamp, never expire.
    """
    feed_folders = resolve_feeds(config).selectExpr(
        "stack(2, archive_folder, false, error_folder, true) AS (folder, is_error)"
    )
    files = moved_files.selectExpr(
        "file_path",
        "size_bytes",
        f"{parent_folder('file_path')} AS folder",
        f"{parse_move_time('file_path')} AS moved_at",
    )
    cutoff_sql = f"""
        CASE is_error WHEN true THEN {timestamp_literal(now - quarantine_retention)}
                      WHEN false THEN {timestamp_literal(now - archive_retention)} END"""
    return join_skewed(
        files,
        aggregate(feed_folders, ["folder"], is_error="bool_or(is_error)"),
        ["folder"],
    ).selectExpr(
        "* EXCEPT (is_error)",
        "CASE is_error WHEN true THEN 'ERROR' WHEN false THEN 'ARCHIVE' ELSE 'UNKNOWN' END AS folder_kind",
        f"(moved_at < {cutoff_sql}) IS TRUE AS expired",
    )


def summarize_retention(files: DataFrame) -> DataFrame:
    """Summarize expired and retained files and bytes per folder from the output of `add_expiry_status`."""
    return aggregate(
        files,
        ["folder", "folder_kind"],
        files_expired="count_if(expired)",
        bytes_expired="sum(if(expired, size_bytes, 0))",
        files_kept="count_if(NOT expired)",
        bytes_kept="sum(if(expired, 0, size_bytes))",
        oldest_kept="min(moved_at) FILTER (WHERE NOT expired)",
    )


def trace_keys_to_source_files(
    df: DataFrame, key_col: str, config: DataFrame, moved_files: DataFrame
) -> DataFrame:
    """Trace each key value to its source files and their archived copies."""
    group_cols = [quoted(key_col), "_config_id", "_source_file_path"]
    rows_with_key = df.filter(f"{quoted(key_col)} IS NOT NULL")
    lineage = aggregate(
        rows_with_key,
        group_cols,
        row_count="count(*)",
        last_loaded_at="max(_ingestion_timestamp)",
    )
    archive_folders = resolve_feeds(config).selectExpr(
        "config_id AS _config_id", "archive_folder AS folder"
    )
    with_folders = with_columns(
        lineage.join(archive_folders, "_config_id", "left"),
        source_file=file_name("_source_file_path"),
    )
    with_archive_files = join_skewed(
        with_folders,
        summarize_moved_copies(moved_files.select("file_path")),
        ["folder", "source_file"],
    )
    return with_archive_files.selectExpr(
        *group_cols, "row_count", "last_loaded_at", "file_path AS archive_file"
    )
