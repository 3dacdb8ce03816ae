"""Reports on the files in the landing folders. None of them reads file contents."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, timestamp_literal
from wharfline.functions.text import seconds_between
from wharfline.operators.keys import join_skewed
from wharfline.operators.packing import pack_in_order
from wharfline.plans.discovery import (
    claim_files,
    match_files,
    match_patterns,
    with_folder_and_file_name,
    with_load_history,
)
from wharfline.plans.feeds import resolve_feeds
from wharfline.site import Listing


def discover_files(config: DataFrame, listing: Listing, audit: DataFrame) -> DataFrame:
    """List, as a dry run, each file that an active feed matches and whether that feed claims it and has loaded it."""
    matches = match_files(resolve_feeds(config).filter("is_active"), listing)
    return with_load_history(
        matches.withColumnRenamed("file_path", "source_path"), audit, listing
    ).selectExpr(
        "config_id",
        "source_path",
        "source_file",
        "size_bytes",
        "config_id = claimed_by AS claimed",
        "NOT is_pending AS already_loaded",
    )


def find_unclaimed_files(
    config: DataFrame, listing: Listing, now: datetime
) -> DataFrame:
    """Find listed files that no run would load or audit, with the `reason` and their `age_hours`."""
    feeds = resolve_feeds(config)
    files = with_folder_and_file_name(listing.files)
    patterns = aggregate(feeds, ["folder", "pattern"], is_active="bool_or(is_active)")
    matched = aggregate(
        match_patterns(patterns, files),
        ["file_path"],
        by_active_feed="bool_or(is_active)",
    )
    feed_folders = feeds.selectExpr("folder", "true AS has_feed").distinct()
    folders = listing.folders.selectExpr("folder", "true AS is_listable").join(
        feed_folders, "folder", "left"
    )
    reason = """
        CASE WHEN is_listable IS NULL THEN 'FOLDER_NOT_LISTABLE'
             WHEN by_active_feed THEN NULL
             WHEN NOT by_active_feed THEN 'FEED_INACTIVE'
             WHEN has_feed THEN 'NAME_NOT_MATCHED'
             ELSE 'NO_FEED' END"""
    age_hours = (
        f"floor({seconds_between('modified_at', timestamp_literal(now))} / 3600)"
    )
    return (
        join_skewed(files, folders, ["folder"])
        .join(matched, "file_path", "left")
        .selectExpr(
            *listing.files.columns, f"{reason} AS reason", f"{age_hours} AS age_hours"
        )
        .filter("reason IS NOT NULL")
    )


def summarize_landing_backlog(
    config: DataFrame,
    listing: Listing,
    audit: DataFrame,
    now: datetime,
    overdue_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Summarize each active feed's pending files (count, size and age) and its loaded files that were not moved."""
    feeds = resolve_feeds(config).filter("is_active")
    backlog = aggregate(
        with_load_history(claim_files(feeds, listing), audit, listing),
        ["config_id"],
        pending_files="count_if(is_pending)",
        pending_bytes="sum(size_bytes) FILTER (WHERE is_pending)",
        overdue_files=f"count_if(is_pending AND modified_at < {timestamp_literal(now - overdue_after)})",
        oldest_pending_at="min(modified_at) FILTER (WHERE is_pending)",
        leftover_files="count_if(NOT is_pending)",
    )
    return feeds.select("config_id").join(backlog, "config_id", "left").fillna(0)


def plan_catch_up_runs(
    config: DataFrame, listing: Listing, audit: DataFrame, bytes_per_run: int
) -> DataFrame:
    """Bin-pack each feed's pending files, in arrival order, into successive runs limited by `bytes_per_run`."""
    pending = with_load_history(
        claim_files(resolve_feeds(config), listing), audit, listing
    ).filter("is_pending")
    files = pending.select("file_path", "config_id", "modified_at", "size_bytes")
    packed = pack_in_order(
        files, "config_id", ["modified_at", "file_path"], "size_bytes", bytes_per_run
    )
    return packed.selectExpr(
        "file_path", "config_id", "bin_no AS run_no", "bin_fill AS bytes_so_far"
    )
