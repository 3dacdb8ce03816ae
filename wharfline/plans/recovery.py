"""Recovery jobs for interrupted runs, transient failures and data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wharfline.functions.paths import file_name, build_destination_path
from wharfline.functions.sql import aggregate, with_columns, literal
from wharfline.model import LOAD_KEY, Run
from wharfline.operators.keys import join_skewed
from wharfline.plans.discovery import match_first_feed, summarize_moved_copies
from wharfline.plans.feeds import resolve_feeds
from wharfline.plans.ingestion import build_manifest
from wharfline.plans.loading import load_files, count_rows_per_load
from wharfline.plans.restarts import process_once
from wharfline.runtime import materialize, union_all
from wharfline.site import Site
from wharfline.sources.storage import move_files


def finish_stalled_moves(site: Site) -> DataFrame:
    """Archive files that were loaded but never moved, using their load timestamp in the archive path.

    A file modified after its load is a redelivery under the same name and is left in place.
    """
    action = """
        CASE WHEN modified_at > loaded_at THEN 'REDELIVERED'
             WHEN archive_folder IS NULL THEN 'NO_DESTINATION'
             ELSE 'ARCHIVED' END"""
    destination = f"if({action} = 'ARCHIVED', {build_destination_path('archive_folder', 'loaded_at', 'source_file')}, NULL)"
    stalled = with_columns(
        build_manifest(site).claimed.filter("NOT is_pending"),
        action=action,
        destination=destination,
    )
    return move_files(
        stalled.select("file_path", "config_id", "loaded_at", "action", "destination"),
        site.locate,
    )


def reload_redelivered(site: Site, run: Run) -> DataFrame:
    """Load files redelivered since their last load, for source systems that reuse file names.

    Returns their outcomes with `earlier_loads`, the number of runs that previously loaded the path.
    """
    join_keys = ["config_id", "source_path"]
    history = aggregate(
        site.audit.read().filter("status = 'SUCCESS'"),
        join_keys,
        earlier_loads="count(DISTINCT run_id)",
    )
    redelivered = build_manifest(site).claimed.filter("modified_at > loaded_at")
    return process_once(site, redelivered, run, "reload").join(history, join_keys)


def replay_quarantined(
    site: Site, run: Run, inventory: DataFrame | None = None
) -> DataFrame:
    """Retry each file's latest quarantined copy with the current config; return one row per feed and file name.

    OVERWRITE feeds are excluded so that a stale snapshot never replaces a newer one. Loaded files are
    archived and the rest stay quarantined. `inventory` lists the moved files as `file_path`, `size_bytes` and
    `is_cold`, for storage with an offline tier; by default it is built by listing the folders.
    """
    feeds = resolve_feeds(site.config.read()).filter(
        "is_active AND load_type = 'APPEND'"
    )
    # Read from the error folder instead of the landing folder, and leave files that fail again in place.
    feeds = with_columns(
        feeds,
        landing_folder="folder",
        folder="error_folder",
        error_folder="string(NULL)",
    )
    file_keys = ["config_id", "source_file"]
    loaded = (
        site.audit.read()
        .filter("status = 'SUCCESS'")
        .selectExpr(*file_keys, "true AS is_loaded")
        .distinct()
    )
    candidates = with_columns(
        match_first_feed(feeds, _get_moved_copies(site, feeds, inventory)).join(
            loaded, file_keys, "left"
        ),
        source_path="concat(coalesce(landing_folder, ''), '/', source_file)",
        outcome="CASE WHEN is_loaded THEN 'ALREADY_LOADED' WHEN is_cold THEN 'COLD' END",
    )
    candidates = materialize(candidates)
    load_outcomes = process_once(
        site, candidates.filter("outcome IS NULL"), run, "replay"
    )
    return union_all(
        [load_outcomes, candidates.filter("outcome IS NOT NULL")]
    ).selectExpr(
        *file_keys,
        "file_path",
        "coalesce(outcome, if(status = 'SUCCESS', 'LOADED', 'FAILED')) AS outcome",
        "zeroifnull(records_written) AS records_written",
    )


def restore_lost_loads(
    site: Site, run: Run, target_table: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Restore from the archive any loads that were audited as successful but have no rows in the target.

    Restored rows keep their original run id, feed and path, so the audit trail stays valid and the job
    is idempotent. The archive is not modified. For `inventory`, see `replay_quarantined`.
    """
    load_keys = list(LOAD_KEY.values())
    audited = site.audit.read().filter(
        f"status = 'SUCCESS' AND target_table = {literal(target_table)}"
    )
    missing_loads = (
        audited.select(*load_keys)
        .distinct()
        .join(
            count_rows_per_load(site, [site.table(target_table).read()]),
            load_keys,
            "anti",
        )
    )

    feeds = resolve_feeds(with_columns(site.config.read(), load_type="'APPEND'"))
    feeds = with_columns(
        feeds, folder="archive_folder", target_table=literal(target_table)
    )
    to_restore = with_columns(missing_loads, source_file=file_name("source_path")).join(
        feeds, "config_id", "left"
    )
    with_copies = join_skewed(
        to_restore,
        _get_moved_copies(site, to_restore, inventory),
        ["folder", "source_file"],
    )
    skip_reason = (
        "CASE WHEN file_path IS NULL THEN 'NO_COPY' WHEN is_cold THEN 'COLD' END"
    )
    candidates = materialize(with_columns(with_copies, outcome=skip_reason))
    load_outcomes = load_files(site, candidates.filter("outcome IS NULL"), run)
    return union_all(
        [load_outcomes, candidates.filter("outcome IS NOT NULL")]
    ).selectExpr(
        *load_keys,
        "file_path AS archive_file",
        "coalesce(outcome, if(status = 'SUCCESS', 'RESTORED', 'FAILED')) AS outcome",
        "zeroifnull(records_written) AS rows_restored",
    )


def _get_moved_copies(
    site: Site, folders: DataFrame, inventory: DataFrame | None
) -> DataFrame:
    if inventory is None:
        inventory = with_columns(site.list_folders(folders).files, is_cold="false")
    return summarize_moved_copies(
        inventory.select("file_path", "size_bytes", "is_cold")
    )
