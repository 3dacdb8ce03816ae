"""Recovery jobs that run in a sandbox copy of the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharfline.functions.sql import aggregate
from wharfline.model import APPEND, LOAD_KEY
from wharfline.plans import recovery
from wharfline.plans.feeds import build_target_filter
from wharfline.plans.ingestion import ingest
from wharfline.queries.rehearsal import (
    create_landing_sandbox,
    create_moved_files_sandbox,
)
from wharfline.queries.snapshot import ORDERS, Snapshot


def resume_interrupted_run(spark: SparkSession, folder: str) -> DataFrame:
    """Resume order feeds interrupted between the data write and the audit write, without duplicating rows.

    Returns one row per loadable pending file with its action: LOADED, RECOVERED, or FAILED if partially written.
    """
    snapshot = Snapshot(spark, folder)
    feed_filter = build_target_filter(ORDERS, APPEND)
    site = create_landing_sandbox(snapshot, feed_filter)
    file_keys = ["config_id", "source_path"]
    outcomes = ingest(site, snapshot.new_run(), feed_filter, resume=True)
    row_counts = aggregate(
        site.table(ORDERS).read().withColumnsRenamed(LOAD_KEY),
        file_keys,
        row_count="count(*)",
    )
    loadable = outcomes.filter("verdict != 'REJECTED'").join(
        row_counts, file_keys, "left"
    )
    return loadable.selectExpr(
        *file_keys,
        "records_read AS records",
        "rows_present AS rows_before",
        "if(status = 'SUCCESS', verdict, 'FAILED') AS action",
        "zeroifnull(row_count) AS rows_after",
    )


def finish_stalled_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Archive loaded files after an interruption between the audit write and the move, skipping redeliveries."""
    moves = recovery.finish_stalled_moves(
        create_landing_sandbox(Snapshot(spark, folder))
    )
    final_path = "if(stored_path = file_path, file_path, destination) AS final_path"
    return moves.selectExpr("file_path", "config_id", "loaded_at", "action", final_path)


def reload_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load files redelivered since their last successful load and return their outcomes."""
    snapshot = Snapshot(spark, folder)
    outcomes = recovery.reload_redelivered(
        create_landing_sandbox(snapshot), snapshot.new_run()
    )
    return outcomes.select(
        "config_id", "source_path", "earlier_loads", "status", "records_written"
    )


def replay_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Retry quarantined files with the current config, loading those whose failure was transient."""
    snapshot = Snapshot(spark, folder)
    return recovery.replay_quarantined(
        create_moved_files_sandbox(snapshot), snapshot.new_run(), snapshot.moved
    )


def restore_lost_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Restore missing order loads from the archive and report the restored row counts and quantities."""
    snapshot = Snapshot(spark, folder)
    site = create_moved_files_sandbox(snapshot)
    load_keys = list(LOAD_KEY.values())
    outcomes = recovery.restore_lost_loads(
        site, snapshot.new_run(), ORDERS, snapshot.moved
    )
    orders = site.table(ORDERS).read().withColumnsRenamed(LOAD_KEY)
    return outcomes.join(
        aggregate(orders, load_keys, quantity_restored="sum(quantity)"),
        load_keys,
        "left",
    ).fillna(0)
