"""Streaming jobs run against a snapshot replay, with one stop and restart from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharfline.model import LOAD_KEY
from wharfline.plans.loading import count_rows_per_load
from wharfline.queries.rehearsal import CONFIG, create_landing_sandbox, create_sandbox
from wharfline.queries.snapshot import ORDERS, Snapshot
from wharfline.runtime import new_scratch_folder_uri
from wharfline.streaming import monitors
from wharfline.streaming.ingestion import ingest_arrivals, read_stream_audit
from wharfline.streaming.registration import register_uploads
from wharfline.streaming.replay import Replay, run_with_restart
from wharfline.streaming.sinks import LiveTable


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest files for APPEND feeds as they arrive and return their audit rows with target row counts."""
    snapshot = Snapshot(spark, folder)
    site = create_landing_sandbox(snapshot)
    checkpoint = new_scratch_folder_uri(spark, "stream")
    arrivals = Replay(snapshot.listing.files)
    listing = snapshot.listing._replace(files=arrivals.stream)
    run_with_restart(
        ingest_arrivals(site, listing, checkpoint, lambda: snapshot.now), arrivals
    )

    audit = read_stream_audit(site, checkpoint)
    tables = [
        site.table(name)
        for (name,) in audit.select("target_table").distinct().collect()
    ]
    row_counts = count_rows_per_load(
        site, [table.read() for table in tables if table.exists()]
    )
    audit_with_counts = audit.join(row_counts, list(LOAD_KEY.values()), "left")
    output_cols = (
        "source_path",
        "config_id",
        "target_table",
        "status",
        "records_written",
    )
    return audit_with_counts.selectExpr(
        *output_cols, "zeroifnull(rows_stored) AS rows_in_target"
    )


def stream_register_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a stream of out-of-order config uploads and return the updated config table."""
    snapshot = Snapshot(spark, folder)
    site = create_sandbox(snapshot, CONFIG)
    uploads = Replay(snapshot["config_uploads"])
    run_with_restart(
        register_uploads(site, uploads.stream, new_scratch_folder_uri(spark, "stream")),
        uploads,
    )
    return site.config.read()


def stream_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the orders table into a table of each order's current state and return the result."""
    snapshot = Snapshot(spark, folder)
    value_cols = ["order_ts", "order_status", "amount"]
    site = create_sandbox(snapshot)
    orders = Replay(
        snapshot[ORDERS].select("order_id", *value_cols, "_ingestion_timestamp")
    )
    table = monitors.track_current_state(
        site, "lake.retail.current_orders", orders.stream, "order_id", value_cols
    )
    return _run_to_completion(spark, table, orders)


def stream_audit_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the audit stream into hourly status and record counts per target."""
    snapshot = Snapshot(spark, folder)
    site = create_sandbox(snapshot)
    audit = Replay(snapshot.audit)
    return _run_to_completion(
        spark,
        monitors.track_hourly_counts(site, "control.audit_hourly", audit.stream),
        audit,
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Track each feed's state from the audit stream, with an alert after three failures without a success."""
    snapshot = Snapshot(spark, folder)
    table_name = "control.feed_health"
    site = create_sandbox(snapshot)
    audit = Replay(snapshot.audit)
    run_with_restart(
        monitors.track_feed_health(
            site, table_name, audit.stream, new_scratch_folder_uri(spark, "stream")
        ),
        audit,
    )
    return site.table(table_name).read()


def stream_confirm_archiving(spark: SparkSession, folder: str) -> DataFrame:
    """Join the load stream to the archive move stream; unarchived loads have null archive columns."""
    snapshot = Snapshot(spark, folder)
    audit = Replay(snapshot.audit)
    moved_files = Replay(snapshot.moved.select("file_path", "modified_at"))
    table = monitors.track_archive_confirmations(
        create_sandbox(snapshot),
        "control.archive_confirmations",
        audit.stream,
        moved_files.stream,
        snapshot.config,
    )
    return _run_to_completion(spark, table, audit, moved_files)


def _run_to_completion(
    spark: SparkSession, table: LiveTable, *replays: Replay
) -> DataFrame:
    run_with_restart(table.writer(new_scratch_folder_uri(spark, "stream")), *replays)
    return table.settle()
