"""Streaming ingestion that appends and audits each file exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wharfline.functions.sql import aggregate, with_columns, literal
from wharfline.model import AUDIT_SCHEMA, Run, utc_now
from wharfline.plans.discovery import (
    claim_files,
    get_already_loaded_outcomes,
    with_load_history,
)
from wharfline.plans.feeds import resolve_feeds
from wharfline.plans.ingestion import run_audit
from wharfline.plans.loading import process_files, route_files, write_audit
from wharfline.plans.restarts import with_unaudited_row_counts
from wharfline.runtime import run_in_parallel, materialize, passing_scratch
from wharfline.site import Listing, Site
from wharfline.sources import storage


def watch_folder(site: Site, folder: str) -> Listing:
    """Return a recursive streaming listing of a folder for `ingest_arrivals`, without opening any files.

    Spark's file source skips empty files, hidden files and reused names; the batch jobs handle those.
    """
    uri = site.locate(folder)
    schema_ddl = "path string, modificationTime timestamp, length long, content binary"
    files_df = site.spark.readStream.load(
        uri, "binaryFile", schema_ddl, recursiveFileLookup=True, ignoreMissingFiles=True
    )
    file_path_sql = f"concat({literal(folder.rstrip('/'))}, substr(path, {len(uri) + 1})) AS file_path"
    folders_df = resolve_feeds(site.config.read()).select("folder")
    return Listing(
        folders_df, files_df.selectExpr(file_path_sql, "length AS size_bytes")
    )


def ingest_arrivals(
    site: Site,
    arrivals: Listing,
    checkpoint: str,
    clock: Callable[[], datetime] = utc_now,
) -> DataStreamWriter:
    """Build a stream writer that loads files for APPEND feeds from the `arrivals.files` stream.

    OVERWRITE feeds are left to the batch job, since their result depends on file order.
    Each micro-batch is a run whose ID is stored with the checkpoint. If Spark replays a micro-batch,
    files the run has already audited are skipped and rows it has already written are not duplicated.
    Scratch folders are cleaned up after each micro-batch.
    """

    @passing_scratch(site.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id_path = f"{checkpoint}/runs/{batch_id}"
        is_replay = storage.exists(run_id_path)
        if not is_replay:
            storage.write_text_atomically(run_id_path, Run().id)
        run = Run(storage.read_text(run_id_path), clock)

        listing = Listing(
            arrivals.folders,
            aggregate(batch_df, ["file_path"], size_bytes="max(size_bytes)"),
        )
        matched_df = claim_files(resolve_feeds(site.config.read()), listing).filter(
            "load_type = 'APPEND'"
        )
        matched_df = materialize(
            with_load_history(matched_df, site.audit.read(), listing)
        )
        if is_replay:
            matched_df = _exclude_audited_files(site, matched_df, run)
        pending_df = matched_df.filter("is_pending")
        if is_replay:
            pending_df = with_unaudited_row_counts(
                site, pending_df, run, own_rows_only=True
            )
        steps = [
            lambda: process_files(site, pending_df, run),
            lambda: write_audit(site, get_already_loaded_outcomes(matched_df), run),
        ]
        run_in_parallel(site.spark, steps)

    return arrivals.files.writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(process_batch)


def read_stream_audit(site: Site, checkpoint: str) -> DataFrame:
    """Return the audit rows written by the stream that uses this checkpoint."""
    storage.create_folder(f"{checkpoint}/runs")
    run_ids_df = site.spark.read.text(f"{checkpoint}/runs").toDF("run_id")
    return (
        site.audit.read()
        .join(run_ids_df, "run_id", "left_semi")
        .select(AUDIT_SCHEMA.names)
    )


def _exclude_audited_files(site: Site, matched_df: DataFrame, run: Run) -> DataFrame:
    """Return the files an interrupted run did not audit, and archive any it loaded but did not move."""
    join_keys = ["config_id", "source_path"]
    audit_df = run_audit(site, run)
    loaded_df = matched_df.join(
        audit_df.filter("status = 'SUCCESS'"), join_keys, "left_semi"
    )
    unarchived_df = loaded_df.join(
        site.list_folders(loaded_df).files, "file_path", "left_semi"
    )
    route_files(
        site, with_columns(unarchived_df, status="'SUCCESS'", verdict="'LOADED'"), run
    )
    return matched_df.join(audit_df, join_keys, "left_anti")
