"""Monitoring tables maintained by streaming from the audit trail and target tables.

These streams set no watermark, so late rows are never dropped. By default they use the RocksDB
state store, which is not limited by executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wharfline.functions.paths import (
    parse_move_time,
    parse_original_name,
    parent_folder,
)
from wharfline.functions.sql import aggregate, with_columns, quoted
from wharfline.functions.text import seconds_between
from wharfline.operators.keys import deduplicate_by_key, join_stream, join_skewed
from wharfline.plans.feeds import resolve_feeds
from wharfline.reports.audit import IS_FILE_ROW, get_successful_loads
from wharfline.runtime import union_all
from wharfline.site import Site
from wharfline.streaming.sinks import LiveTable


def track_current_state(
    site: Site, name: str, df: DataFrame, key_column: str, value_columns: Sequence[str]
) -> LiveTable:
    """Track each key's latest `value_columns` and its first and last load times, breaking ties by greatest value."""
    key_column, value_columns = quoted(key_column), list(map(quoted, value_columns))
    load_time_exprs = (
        "_ingestion_timestamp AS first_loaded_at",
        "_ingestion_timestamp AS last_loaded_at",
    )
    changes_df = df.filter(f"{key_column} IS NOT NULL").selectExpr(
        key_column, *value_columns, *load_time_exprs
    )

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        latest_sql = f"max(struct(last_loaded_at, {', '.join(value_columns)}))"
        merged_df = aggregate(
            versions_df,
            [key_column],
            first_loaded_at="min(first_loaded_at)",
            latest=latest_sql,
        )
        return merged_df.selectExpr(
            key_column,
            *(f"latest.{column}" for column in value_columns),
            "first_loaded_at",
            "latest.last_loaded_at",
        )

    return LiveTable(site, name, changes_df, merge_versions)


def track_hourly_counts(site: Site, name: str, audit_df: DataFrame) -> LiveTable:
    """Track attempt and record counts per clock hour, target and status, deduplicating audit rows."""
    group_keys = ["window_start", "target_table", "status"]
    windowed_df = with_columns(
        audit_df, window_start="date_trunc('hour', start_timestamp)"
    )
    totals_df = aggregate(
        windowed_df.select(
            "audit_id", *group_keys, "records_read", "records_written"
        ).dropDuplicates(["audit_id", "status"]),
        group_keys,
        attempts="count(*)",
        records_read="sum(records_read)",
        records_written="sum(records_written)",
    )

    def get_latest_totals(updates_df: DataFrame) -> DataFrame:
        # A key's attempt count increases with every update, so the maximum identifies the latest one.
        latest_df = aggregate(
            updates_df,
            group_keys,
            latest="max(struct(attempts, records_read, records_written))",
        )
        return latest_df.select(*group_keys, "latest.*")

    return LiveTable(site, name, totals_df, get_latest_totals, "update")


def track_archive_confirmations(
    site: Site,
    name: str,
    audit_df: DataFrame,
    archived_df: DataFrame,
    config_df: DataFrame,
    min_delay: timedelta = timedelta(minutes=-1),
    max_delay: timedelta = timedelta(minutes=10),
) -> LiveTable:
    """Match each successful load to its first archive move, if any, from `min_delay` to `max_delay` after the load.

    A load is emitted immediately as unconfirmed, and again whenever the stream-stream join matches a move.
    The join key includes a time bucket, so loads of a file name that is reused daily match only their own moves.
    """
    start_sql, end_sql = (
        f"unix_micros(end_timestamp) + {delay // timedelta(microseconds=1)}"
        for delay in (min_delay, max_delay)
    )
    bucket_micros = max((max_delay - min_delay) // timedelta(microseconds=1), 1)
    folders_df = resolve_feeds(config_df).selectExpr(
        "config_id", "archive_folder AS folder"
    )
    load_keys = ["audit_id", "config_id", "source_path"]
    loads_df = get_successful_loads(audit_df).filter(IS_FILE_ROW)
    buckets_sql = f"explode(sequence(({start_sql}) DIV {bucket_micros}, ({end_sql}) DIV {bucket_micros}))"
    moves_df = archived_df.selectExpr(
        f"{parent_folder('file_path')} AS folder",
        f"{parse_original_name('file_path')} AS source_file",
        f"unix_micros({parse_move_time('file_path')}) AS moved_at",
        "file_path AS archive_file",
        f"floor({seconds_between('modified_at', parse_move_time('file_path'))}) AS wait_seconds",
    )
    matched_df = (
        with_columns(
            join_stream(
                loads_df.select(*load_keys, "source_file", "end_timestamp"),
                folders_df,
                "config_id",
            ),
            slot=buckets_sql,
        )
        .join(
            with_columns(moves_df, slot=f"moved_at DIV {bucket_micros}"),
            ["folder", "source_file", "slot"],
        )
        .filter(f"moved_at BETWEEN {start_sql} AND {end_sql}")
        .select(*load_keys, "archive_file", "wait_seconds")
    )
    # A load's candidate files differ only in their move timestamp prefix, so the minimum path is the earliest move.
    return LiveTable(
        site,
        name,
        union_all([matched_df, loads_df.select(*load_keys)]),
        lambda df: deduplicate_by_key(df, load_keys),
    )


def track_feed_health(
    site: Site,
    name: str,
    audit_df: DataFrame,
    checkpoint: str,
    alert_threshold: int = 3,
) -> DataStreamWriter:
    """Track each feed's last status, last success and failures since, setting `alert` at `alert_threshold` failures.

    A separate state table retains the audit rows that can still affect the result: each feed's latest row, its
    latest success and subsequent failures. Keeping them unaggregated avoids skew for feeds with many failures,
    and lets a late-arriving success clear only the failures that precede it.
    """
    health_table = site.table(name)
    state_table = site.table(f"{name}_evidence")
    open_failure_sql = (
        "(status = 'FAILED' AND (end_timestamp <= last_success_at) IS NOT TRUE)"
    )
    retention_sql = f"{open_failure_sql} OR end_timestamp = last_at OR (status = 'SUCCESS' AND end_timestamp = last_success_at)"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = (
            batch_df.union(state_table.read().select(*batch_df.columns))
            if state_table.exists()
            else batch_df
        )
        last_success_sql = "max(end_timestamp) FILTER (WHERE status = 'SUCCESS')"
        latest_df = deduplicate_by_key(
            history_df.drop("audit_id"),
            ["config_id"],
            ["end_timestamp"],
            last_success_at=last_success_sql,
        )
        latest_df = latest_df.withColumnsRenamed(
            {"status": "last_status", "end_timestamp": "last_at"}
        )
        retained_df = state_table.replace(
            join_skewed(history_df, latest_df, ["config_id"])
            .filter(retention_sql)
            .distinct()
        )
        health_df = aggregate(
            retained_df,
            ["config_id", "last_status", "last_success_at"],
            open_failures=f"count_if({open_failure_sql})",
        )
        health_table.replace(
            with_columns(health_df, alert=f"open_failures >= {alert_threshold}")
        )

    events_df = audit_df.select("audit_id", "status", "config_id", "end_timestamp")
    return events_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
