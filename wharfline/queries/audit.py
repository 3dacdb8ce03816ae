"""Reports and predictions from the snapshot's audit trail and archive."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wharfline.learning import error_groups, failure_risk, load_times, volumes
from wharfline.queries.rehearsal import create_sandbox
from wharfline.queries.snapshot import CUSTOMERS, ORDERS, Snapshot
from wharfline.reports import archive, audit
from wharfline.runtime import union_all

# The last two weeks of the history are held out from the models, and the last week from the forecast.
HOLDOUT_START = datetime(2025, 2, 17, tzinfo=UTC)
FORECAST_START = date(2025, 2, 24)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run's audit rows, ordered by start time."""
    return audit.build_run_report(Snapshot(spark, folder).audit)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's time span, feeds, file outcomes and record counts."""
    return audit.summarize_runs(Snapshot(spark, folder).audit)


def load_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly load volume, failure rate and throughput by target and feed, with subtotals."""
    return audit.build_load_volume_rollup(Snapshot(spark, folder).audit)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active feed's last load time and the number of runs since then."""
    snapshot = Snapshot(spark, folder)
    return audit.get_feed_freshness(snapshot.config, snapshot.audit)


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures by cause, masking paths, names and numbers in the error messages."""
    return audit.summarize_failure_causes(Snapshot(spark, folder).audit)


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages: consecutive runs in which a feed failed and loaded nothing."""
    return audit.find_failure_streaks(Snapshot(spark, folder).audit)


def file_retry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each failed file eventually loaded, and its time to recovery."""
    return audit.get_file_retry_history(Snapshot(spark, folder).audit)


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a feed delivered nothing although it usually delivers on that weekday."""
    return audit.find_missing_deliveries(Snapshot(spark, folder).audit)


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a feed's record count was far above or below its recent baseline."""
    return audit.detect_volume_anomalies(Snapshot(spark, folder).audit)


def approx_load_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles for each target's typical and tail load times."""
    return audit.compute_load_time_percentiles(Snapshot(spark, folder).audit)


def reconcile_moved_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find processed files whose copies in the archive or error folder do not match the audit trail."""
    snapshot = Snapshot(spark, folder)
    return archive.reconcile_moved_files(
        snapshot.config, snapshot.audit, snapshot.moved
    )


def archive_retention_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Save the paths of moved files past their retention period and return totals by folder. Deletes nothing."""
    snapshot = Snapshot(spark, folder)
    files = archive.add_expiry_status(snapshot.config, snapshot.moved, snapshot.now)
    create_sandbox(snapshot).control_table("expired_files").replace(
        files.filter("expired").select("file_path")
    )
    return archive.summarize_retention(files)


def trace_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each customer's rows to their source files and to each file's archived copy."""
    snapshot = Snapshot(spark, folder)
    rows = union_all([snapshot[ORDERS], snapshot[CUSTOMERS]])
    return archive.trace_keys_to_source_files(
        rows, "customer_id", snapshot.config, snapshot.moved
    )


def predict_load_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted load times for the holdout period, training on the earlier weeks."""
    snapshot = Snapshot(spark, folder)
    return load_times.predict_load_seconds(
        snapshot.audit, snapshot.config, HOLDOUT_START
    )


def predict_feed_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted failure risk and actual outcome for each feed and run in the holdout period."""
    return failure_risk.predict_feed_failure(
        Snapshot(spark, folder).audit, HOLDOUT_START
    )


def forecast_feed_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's forecast and actual daily record counts for the last week of the history."""
    return volumes.forecast_feed_volume(Snapshot(spark, folder).audit, FORECAST_START)


def group_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster error messages by cause, flagging causes first seen in the last two weeks as new."""
    return error_groups.group_error_messages(
        Snapshot(spark, folder).audit, HOLDOUT_START
    )
