"""Reports on the audit trail. Rows with the same `audit_id` and `status` are duplicates and are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wharfline.functions.sql import aggregate, with_columns, literal
from wharfline.functions.text import micros_between, seconds_between
from wharfline.operators.keys import join_skewed
from wharfline.operators.ordering import with_row_number, with_running_total
from wharfline.runtime import union_all

# IS_FILE_ROW matches file-level rather than feed-level audit rows; IS_ATTEMPT also excludes skipped files.
IS_FILE_ROW = "endswith(source_path, concat('/', source_file))"
IS_ATTEMPT = f"({IS_FILE_ROW} AND status IN ('SUCCESS', 'FAILED'))"
LOAD_SECONDS = seconds_between("start_timestamp", "end_timestamp")


def deduplicate_audit_events(audit: DataFrame, *select_exprs: str) -> DataFrame:
    """Deduplicate audit rows, selecting only `audit_id`, `status` and `select_exprs` to reduce shuffle size."""
    return audit.selectExpr("audit_id", "status", *select_exprs).distinct()


def get_successful_loads(audit: DataFrame) -> DataFrame:
    """Return the audit rows for successfully loaded files."""
    return audit.filter("status = 'SUCCESS'")


def failures(audit: DataFrame) -> DataFrame:
    """Return the audit rows for failed files and feeds."""
    return audit.filter("status = 'FAILED'")


def get_daily_volumes(audit: DataFrame) -> DataFrame:
    """Return the total `records` written by successful loads per feed and `load_day`."""
    loads = deduplicate_audit_events(
        get_successful_loads(audit),
        "config_id",
        "date(start_timestamp) AS load_day",
        "records_written",
    )
    return aggregate(loads, ["config_id", "load_day"], records="sum(records_written)")


def summarize_feed_runs(audit: DataFrame) -> DataFrame:
    """Return one row per feed and run, with start and end times and `failed` and `loaded` flags.

    Aggregating to run level keeps per-feed window partitions small regardless of file count.
    """
    return aggregate(
        audit,
        ["config_id", "run_id"],
        started_at="min(start_timestamp)",
        ended_at="max(end_timestamp)",
        failed="bool_or(status = 'FAILED')",
        loaded="bool_or(status = 'SUCCESS')",
    )


def build_run_report(audit: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return a run's audit rows, numbered by start time. Defaults to the latest run."""
    if run_id is None:
        run_id = audit.selectExpr(
            "coalesce(max(struct(start_timestamp, run_id)).run_id, '')"
        ).first()[0]
    run_events = audit.filter(f"run_id = {literal(run_id)}").distinct()
    order_by = ["start_timestamp", "config_id", "source_path", "audit_id", "status"]
    return with_row_number(run_events, order_by, "row_no").selectExpr(
        "row_no", "* EXCEPT (row_no)"
    )


def summarize_runs(audit: DataFrame) -> DataFrame:
    """Summarize each run's time range, feed count, file- and feed-level status counts, and records written."""
    select_cols = (
        "run_id",
        "config_id",
        "start_timestamp",
        "end_timestamp",
        "records_written",
    )
    return aggregate(
        deduplicate_audit_events(audit, *select_cols, f"{IS_FILE_ROW} AS is_file"),
        ["run_id"],
        started_at="min(start_timestamp)",
        ended_at="max(end_timestamp)",
        feeds="count(DISTINCT config_id)",
        files_loaded="count_if(is_file AND status = 'SUCCESS')",
        files_failed="count_if(is_file AND status = 'FAILED')",
        files_skipped="count_if(is_file AND status = 'SKIPPED')",
        feeds_failed="count_if(NOT is_file AND status = 'FAILED')",
        feeds_skipped="count_if(NOT is_file AND status = 'SKIPPED')",
        records_written=_sum_if_success_sql("records_written"),
    )


def build_load_volume_rollup(audit: DataFrame) -> DataFrame:
    """Roll up attempts, failure rate, records and throughput by week, target and feed, with subtotals."""
    attempts = deduplicate_audit_events(
        audit.filter(IS_ATTEMPT),
        "trunc(date(start_timestamp), 'week') AS week_start",
        "target_table",
        "config_id",
        "records_written",
        f"{micros_between('start_timestamp', 'end_timestamp')} AS micros",
    )
    records_sql = _sum_if_success_sql("records_written")
    micros_sql = _sum_if_success_sql("micros")
    totals = attempts.rollup("week_start", "target_table", "config_id").agg(
        expr("3 - bit_count(grouping_id()) AS level"),
        expr("count(*) AS attempts"),
        expr("count_if(status = 'FAILED') / count(*) AS failure_rate"),
        expr(f"{records_sql} AS records_written"),
        expr(
            f"if({micros_sql} > 0, {records_sql} / ({micros_sql} / 1e6), NULL) AS records_per_second"
        ),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def get_feed_freshness(
    config: DataFrame, audit: DataFrame, stale_after_runs: int = 3
) -> DataFrame:
    """Return each active feed's last successful load and the number of runs started since."""
    latest_load_sql = "max(struct(end_timestamp, source_file))"
    latest_loads = aggregate(
        get_successful_loads(audit),
        ["config_id"],
        at=f"{latest_load_sql}.end_timestamp",
        last_file=f"{latest_load_sql}.source_file",
    )
    feeds = (
        config.filter("active_flag")
        .select("config_id")
        .join(latest_loads, "config_id", "left")
    )
    runs = aggregate(audit, ["run_id"], at="min(start_timestamp)")
    # Union feeds and runs into one timeline, newest first, and use a running count to avoid a cross join.
    timeline = with_columns(union_all([feeds, runs]), age="-unix_micros(at)")
    with_run_counts = with_running_total(
        timeline, ["age", "run_id", "config_id"], "int(run_id IS NOT NULL)", "runs"
    )
    state_sql = f"CASE WHEN at IS NULL THEN 'NEVER_LOADED' WHEN runs >= {stale_after_runs} THEN 'STALE' ELSE 'FRESH' END"
    return with_run_counts.filter("run_id IS NULL").selectExpr(
        "config_id",
        "at AS last_success_at",
        "last_file",
        "nvl2(at, runs, NULL) AS runs_since",
        f"{state_sql} AS state",
    )


def summarize_failure_causes(audit: DataFrame) -> DataFrame:
    """Group failures by target and the first line of the error message, masking quoted text and numbers."""
    cause_sql = r"regexp_extract(error_message, r'^[^\r\n]*', 0)"
    for pattern, mask in (("'[^']*'", "?"), ("[0-9]+", "#")):
        cause_sql = f"regexp_replace({cause_sql}, {literal(pattern)}, {literal(mask)})"
    return aggregate(
        deduplicate_audit_events(
            failures(audit),
            "target_table",
            f"trim({cause_sql}) AS cause",
            "config_id",
            "start_timestamp",
        ),
        ["target_table", "cause"],
        failures="count(*)",
        feeds="count(DISTINCT config_id)",
        first_seen="min(start_timestamp)",
        last_seen="max(start_timestamp)",
    )


def find_failure_streaks(audit: DataFrame, min_streak_length: int = 2) -> DataFrame:
    """Find streaks of consecutive runs in which a feed failed and loaded nothing."""
    window_sql = "OVER (PARTITION BY config_id ORDER BY started_at, run_id)"
    is_failed_run = "(failed AND NOT loaded)"
    runs = with_columns(
        summarize_feed_runs(audit),
        good_runs=f"count_if(NOT {is_failed_run}) {window_sql}",
        is_last=f"lead(run_id) {window_sql} IS NULL",
    )
    streaks = aggregate(
        runs.filter(is_failed_run),
        ["config_id", "good_runs"],
        first_run_id="min(struct(started_at, run_id)).run_id",
        runs="count(*)",
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        ongoing="bool_or(is_last)",
    )
    return streaks.filter(f"runs >= {min_streak_length}").drop("good_runs")


def get_file_retry_history(audit: DataFrame) -> DataFrame:
    """Return the failure count and first successful retry time for each file that failed to load."""
    file_keys = ["config_id", "source_path"]
    file_events = audit.filter(IS_FILE_ROW)
    # A FAILED row that shares its audit_id with a SUCCESS row records a failed move, not a failed load.
    failed_loads = deduplicate_audit_events(
        failures(file_events), *file_keys, "start_timestamp"
    ).join(get_successful_loads(file_events), "audit_id", "left_anti")
    failed_files = aggregate(
        failed_loads,
        file_keys,
        failures="count(*)",
        first_failed_at="min(start_timestamp)",
    )
    successful_retries = join_skewed(
        get_successful_loads(file_events), failed_files, file_keys, "inner"
    ).filter("start_timestamp > first_failed_at")
    retry_history = failed_files.join(
        aggregate(successful_retries, file_keys, recovered_at="min(start_timestamp)"),
        file_keys,
        "left",
    )
    return with_columns(
        retry_history,
        seconds_to_recover=f"floor({seconds_between('first_failed_at', 'recovered_at')})",
    )


def find_missing_deliveries(
    audit: DataFrame, min_weeks: int = 4, min_delivery_rate: float = 0.75
) -> DataFrame:
    """Find dates on which a feed delivered no files although it usually delivers on that weekday."""
    daily_activity = aggregate(
        audit,
        ["config_id", "date(start_timestamp) AS day"],
        tried=f"bool_or({IS_ATTEMPT})",
    )
    # Both arrays have at most one element per calendar day, regardless of the feed's file count.
    feeds = aggregate(
        daily_activity,
        ["config_id"],
        span="sequence(min(day), max(day))",
        delivered="collect_list(if(tried, day, NULL))",
    )
    gaps = feeds.selectExpr("*", "explode(array_except(span, delivered)) AS missed_day")
    return gaps.selectExpr(
        "config_id",
        "missed_day",
        "bigint(size(filter(span, other -> weekday(other) = weekday(missed_day)))) AS weekdays_in_span",
        "bigint(size(filter(delivered, other -> weekday(other) = weekday(missed_day)))) AS weekdays_delivered",
    ).filter(
        f"weekdays_in_span >= {min_weeks} AND weekdays_delivered >= {min_delivery_rate} * weekdays_in_span"
    )


def detect_volume_anomalies(
    audit: DataFrame,
    factor: int = 4,
    lookback_days: int = 14,
    min_history_days: int = 7,
) -> DataFrame:
    """Find days when a feed's record count is over `factor` times higher or lower than its median for recent load days."""
    window_sql = f"PARTITION BY config_id ORDER BY load_day ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    daily_volumes = with_columns(
        get_daily_volumes(audit),
        recent=f"sort_array(collect_list(records) OVER ({window_sql}))",
    )
    median_sql = (
        "(get(recent, (size(recent) - 1) >> 1) + get(recent, size(recent) >> 1)) / 2"
    )
    with_baseline = daily_volumes.filter(
        f"size(recent) >= {min_history_days}"
    ).selectExpr("* EXCEPT (recent)", f"{median_sql} AS baseline")
    direction_sql = f"CASE WHEN records > {factor} * baseline THEN 'HIGH' WHEN {factor} * records < baseline THEN 'LOW' END"
    return with_columns(with_baseline, direction=direction_sql).filter(
        "direction IS NOT NULL"
    )


def compute_load_time_percentiles(
    audit: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate p50, p90 and p99 load times per target, with a rank error of 1 / `accuracy`."""
    percentiles_sql = f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {accuracy})"
    return aggregate(
        deduplicate_audit_events(
            get_successful_loads(audit), "target_table", f"{LOAD_SECONDS} AS seconds"
        ),
        ["target_table"],
        loads="count(*)",
        p50_seconds=f"{percentiles_sql}[0]",
        p90_seconds=f"{percentiles_sql}[1]",
        p99_seconds=f"{percentiles_sql}[2]",
    )


def _sum_if_success_sql(value_col: str) -> str:
    return f"sum(if(status = 'SUCCESS', {value_col}, 0))"
