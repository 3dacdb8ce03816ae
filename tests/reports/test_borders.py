"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from tests.support.audits import make_audit_row, make_audit_df
from tests.support.dock import MOVE_TIMESTAMP, make_feed_config
from wharfline.functions.sql import with_columns
from wharfline.model import CONFIG_SCHEMA, LONG, TEXT, TIME, columns
from wharfline.reports import archive, audit, contents, feeds, targets
from wharfline.runtime import create_small_dataframe
from wharfline.site import Listing
from wharfline.sources.bodies import split_into_chunks

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)
ITEMS = "lake.shop.items"
FEED_LEVEL_SOURCE = {"source_file": "*", "source_path": "/in/items"}


def make_timestamp(days: int, seconds: float = 0) -> datetime:
    return MONDAY + timedelta(days, seconds)


def make_source_fields(file_name: str) -> dict:
    return {"source_file": file_name, "source_path": f"/in/items/{file_name}"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.orderBy(df.columns).toArrow().to_pylist()]


def config(spark, *feed_configs: dict) -> DataFrame:
    return create_small_dataframe(
        spark,
        [[feed[name] for name in CONFIG_SCHEMA.names] for feed in feed_configs],
        CONFIG_SCHEMA,
    )


def make_paths_df(spark, *paths: str) -> DataFrame:
    return create_small_dataframe(spark, zip(paths), columns(file_path=TEXT))


def test_run_summary_deduplicates_rows_and_counts_failed_move_under_both_statuses(
    spark,
):
    success_row = make_audit_row(1, make_timestamp(0, 10), records_written=5)
    rows = [
        success_row,
        success_row,
        success_row | {"status": "FAILED", "end_timestamp": make_timestamp(0, 99)},
        make_audit_row(1, make_timestamp(0, 20), "SKIPPED"),
        make_audit_row(2, make_timestamp(0, 5), "FAILED", **FEED_LEVEL_SOURCE),
        make_audit_row(2, make_timestamp(1), "SKIPPED", **FEED_LEVEL_SOURCE),
    ]
    assert collect_sorted_rows(audit.summarize_runs(make_audit_df(spark, rows))) == [
        ("20250106", make_timestamp(0, 5), make_timestamp(0, 99), 2, 1, 1, 1, 1, 0, 5),
        ("20250107", make_timestamp(1), make_timestamp(1, 1), 1, 0, 0, 0, 0, 1, 0),
    ]


def test_run_report_breaks_latest_run_tie_by_run_id_and_numbers_rows_in_order(spark):
    rows = [
        make_audit_row(3, make_timestamp(0), run_id="a"),
        make_audit_row(2, make_timestamp(0), run_id="b"),
        *[make_audit_row(1, make_timestamp(0), run_id="b")] * 2,
    ]
    assert collect_sorted_rows(
        audit.build_run_report(make_audit_df(spark, rows)).select("row_no", "config_id")
    ) == [(1, 1), (2, 2)]


def test_rollup_weeks_end_on_sunday_and_throughput_is_null_for_zero_duration(spark):
    rows = [
        make_audit_row(1, make_timestamp(7, -1), seconds=4, records_written=10),
        make_audit_row(2, make_timestamp(0), "FAILED", seconds=100),
        make_audit_row(1, make_timestamp(7), seconds=0, records_written=6),
        make_audit_row(1, make_timestamp(1), "SKIPPED"),
        make_audit_row(1, make_timestamp(2), "FAILED", **FEED_LEVEL_SOURCE),
    ]
    first_week = date(2025, 1, 6)
    second_week = date(2025, 1, 13)
    assert collect_sorted_rows(
        audit.build_load_volume_rollup(make_audit_df(spark, rows))
    ) == [
        (0, None, None, None, 3, 1 / 3, 16, 4),
        (1, first_week, None, None, 2, 0.5, 10, 2.5),
        (1, second_week, None, None, 1, 0, 6, None),
        (2, first_week, ITEMS, None, 2, 0.5, 10, 2.5),
        (2, second_week, ITEMS, None, 1, 0, 6, None),
        (3, first_week, ITEMS, 1, 1, 0, 10, 2.5),
        (3, first_week, ITEMS, 2, 1, 1, 0, None),
        (3, second_week, ITEMS, 1, 1, 0, 6, None),
    ]


def test_feed_is_stale_once_three_runs_start_after_last_load(spark):
    rows = [
        make_audit_row(1, make_timestamp(0), **make_source_fields(name))
        for name in "ab"
    ]
    rows += [
        make_audit_row(2, make_timestamp(1), seconds=0, **make_source_fields("c")),
        make_audit_row(3, make_timestamp(2), "FAILED"),
        make_audit_row(9, make_timestamp(3)),
    ]
    config_df = config(
        spark,
        make_feed_config(1),
        make_feed_config(2),
        make_feed_config(3),
        make_feed_config(9, active_flag=None),
    )
    assert collect_sorted_rows(
        audit.get_feed_freshness(config_df, make_audit_df(spark, rows))
    ) == [
        (1, make_timestamp(0, 1), "b", 3, "STALE"),
        (2, make_timestamp(1), "c", 2, "FRESH"),
        (3, None, None, None, "NEVER_LOADED"),
    ]


def test_failure_streak_ends_on_skipped_or_mixed_run_but_ignores_runs_without_feed(
    spark,
):
    rows = [
        make_audit_row(1, make_timestamp(day), "FAILED") for day in (0, 1, 3, 4, 5, 7)
    ]
    rows += [
        make_audit_row(1, make_timestamp(2), "SKIPPED"),
        make_audit_row(1, make_timestamp(4, 5)),
        make_audit_row(2, make_timestamp(6), "FAILED"),
    ]
    assert collect_sorted_rows(
        audit.find_failure_streaks(make_audit_df(spark, rows))
    ) == [
        (1, "20250106", 2, make_timestamp(0), make_timestamp(1, 1), False),
        (1, "20250111", 2, make_timestamp(5), make_timestamp(7, 1), True),
    ]


def test_retry_history_requires_strictly_later_success_for_recovery_and_ignores_failed_moves(
    spark,
):
    success_row = make_audit_row(1, make_timestamp(9), **make_source_fields("moved"))
    rows = [
        success_row,
        success_row | {"status": "FAILED"},
        make_audit_row(1, make_timestamp(0), **make_source_fields("a")),
        make_audit_row(1, make_timestamp(1, 9.9), **make_source_fields("a")),
    ]
    rows += [
        make_audit_row(
            1, make_timestamp(1, second), "FAILED", **make_source_fields("a")
        )
        for second in (0, 0, 2)
    ]
    rows += [
        make_audit_row(1, make_timestamp(3), "FAILED", **make_source_fields("b")),
        make_audit_row(1, make_timestamp(3), audit_id="tie", **make_source_fields("b")),
    ]
    assert collect_sorted_rows(
        audit.get_file_retry_history(make_audit_df(spark, rows))
    ) == [
        (1, "/in/items/a", 2, make_timestamp(1), make_timestamp(1, 9.9), 9),
        (1, "/in/items/b", 1, make_timestamp(3), None, None),
    ]


def test_delivery_is_expected_on_weekday_delivered_in_three_of_four_weeks(spark):
    weeks_by_feed = {1: (0, 1, 3), 2: (0, 1, 4), 3: (0, 2)}
    rows = [
        make_audit_row(config_id, make_timestamp(7 * week))
        for config_id in weeks_by_feed
        for week in weeks_by_feed[config_id]
    ]
    rows.append(make_audit_row(1, make_timestamp(14), "SKIPPED"))
    assert collect_sorted_rows(
        audit.find_missing_deliveries(make_audit_df(spark, rows))
    ) == [(1, date(2025, 1, 20), 4, 3)]


def test_volume_at_exactly_four_times_or_one_quarter_of_median_is_not_anomalous(spark):
    volumes = {
        latest_volume: [100] * 7 + [latest_volume]
        for latest_volume in (24, 25, 400, 401)
    }
    volumes |= {1: [100] * 6 + [9000], 2: [100] * 4 + [101] * 4 + [403]}
    rows = [
        make_audit_row(config_id, make_timestamp(2 * day), records_written=n)
        for config_id in volumes
        for day, n in enumerate(volumes[config_id])
    ]
    assert collect_sorted_rows(
        audit.detect_volume_anomalies(make_audit_df(spark, rows + rows))
    ) == [
        (2, date(2025, 1, 22), 403, 100.5, "HIGH"),
        (24, date(2025, 1, 20), 24, 100, "LOW"),
        (401, date(2025, 1, 20), 401, 100, "HIGH"),
    ]


def test_count_reconciliation_assigns_first_matching_verdict(spark):
    audit_counts = {
        "ok": (2, 2),
        "missing": (1, 1),
        "short": (2, 2),
        "unequal": (2, 1),
        "nothing": (0, 0),
    }
    rows = [
        make_audit_row(
            1,
            make_timestamp(0),
            audit_id=name,
            records_read=read,
            records_written=written,
            **make_source_fields(name),
        )
        for name, (read, written) in audit_counts.items()
    ]
    target_rows = [
        ("20250106", 1, f"/in/items/{name}")
        for name in ("ok", "ok", "short", "unequal", "stray")
    ]
    target_df = create_small_dataframe(
        spark,
        target_rows,
        columns(_run_id=TEXT, _config_id=LONG, _source_file_path=TEXT),
    )
    report_df = targets.reconcile_counts(
        make_audit_df(spark, rows + rows), {ITEMS: target_df}
    )
    assert collect_sorted_rows(
        report_df.selectExpr(
            "substr(source_path, 11) AS name", "records_read", "rows_found", "verdict"
        )
    ) == [
        ("missing", 1, 0, "MISSING"),
        ("nothing", 0, 0, "OK"),
        ("ok", 2, 2, "OK"),
        ("short", 2, 1, "MISMATCH"),
        ("stray", None, 1, "UNAUDITED"),
        ("unequal", 2, 1, "MISMATCH"),
    ]


def test_move_reconciliation_expects_one_moved_file_per_attempt(spark):
    rows = [
        make_audit_row(1, make_timestamp(day), **make_source_fields(name))
        for day, name in enumerate(["fine", "twice", "twice", "unmoved"])
    ]
    rows += [
        rows[-1] | {"status": "FAILED"},
        make_audit_row(404, make_timestamp(0), **make_source_fields("fine")),
    ]
    moved_df = make_paths_df(
        spark,
        *[
            f"/done/items/{MOVE_TIMESTAMP}_{name}"
            for name in ("fine", "twice", "unmoved")
        ],
        "/done/items/twice",
    )
    assert collect_sorted_rows(
        archive.reconcile_moved_files(
            config(spark, make_feed_config(1)), make_audit_df(spark, rows), moved_df
        )
    ) == [
        (1, "twice", 2, 1, 0, 0),
        (1, "unmoved", 0, 1, 1, 0),
        (404, "fine", 1, 0, 0, 0),
    ]


def test_feeds_conflict_only_on_shared_files_or_overwritten_target(spark):
    config_df = config(
        spark,
        make_feed_config(0, active_flag=False, load_type="OVERWRITE"),
        make_feed_config(1, file_name_pattern="a*"),
        make_feed_config(2),
        make_feed_config(3, file_name_pattern="z*"),
        make_feed_config(4, "rates"),
        make_feed_config(5, "rates", load_type=" overwrite"),
        make_feed_config(6, "rates", load_type="OVERWRITE"),
        make_feed_config(7, "alone", load_type="OVERWRITE"),
    )
    listing = Listing(
        spark.sql("SELECT '/in/items' AS folder"),
        make_paths_df(spark, *map("/in/items/{}".format, "aAb")),
    )
    assert collect_sorted_rows(feeds.find_feed_conflicts(config_df, listing)) == [
        ("OVERWRITTEN", 4, 6, None),
        ("OVERWRITTEN", 5, 6, None),
        ("OVERWRITTEN", 6, 5, None),
        ("SHADOWED", 2, 1, 2),
    ]


def test_header_drift_ignores_case_and_line_endings_but_detects_order_and_whitespace(
    spark,
):
    deliveries = [
        ("z", 0, "a,b"),
        ("m", 1, "\ufeff\r\nA,B\r\n"),
        ("n", 1, "b,a"),
        ("blank", 2, " "),
        ("a", 3, "b, a,c"),
    ]
    rows = [(name, make_timestamp(day), content) for name, day, content in deliveries]
    files_df = create_small_dataframe(
        spark, rows, columns(file_path=TEXT, modified_at=TIME, content=TEXT)
    )
    config_exprs = {
        "config_id": "1",
        "file_format": "'CSV'",
        "delimiter": "','",
        "header_flag": "true",
    }
    assert collect_sorted_rows(
        contents.detect_header_drift(
            split_into_chunks(with_columns(files_df, **config_exprs))
        )
    ) == [
        ("a", 1, "n", [" a", "c"], ["a"], False),
        ("n", 1, "m", [], [], True),
    ]
