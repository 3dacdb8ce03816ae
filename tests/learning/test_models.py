"""Tests that the models beat simple baselines on the holdout period without data leakage."""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support.audits import make_audit_row, make_audit_df
from tests.support.comparing import connect_duckdb, sorted_rows
from tests.support.dock import NOW
from wharfline.learning import error_groups, failure_risk, load_times, volumes
from wharfline.model import CONFIG_SCHEMA
from wharfline.queries import audit
from wharfline.runtime import create_small_dataframe

_ONE_DAY = timedelta(days=1)


def test_load_time_model_beats_median_baseline(spark, data_folder):
    predictions = (
        audit.predict_load_seconds(spark, str(data_folder / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    ((median,),) = (
        connect_duckdb(data_folder / "sf0.1")
        .sql(f"""
        SELECT median(epoch(end_timestamp - start_timestamp)) FROM (SELECT DISTINCT * FROM load_audit)
        WHERE status = 'SUCCESS' AND start_timestamp < '{audit.HOLDOUT_START}'""")
        .fetchall()
    )

    assert predictions.audit_id.is_unique and (predictions.predicted_seconds >= 0).all()
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae <= 0.6 * (median - predictions.actual_seconds).abs().mean()


def test_load_time_model_scales_with_size_and_excludes_holdout_from_training(spark):
    config_df = create_small_dataframe(spark, [], CONFIG_SCHEMA)
    train_rows = [
        make_audit_row(1, NOW - day * _ONE_DAY, seconds=2 + day, records_read=100 * day)
        for day in range(1, 41)
    ]
    holdout_rows = [
        make_audit_row(1, NOW, seconds=9999, records_read=1000),
        make_audit_row(2, NOW, seconds=-5, target_table="new"),
    ]

    rows = sorted_rows(
        load_times.predict_load_seconds(
            make_audit_df(spark, train_rows + holdout_rows * 2), config_df, NOW
        )
    )
    untrained_df = load_times.predict_load_seconds(
        make_audit_df(spark, holdout_rows), config_df, NOW
    )

    assert [(actual, round(predicted)) for *_, actual, predicted in rows] == [
        (9999, 12),
        (-5, 2),
    ]
    assert sorted_rows(untrained_df.select("predicted_seconds")) == [(0,), (0,)]


def test_failure_risk_ranks_failed_runs_higher(spark, data_folder):
    runs = (
        audit.predict_feed_failure(spark, str(data_folder / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    num_failed = runs.failed.sum()
    num_succeeded = (~runs.failed).sum()
    auc = (runs.risk.rank()[runs.failed].sum() - num_failed * (num_failed + 1) / 2) / (
        num_failed * num_succeeded
    )
    assert min(num_failed, num_succeeded) >= 300 and runs.risk.between(0, 1).all()
    assert auc >= 0.7


def test_failure_risk_uses_only_previously_completed_runs(spark):
    history = [
        make_audit_row(
            feed, NOW - day * _ONE_DAY, "FAILED" if (feed + day) % 10 < 3 else "SUCCESS"
        )
        for feed in range(10)
        for day in range(1, 30)
    ]
    hour = timedelta(hours=1)
    new_feed_rows = [
        make_audit_row(20, NOW, "FAILED", seconds=7200),
        make_audit_row(20, NOW + hour, run_id="overlapping"),
        make_audit_row(21, NOW),
        make_audit_row(22, NOW, "FAILED"),
        make_audit_row(22, NOW + hour, run_id="after"),
    ]
    *cold_start_runs, run_with_history = sorted_rows(
        failure_risk.predict_feed_failure(
            make_audit_df(spark, history + new_feed_rows), NOW
        )
    )
    assert len({risk for *_, risk in cold_start_runs}) == 1
    assert run_with_history[-1] > cold_start_runs[0][-1]


def test_failure_risk_is_constant_for_single_class_training_data(spark):
    audit_df = make_audit_df(
        spark,
        [
            make_audit_row(1, NOW - _ONE_DAY),
            make_audit_row(1, NOW, "FAILED"),
            make_audit_row(1, NOW + _ONE_DAY),
        ],
    )
    ((risk,),) = (
        failure_risk.predict_feed_failure(audit_df, NOW)
        .select("risk")
        .distinct()
        .collect()
    )
    assert isinstance(risk, float) and 0 < risk < 1


def test_volume_forecast_beats_per_feed_mean_baseline(spark, data_folder):
    forecast = (
        audit.forecast_feed_volume(spark, str(data_folder / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    feed_means = (
        connect_duckdb(data_folder / "sf0.1")
        .sql(
            f"""
        SELECT config_id, sum(records_written) / (DATE '{audit.FORECAST_START}' - min(start_timestamp)::date)
        FROM (SELECT DISTINCT * FROM load_audit)
        WHERE status = 'SUCCESS' AND start_timestamp < '{audit.FORECAST_START}' GROUP BY ALL"""
        )
        .fetchall()
    )

    assert len(forecast) == 7 * len(feed_means)
    total_abs_error = (forecast.predicted_records - forecast.actual_records).abs().sum()
    assert (
        total_abs_error
        <= 0.9
        * (forecast.config_id.map(dict(feed_means)) - forecast.actual_records)
        .abs()
        .sum()
    )


def test_volume_forecast_captures_weekly_seasonality_and_ignores_backfill(spark):
    weekly_rows = [
        make_audit_row(1, NOW - weeks * 7 * _ONE_DAY, records_written=n)
        for weeks, n in enumerate([555, 10, 9000, 10])
    ]
    audit_df = make_audit_df(
        spark,
        [
            *weekly_rows,
            *weekly_rows,
            make_audit_row(2, NOW - _ONE_DAY, records_written=4),
            make_audit_row(3, NOW),
        ],
    )

    forecast = sorted_rows(volumes.forecast_feed_volume(audit_df, NOW.date()))

    assert [(feed, *records) for feed, _, *records in forecast] == [(1, 555, 10)] + [
        (1, 0, 0)
    ] * 6 + [(2, 0, 4)] * 7


def test_groups_errors_by_template_and_flags_new_groups(spark):
    # Three synthetic error templates with varying values and stack frames. The last has only recent occurrences.
    templates = [
        "Read timed out after {n} ms for /data/{n}.csv",
        "Permission denied for user{n} on the folder",
        "Checksum {n} does not match the manifest",
    ]
    rng = random.Random(5)
    rows = [make_audit_row(1, NOW - 99 * _ONE_DAY, "FAILED")]
    for i in range(63):
        stack_trace = "".join(
            f"\n\tat io.Step{rng.randrange(4)}.run(line {rng.randrange(99)})"
            for _ in range(3)
        )
        message = (
            templates[2 if i >= 60 else i % 2].format(n=rng.randrange(10**6))
            + stack_trace
        )
        rows.append(
            make_audit_row(
                i % 7, NOW + (i - 60) * _ONE_DAY, "FAILED", error_message=message
            )
        )

    groups_df = error_groups.group_error_messages(
        make_audit_df(spark, rows + rows[:9]), NOW
    )

    assert sorted_rows(groups_df.select("template", "failures", "is_new")) == [
        (None, 1, False),
        ("Checksum <*> does not match the manifest", 3, True),
        ("Permission denied for <*> on the folder", 30, False),
        ("Read timed out after <*> ms for <*>", 30, False),
    ]


def test_snapshot_failures_cluster_into_few_groups(spark, data_folder):
    groups = audit.group_error_messages(spark, str(data_folder / "sf0.01")).collect()
    failed_ids = connect_duckdb(data_folder / "sf0.01").sql(
        "SELECT DISTINCT audit_id FROM load_audit WHERE status = 'FAILED'"
    )
    assert (
        sum(group.failures for group in groups)
        == len(failed_ids.fetchall())
        > 10 * len(groups)
        > 30
    )
