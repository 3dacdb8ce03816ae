"""Tests that validate approximate aggregates and samples against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

from tests.support.comparing import connect_duckdb, sorted_rows
from tests.support.sessions import get_physical_plan
from wharfline.queries import audit, targets
from wharfline.reports import sketches


def test_distinct_counts_from_merged_sketches_are_within_tolerance(spark):
    df = spark.range(90_000).selectExpr(
        "id",
        "if(id < 30000, NULL, id % 45000) AS key",
        "timestamp_seconds(86400 * (id DIV 30000)) AS _ingestion_timestamp",
    )
    partial_sketches = [
        sketches.build_daily_sketches(df.filter(predicate), ["key"])
        for predicate in ("id < 50000", "id >= 50000")
    ]

    daily_rows = sorted_rows(
        sketches.estimate_distinct_counts(
            partial_sketches[0].union(partial_sketches[1]), ["key"]
        )
    )

    for (_, row_count, *estimates), exact_counts in zip(
        daily_rows, [(0, 0), (30_000, 30_000), (30_000, 45_000)], strict=True
    ):
        assert row_count == 30_000
        assert all(
            abs(estimate - count) <= 0.03 * count
            for estimate, count in zip(estimates, exact_counts, strict=True)
        )


def test_snapshot_distinct_order_and_customer_counts_are_within_tolerance(
    spark, data_folder
):
    exact_result = connect_duckdb(data_folder / "sf0.01").sql("""
        SELECT DISTINCT day, count(*) OVER daily,
            count(DISTINCT order_id) OVER daily, count(DISTINCT customer_id) OVER daily,
            count(DISTINCT order_id) OVER so_far, count(DISTINCT customer_id) OVER so_far
        FROM (SELECT *, _ingestion_timestamp::date AS day FROM bronze_orders)
        WINDOW daily AS (PARTITION BY day), so_far AS (ORDER BY day) ORDER BY day""")
    estimated_rows = sorted_rows(
        targets.approx_distinct_keys(spark, str(data_folder / "sf0.01"))
    )
    for actual, expected in zip(estimated_rows, exact_result.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_finds_hot_keys_in_high_cardinality_column(spark):
    key_expr = """
        CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN -1
             WHEN id % 150 = 2 THEN -2 WHEN id % 333 = 5 THEN -3 ELSE id END"""
    df = spark.range(300_000).selectExpr(f"{key_expr} AS key", "bigint(NULL) AS never")

    hot_keys = sorted_rows(sketches.find_hot_keys(df, ["key", "never"]))

    assert [row[:3] for row in hot_keys] == [("key", -2, 200_000), ("key", -1, 200_000)]
    assert all(
        abs(row[3] - count) <= 200 for row, count in zip(hot_keys, [2000, 100_000])
    )


def test_snapshot_hot_key_counts_are_within_tolerance(spark, data_folder):
    orders = (
        connect_duckdb(data_folder / "sf0.01")
        .sql("FROM bronze_orders")
        .to_arrow_table()
    )
    hot_keys = sorted_rows(targets.approx_hot_keys(spark, str(data_folder / "sf0.01")))
    for key_column in ("customer_id", "product_id", "_config_id"):
        counts = Counter(orders[key_column].drop_null().to_pylist())
        estimates = {
            key: row_count
            for column, key, total, row_count in hot_keys
            if (column, total) == (key_column, counts.total())
        }
        assert {
            key for key, count in counts.items() if count >= counts.total() / 100
        } <= estimates.keys()
        assert all(
            abs(estimates[key] - counts[key]) <= counts.total() / 200 <= counts[key]
            for key in estimates
        )


def test_load_time_percentiles_are_within_rank_tolerance(spark, data_folder):
    exact_result = connect_duckdb(data_folder / "sf0.1").sql(
        """
        SELECT target_table, list_sort(list((epoch_us(end_timestamp) - epoch_us(start_timestamp)) / 1e6))
        FROM (SELECT DISTINCT * FROM load_audit WHERE status = 'SUCCESS') GROUP BY ALL ORDER BY ALL"""
    )
    estimated_rows = sorted_rows(
        audit.approx_load_percentiles(spark, str(data_folder / "sf0.1"))
    )
    for (target, load_count, *estimates), (expected_target, durations) in zip(
        estimated_rows, exact_result.fetchall(), strict=True
    ):
        assert (target, load_count) == (expected_target, len(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            tolerance = 0.002 * load_count + 1
            assert estimate in durations
            first_rank = bisect_left(durations, estimate) + 1
            last_rank = bisect_right(durations, estimate)
            assert (
                first_rank - tolerance <= quantile * load_count <= last_rank + tolerance
            )


def test_sample_is_uniform_with_duplicate_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id DIV 100 AS feed", "if(id % 100 < 70, NULL, id) AS value"
    )
    sampled_rows = sorted_rows(sketches.sample_per_group(df, "feed", 10))

    assert sorted((feed, sample_no) for sample_no, feed, _ in sampled_rows) == [
        (f, n) for f in range(300) for n in range(1, 11)
    ]
    value_counts = Counter(value for *_, value in sampled_rows)
    assert abs(value_counts.pop(None) - 2100) < 4 * sqrt(3000 * 0.7 * 0.3)
    assert set(value_counts.values()) == {1}


def test_sample_ignores_row_order_and_keeps_all_rows_of_small_groups(spark):
    df = spark.range(1003).selectExpr(
        "id >= 1000 AS is_small", "if(is_small, 7, id) AS value"
    )
    sample_df = sketches.sample_per_group(df, "is_small", 5)

    assert sorted_rows(sample_df) == sorted_rows(
        sketches.sample_per_group(df.repartition(3), "is_small", 5)
    )
    assert sorted_rows(sample_df.filter("is_small")) == [
        (sample_no, True, 7) for sample_no in (1, 2, 3)
    ]
    assert "BroadcastHashJoin" in next(
        line for line in get_physical_plan(sample_df).splitlines() if "LeftSemi" in line
    )


def test_review_sample_contains_rows_from_every_feed(spark, data_folder):
    sample_df = targets.sample_rows_for_review(spark, str(data_folder / "sf0.001"))
    sampled_orders_df = sample_df.drop("sample_no", "feed_rows")
    orders_df = spark.read.parquet(
        str(data_folder / "sf0.001/bronze_orders.parquet")
    ).select(sampled_orders_df.columns)

    assert sampled_orders_df.exceptAll(orders_df).count() == 0
    feed_counts = sorted_rows(orders_df.groupBy("_config_id").count())
    assert sorted_rows(sample_df.groupBy("_config_id", "feed_rows").count()) == [
        (f, n, min(n, 20)) for f, n in feed_counts
    ]
