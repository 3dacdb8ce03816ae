"""Tests for deduplication, upserts and lookup joins."""

from __future__ import annotations

from collections import Counter

from tests.support.comparing import sorted_rows
from tests.support.sessions import get_physical_plan, settings
from wharfline.operators.keys import (
    deduplicate_by_key,
    join_stream,
    join_skewed,
    upsert,
)


def test_deduplicate_keeps_latest_row_and_breaks_ties_by_min_value_nulls_last(spark):
    df = spark.sql("""
        SELECT k, timestamp_seconds(t) AS at, v FROM VALUES
            (1, 5, 'z'), (1, 4, 'a'), (1, NULL, 'a'), (2, 5, NULL), (2, 5, 'b'), (2, 5, 'B'), (NULL, NULL, NULL)
            AS r(k, t, v)""")
    deduped_df = deduplicate_by_key(df, ["k"], ["at"], versions="count(*)")
    assert sorted_rows(deduped_df.drop("at")) == [
        (None, None, 1),
        (1, "z", 3),
        (2, "B", 3),
    ]
    assert "partial_min" in get_physical_plan(
        deduped_df
    ) and "Window" not in get_physical_plan(deduped_df)


def test_upsert_overwrites_with_nulls_and_preserves_keep_columns(spark):
    target_df = spark.sql(
        "FROM VALUES (1, 'old', 10), (2, 'old', NULL) AS r(k, v, created)"
    )
    source_df = spark.sql(
        "FROM VALUES (2, NULL, 30), (3, 'new', 30) AS r(k, v, created)"
    )
    merged_df = upsert(target_df, source_df, ["k"], keep=["created"])
    assert sorted_rows(merged_df) == [(1, "old", 10), (2, None, None), (3, "new", 30)]


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
    }
    key_expr = "nullif(if(id % 3 = 0, 0, id), 1) AS k"
    df = spark.range(60_000, numPartitions=8).selectExpr(
        key_expr, "md5(string(id)) AS v"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_skewed(df, df.groupBy("k").count(), ["k"])
        counts = {row.k: row["count"] for row in joined_df.collect()}
        assert "skew=true" in get_physical_plan(joined_df)
    assert (counts[0], counts[2], counts[None]) == (20_000, 1, None)


def test_uses_salted_join_when_static_table_is_too_large_to_broadcast(spark):
    df = spark.range(3000).selectExpr("least(id, 5) AS k", "id")
    static_df = spark.range(1, 9).selectExpr("id AS k")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        broadcast_df = join_stream(df, static_df, "k")
        salted_df = join_stream(df, static_df, "k", broadcast_up_to=10)
        assert (
            sorted_rows(broadcast_df) == sorted_rows(salted_df) == sorted_rows(df)[1:]
        )
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(salted_df)
        assert (
            max(
                Counter(salted_df.selectExpr("spark_partition_id()").collect()).values()
            )
            < 1000
        )
