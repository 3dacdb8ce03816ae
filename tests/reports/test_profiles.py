"""Tests that column profiles are exact regardless of the number of partitions."""

from __future__ import annotations

import re

from tests.support.comparing import sorted_rows
from tests.support.sessions import get_physical_plan
from wharfline.reports.targets import profile_columns


def make_loaded_df(spark, row_count: int):
    text_expr = "element_at(array(NULL, 'a', 'A', ' é😀'), int(id % 4) + 1) AS text"
    return spark.range(row_count).selectExpr(
        "id DIV 8 AS number", text_expr, "'run' AS _run_id"
    )


def test_distinct_counts_deduplicate_values_across_slices(spark):
    profile_df = profile_columns(make_loaded_df(spark, 800), bytes_per_task=10_000)
    assert sorted_rows(profile_df) == [
        ("run", "number", 800, 0, 100, None, None),
        ("run", "text", 800, 200, 3, 200, 3),
    ]


def test_empty_table_returns_empty_profile(spark):
    assert profile_columns(make_loaded_df(spark, 0)).collect() == []


def test_shuffle_partition_count_scales_with_table_size(spark):
    def get_partition_counts(row_count: int) -> list[int]:
        plan = get_physical_plan(profile_columns(make_loaded_df(spark, row_count)))
        return [
            int(count)
            for count in re.findall(r"Exchange .*(?:text|slice)#\d+\)?, (\d+)\)", plan)
        ]

    small_counts = get_partition_counts(10_000_000)
    large_counts = get_partition_counts(40_000_000)
    assert len(small_counts) == len(large_counts) == 2
    assert min(large_counts) >= 3 * max(small_counts)
