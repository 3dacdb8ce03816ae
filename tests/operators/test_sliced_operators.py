"""Tests that operators which split a large group across tasks match a sequential reference implementation."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest

from tests.support.comparing import sorted_rows
from tests.support.sessions import settings
from wharfline.model import LONG, columns
from wharfline.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    with_adjacent_rows,
    with_running_total,
)
from wharfline.operators.packing import pack_in_order
from wharfline.runtime import create_small_dataframe


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing, which would merge these small inputs into a single slice."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_items(count: int, sizes: list[int]) -> list[tuple[int, int, int]]:
    """Build sorted (key, position, size) rows, skewed so that one key has more than half of them."""
    rng = random.Random(count)
    keys = [rng.choice([5, rng.randint(0, 9)]) for _ in range(count)]
    return sorted(
        (key, position, rng.choice(sizes)) for position, key in enumerate(keys)
    )


def make_shuffled_df(spark, items):
    return create_small_dataframe(
        spark,
        random.Random(0).sample(items, len(items)),
        columns(k=LONG, position=LONG, size=LONG),
    )


def test_splits_hot_key_into_balanced_slices(spark):
    sliced_df = assign_range_slices(
        make_shuffled_df(spark, make_items(2000, [1])), ["k", "position"]
    )
    assert (
        max(count for _, count in sliced_df.groupBy(SLICE_COLUMN).count().collect())
        < 500
    )


@pytest.mark.parametrize("count", [0, 3, 500])
def test_running_totals(spark, count):
    items = make_items(count, [-2, 0, 7])
    totals_df = with_running_total(
        make_shuffled_df(spark, items), ["k", "position"], "size", "total"
    )
    assert [total for *_, total in sorted_rows(totals_df)] == list(
        accumulate(size for *_, size in items)
    )


@pytest.mark.parametrize("count", [0, 3, 500])
def test_adjacent_rows(spark, count):
    items, expected = make_items(count, [1]), []
    for key, group in groupby(items, lambda item: item[0]):
        positions = [None, *(position for _, position, _ in group), None]
        expected += [
            (key, *window) for window in zip(positions[1:], positions, positions[2:])
        ]
    result_df = with_adjacent_rows(make_shuffled_df(spark, items), ["k"], ["position"])
    result_df = result_df.selectExpr(
        "k", "position", "previous.position AS before", "next.position AS after"
    )
    assert sorted_rows(result_df) == expected


@pytest.mark.parametrize(
    ("count", "sizes", "capacity"),
    [
        (0, [1], 10),
        (5, [4, 6], 10),
        (600, [0, 0, 1, 3, 5, 10, 25], 10),
        (601, [0, 1, 2], 150),
        (602, [0], 10),
    ],
)
def test_packing(spark, count, sizes, capacity):
    items, expected = make_items(count, sizes), []
    for _, group in groupby(items, lambda item: item[0]):
        bin_no, used_capacity = 0, 0
        for item in group:
            if bin_no == 0 or used_capacity + item[2] > capacity:
                bin_no, used_capacity = bin_no + 1, 0
            used_capacity += item[2]
            expected.append((*item, bin_no, used_capacity))
    assert (
        sorted_rows(
            pack_in_order(
                make_shuffled_df(spark, items), "k", ["position"], "size", capacity
            )
        )
        == expected
    )
