"""Distributed next-fit bin packing of each group's ordered items.

A bin boundary depends on all preceding items, but a group may be too large for one task. Items
are therefore range-partitioned into slices, whose bin boundaries depend on earlier slices only
through the fill level of the open bin:

1. Summarize each slice's end state for every position at which the open bin could close.
2. Scan those summaries in order, one row per slice, to compute each slice's start state.
3. Pack each slice's items from its start state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, StructType

from wharfline.model import LONG, columns
from wharfline.operators.ordering import SLICE_COLUMN, assign_range_slices

_LONG_ARRAY = ArrayType(LONG)
_SLICE_SUMMARY_SCHEMA = columns(
    slice=LONG,
    first_key=LONG,
    last_key=LONG,
    reach=_LONG_ARRAY,
    bins=_LONG_ARRAY,
    fill=_LONG_ARRAY,
)
_SLICE_START_SCHEMA = columns(**{SLICE_COLUMN: LONG}, _open_bin=LONG, _open_fill=LONG)


def pack_in_order(
    df: DataFrame, key: str, order_by: Sequence[str], size_col: str, capacity: int
) -> DataFrame:
    """Add `bin_no`, starting at 1 for each value of the integer `key`, and `bin_fill`, the bin's running size.

    An empty bin accepts an item of any size. Further items are added while the total stays within `capacity`.
    """
    sliced_df = assign_range_slices(df, [key, *order_by])
    sort_items = partial(
        pd.DataFrame.sort_values, by=[key, *order_by], ignore_index=True
    )

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = sort_items(pdf)
        return _summarize_slice(
            pdf[SLICE_COLUMN].iat[0],
            pdf[key].to_numpy(),
            pdf[size_col].to_numpy(),
            capacity,
        )

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = sort_items(pdf)
        start_state = pdf.pop("_open_bin").iat[0], pdf.pop("_open_fill").iat[0]
        bin_no, bin_fill = _pack_slice(
            pdf[key].to_numpy(), pdf[size_col].to_numpy(), capacity, *start_state
        )
        return pdf.drop(columns=SLICE_COLUMN).assign(bin_no=bin_no, bin_fill=bin_fill)

    summaries_df = sliced_df.groupBy(SLICE_COLUMN).applyInPandas(
        summarize, _SLICE_SUMMARY_SCHEMA
    )
    start_states_df = (
        summaries_df.repartition(1)
        .sortWithinPartitions("slice")
        .mapInPandas(partial(_propagate_open_bins, capacity), _SLICE_START_SCHEMA)
    )
    output_schema = StructType([*df.schema, *columns(bin_no=LONG, bin_fill=LONG)])
    return (
        sliced_df.join(broadcast(start_states_df), SLICE_COLUMN)
        .groupBy(SLICE_COLUMN)
        .applyInPandas(pack, output_schema)
    )


def _compute_bin_ends(
    keys: np.ndarray, sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix sums of `sizes` and the exclusive end index of a bin starting at each item."""
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    capacity_ends = (
        np.searchsorted(prefix_sums, prefix_sums[:-1] + capacity, side="right") - 1
    )
    return prefix_sums, np.clip(
        capacity_ends,
        np.arange(1, len(keys) + 1),
        np.searchsorted(keys, keys, side="right"),
    )


def _summarize_slice(
    slice_id: int, keys: np.ndarray, sizes: np.ndarray, capacity: int
) -> pd.DataFrame:
    """Compute the last key's bin count and the last bin's fill for each possible start of the first new bin."""
    prefix_sums, bin_ends = _compute_bin_ends(keys, sizes, capacity)
    is_last_bin = bin_ends == len(keys)
    jump_targets = np.where(is_last_bin, np.arange(len(keys)), bin_ends)
    bin_counts = ((keys == keys[-1]) & ~is_last_bin).astype(np.int64)
    while not is_last_bin[jump_targets].all():
        bin_counts = bin_counts + bin_counts[jump_targets]
        jump_targets = jump_targets[jump_targets]
    first_key_count = np.searchsorted(keys, keys[0], side="right")
    max_fitting_items = min(
        np.searchsorted(prefix_sums, capacity, side="right") - 1, first_key_count
    )
    candidates = slice(max_fitting_items + 1)
    row = (
        slice_id,
        keys[0],
        keys[-1],
        prefix_sums[candidates],
        bin_counts[candidates] + 1,
        prefix_sums[-1] - prefix_sums[jump_targets[candidates]],
    )
    return pd.DataFrame([row], columns=_SLICE_SUMMARY_SCHEMA.names)


def _count_fitting_items(
    prefix_sums: np.ndarray, capacity: int, open_bin: int, open_fill: int
) -> int:
    """Count the leading items of a slice that still fit in the open bin."""
    return (
        max(np.searchsorted(prefix_sums, capacity - open_fill, side="right") - 1, 0)
        if open_bin
        else 0
    )


def _propagate_open_bins(
    capacity: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Scan the ordered slice summaries and yield the open bin's number and fill at the start of each slice."""
    previous_key, open_bin, open_fill = None, 0, 0
    for batch in batches:
        start_states = []
        for summary in batch.itertuples():
            if summary.first_key != previous_key:
                open_bin, open_fill = 0, 0
            start_states.append((summary.slice, open_bin, open_fill))
            num_fitting = _count_fitting_items(
                summary.reach, capacity, open_bin, open_fill
            )
            if num_fitting == len(summary.bins):
                open_fill += summary.reach[num_fitting]
            else:
                open_bin = summary.bins[num_fitting] + (
                    open_bin if summary.first_key == summary.last_key else 0
                )
                open_fill = summary.fill[num_fitting]
            previous_key = summary.last_key
        yield pd.DataFrame(start_states, columns=_SLICE_START_SCHEMA.names)


def _pack_slice(
    keys: np.ndarray, sizes: np.ndarray, capacity: int, open_bin: int, open_fill: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin number and running bin fill for each item in a slice."""
    prefix_sums, bin_ends = _compute_bin_ends(keys, sizes, capacity)
    is_first_key = keys == keys[0]
    num_fitting = _count_fitting_items(
        prefix_sums[: is_first_key.sum() + 1], capacity, open_bin, open_fill
    )
    is_bin_start = np.zeros(len(keys), dtype=bool)
    position = num_fitting
    while position < len(keys):
        is_bin_start[position], position = True, bin_ends[position]
    bin_no = (
        pd.Series(is_bin_start).groupby(keys).cumsum().to_numpy()
        + open_bin * is_first_key
    )
    bin_fill = prefix_sums[1:] - np.maximum.accumulate(
        np.where(is_bin_start, prefix_sums[:-1], 0)
    )
    bin_fill[:num_fitting] += open_fill
    return bin_no, bin_fill
