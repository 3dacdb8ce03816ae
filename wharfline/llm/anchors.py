"""Winnowing prefilter that cheaply prunes passages that cannot be duplicates, with no false negatives.

The anchor of a passage is the minimum hash of its byte n-grams (Schleimer et al., "Winnowing", 2003).
Identical passages have the same anchor, and consecutive passages usually share one, so a run of a few
dozen passages is shuffled as a single small record.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wharfline.llm.arrays import (
    flatten_bytes,
    hash_to_buckets,
    duplicate_mask,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from wharfline.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    compute_num_buckets,
    unpack_records,
    map_chunks,
    map_buckets,
    pack_records,
)

_MAX_RUN_LENGTH = 128
_CACHE_BLOCK_BYTES = 1 << 15
_TEXT_BYTES_PER_BATCH = 8 << 20
# A run is `size` consecutive suffixes with the same anchor. `seen` counts that anchor's runs in the source batch.
# One run takes the count to the anchor's bucket; the rest are known to be shared, so they hold zero and are salted.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("start", "<i4"),
        ("size", "<i2"),
        ("seen", "<i4"),
        ("doc_id", "<i8"),
    ]
)


def find_runs_with_shared_anchors(
    texts: DataFrame, min_bytes: int, hot_above: int
) -> DataFrame:
    """Return runs of candidate duplicate passages in binary texts as `doc_id`, `start`, `size` and `anchor`.

    For each anchor with more than `hot_above` runs, one run is flagged as `hot`.
    """
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    num_buckets = compute_num_buckets(
        texts.sparkSession, total_bytes, _TEXT_BYTES_PER_BATCH
    )
    packed_runs = map_chunks(
        texts,
        partial(_emit_runs, min_bytes, num_buckets),
        PACKED_RECORDS_SCHEMA,
        size=_TEXT_BYTES_PER_BATCH,
    )
    schema = "doc_id bigint, start int, size smallint, anchor bigint, hot boolean"
    return map_buckets(packed_runs, partial(_filter_shared_runs, hot_above), schema)


def _anchor_length(min_bytes: int) -> int:
    """Return the n-gram length in bytes: a power of two, roughly a third of the passage length."""
    return max(8, 1 << (min_bytes // 3).bit_length() - 1)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position. Each iteration combines the hashes of two half-windows."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    span = 8
    while span < length:
        hashes ^= hashes >> 29
        hashes = hashes[:-span] * np.uint64(0xBF58476D1CE4E5B9) + hashes[span:]
        span *= 2
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while step := min(span, window_size - span):
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield stacked run starts, sizes, anchors, and flags for runs whose anchor recurs and may self-match."""
    ngram_length = _anchor_length(min_bytes)
    window_size = min_bytes - ngram_length + 1
    split_points = np.sort(np.concatenate([offsets, offsets - min_bytes + 1]))
    for block_start in range(0, len(data) - min_bytes + 1, _CACHE_BLOCK_BYTES):
        hashes = _rolling_hashes(
            data[block_start : block_start + _CACHE_BLOCK_BYTES + min_bytes - 1],
            ngram_length,
        )
        anchors = _sliding_minima(hashes, window_size)
        is_run_start = run_start_mask(anchors)
        is_run_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [block_start, block_start + len(is_run_start)]
                    )
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(is_run_start))
        # An anchor repeats within a run only if its hash recurs nearby. Only the few window minima need checking.
        max_anchors = ~_sliding_minima(
            np.pad(~anchors, window_size - 1, "edge"), window_size
        )
        anchor_hashes = np.sort(hashes[hashes == max_anchors])
        has_repeat = np.isin(
            anchors[starts], anchor_hashes[~run_start_mask(anchor_hashes)]
        )
        yield np.stack(
            [block_start + starts, sizes, anchors[starts].view(np.int64), has_repeat]
        )


def _emit_runs(
    min_bytes: int, num_buckets: int, piece: pa.RecordBatch
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(piece["text"])
    raw_runs = np.hstack(
        [np.empty((4, 0), np.int64), *_find_runs(data, offsets, min_bytes)]
    )
    rows = np.searchsorted(offsets, raw_runs[0], "right") - 1
    within_doc = raw_runs[0] + min_bytes <= offsets[rows + 1]
    (starts, sizes, anchors, has_repeat), rows = (
        raw_runs[:, within_doc],
        rows[within_doc],
    )
    order = np.argsort(anchors, kind="stable")
    num_splits = -(-sizes[order] // _MAX_RUN_LENGTH)
    source_idx = np.repeat(order, num_splits)
    split_offsets = (
        concat_ranges(np.zeros_like(num_splits), num_splits) * _MAX_RUN_LENGTH
    )
    runs = np.zeros(len(source_idx), _RUN_DTYPE)
    runs["anchor"], runs["doc_id"] = (
        anchors[source_idx],
        piece["doc_id"].to_numpy()[rows[source_idx]],
    )
    runs["start"] = (starts - offsets[rows])[source_idx] + split_offsets
    runs["size"] = np.minimum(sizes[source_idx] - split_offsets, _MAX_RUN_LENGTH)
    group_starts = np.flatnonzero(run_start_mask(runs["anchor"]))
    runs["seen"][group_starts] = (
        np.diff(group_starts, append=len(runs)) + has_repeat[source_idx[group_starts]]
    )
    runs = runs.take(np.argsort(source_idx, kind="stable"))
    salt = np.where(runs["seen"] > 0, 0, splitmix64(runs["doc_id"], runs["start"]))
    return pack_records(runs, hash_to_buckets(runs["anchor"], num_buckets, salt))


def _filter_shared_runs(hot_above: int, packed_runs: pa.Table) -> pa.Table:
    runs = unpack_records(packed_runs, _RUN_DTYPE)
    counted_idx = np.flatnonzero(runs["seen"])
    counted_idx = counted_idx[np.argsort(runs["anchor"][counted_idx])]
    is_group_start = run_start_mask(runs["anchor"][counted_idx])
    is_shared = runs["seen"] != 1
    is_hot = np.zeros(len(runs), bool)
    is_shared[counted_idx[duplicate_mask(is_group_start)]] = True
    is_hot[counted_idx[is_group_start]] = (
        np.bincount(np.cumsum(is_group_start) - 1, runs["seen"][counted_idx])
        > hot_above
    )
    return pa.table(
        {name: runs[name][is_shared] for name in ("doc_id", "start", "size", "anchor")}
        | {"hot": is_hot[is_shared]}
    )
