"""Exact substring deduplication using a suffix array that is built and scanned one bucket at a time.

A substring of length `min_bytes` is duplicated if and only if its suffix shares a prefix of that length with a
neighbour in the suffix array. Such suffixes must be colocated, so each is bucketed by its substring's anchor
(see `anchors`). A run of consecutive suffixes with the same anchor is shuffled as a single text excerpt.

1. Count the anchors. Suffixes whose anchor occurs only once have no duplicates and do not need sorting.
2. Deduplicate the excerpts of the remaining runs and shuffle them to their buckets. Suffixes of a hot anchor
   are partitioned by their full substring instead, so that bucket size does not grow with the corpus.
3. Sort each bucket's suffixes blockwise with a difference cover (see `suffix_array`). Among neighbours
   with equal substrings, the first occurrence in the corpus is the original.
4. Remove from each document the substrings that were sorted but are not originals.

Hashes are used only for partitioning; substring equality is always checked byte for byte.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns
from wharfline.llm.anchors import find_runs_with_shared_anchors
from wharfline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
)
from wharfline.llm.corpus import deduplicate_by_id, select_texts
from wharfline.llm.suffix_array import SuffixSorter
from wharfline.llm.tasks import compute_num_buckets, map_chunks, map_buckets
from wharfline.operators.keys import join_skewed
from wharfline.runtime import materialize_with_size_stats

RUNS_PER_BUCKET = 1 << 15


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also starts earlier in the corpus.

    The corpus is ordered by document id, then byte offset. Substrings may overlap but never span documents.
    Returns `doc_id`, `n_bytes`, `removed` (the maximal removed byte ranges, each with `start` and `end`)
    and `kept` for each document. `kept` is binary because a removal may split a multibyte character.
    Nothing is removed from null or short texts. Rows with a null id are dropped and the rest are
    deduplicated by id (`deduplicate_by_id`).
    """
    if min_bytes < 8:
        raise ValueError("A passage must have at least 8 bytes.")
    texts = select_texts(deduplicate_by_id(documents)).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    shared_runs = materialize_with_size_stats(
        find_runs_with_shared_anchors(texts, min_bytes, hot_above=runs_per_bucket)
    )
    hot_anchors = materialize_with_size_stats(
        shared_runs.filter("hot").select("anchor", "hot")
    )
    runs = join_skewed(shared_runs.drop("hot"), hot_anchors, ["anchor"]).fillna(
        {"hot": False}
    )
    texts_with_runs = _attach_rows_by_doc(texts, runs, "runs")

    excerpts = _build_excerpts(texts_with_runs, min_bytes, hot=False)
    if not hot_anchors.isEmpty():
        excerpts = excerpts.unionByName(
            _split_into_passages(
                _build_excerpts(texts_with_runs, min_bytes, hot=True), min_bytes
            )
        )
    num_buckets = compute_num_buckets(
        texts.sparkSession, shared_runs.count(), runs_per_bucket
    )
    bucketed_excerpts = excerpts.selectExpr(
        f"pmod(xxhash64(anchor), {num_buckets}) AS bucket", "* EXCEPT (anchor)"
    )
    originals = map_buckets(
        bucketed_excerpts,
        partial(_find_first_occurrence_runs, min_bytes),
        "doc_id bigint, start bigint, size bigint",
    )

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_chunks(
        _attach_rows_by_doc(texts_with_runs, originals, "originals"),
        partial(_remove_duplicate_spans, min_bytes),
        schema,
    )


def _attach_rows_by_doc(texts: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
    """Attach the rows of `df` to each text by `doc_id` as an array of structs, or null if none match."""
    fields = ", ".join(df.drop("doc_id").columns)
    return texts.join(
        aggregate(df, ["doc_id"], **{output_col: f"collect_list(struct({fields}))"}),
        "doc_id",
        "left",
    )


def _build_excerpts(texts_with_runs: DataFrame, min_bytes: int, hot: bool) -> DataFrame:
    filtered_texts = with_columns(
        texts_with_runs, runs=f"filter(runs, run -> run.hot = {hot})"
    ).filter("array_size(runs) > 0")
    schema = "anchor bigint, doc_id bigint, start bigint, excerpt binary"
    return map_chunks(
        filtered_texts, partial(_extract_unique_excerpts, min_bytes), schema
    )


def _split_into_passages(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Explode excerpts into distinct substrings of length `min_bytes`, each with its own hash as the anchor."""

    def keep_first_occurrences(df: DataFrame) -> DataFrame:
        return aggregate(df, ["excerpt"], place="min(struct(doc_id, start))").select(
            "place.*", "excerpt"
        )

    substrings = with_columns(
        keep_first_occurrences(excerpts),
        skipped=f"explode(sequence(0, octet_length(excerpt) - {min_bytes}))",
    )
    substrings = with_columns(
        substrings,
        start="start + skipped",
        excerpt=f"substr(excerpt, skipped + 1, {min_bytes})",
    )
    return with_columns(keep_first_occurrences(substrings), anchor="xxhash64(excerpt)")


def _flatten_list_column(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    elements = lists.flatten()
    fields = {
        field.name: elements.field(field.name).to_numpy(zero_copy_only=False)
        for field in elements.type
    }
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        fields,
    )


def _first_occurrence_indices(
    excerpts: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the index of the first occurrence of each distinct excerpt, in corpus order."""
    order = np.lexsort((starts, doc_ids))
    _, first_indices = np.unique(
        excerpts.dictionary_encode().indices.to_numpy()[order], return_index=True
    )
    return order[np.sort(first_indices)]


def _extract_unique_excerpts(min_bytes: int, piece: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten_bytes(piece["text"])
    row_indices, runs = _flatten_list_column(piece["runs"])
    doc_ids = piece["doc_id"].to_numpy()[row_indices]
    starts = runs["start"].astype(np.int64)
    lengths = runs["size"].astype(np.int64) + min_bytes - 1
    excerpts = to_binary_array(
        data[concat_ranges(offsets[row_indices] + starts, lengths)],
        counts_to_offsets(lengths),
    )
    excerpt_batch = pa.record_batch(
        {
            "anchor": runs["anchor"],
            "doc_id": doc_ids,
            "start": starts,
            "excerpt": excerpts,
        }
    )
    return excerpt_batch.take(_first_occurrence_indices(excerpts, doc_ids, starts))


def _find_first_occurrence_runs(min_bytes: int, bucket: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes and return the runs of positions where a substring first occurs."""
    excerpts = bucket["excerpt"].combine_chunks()
    doc_ids = bucket["doc_id"].to_numpy()
    starts = bucket["start"].to_numpy()
    # Concatenate the excerpts in corpus order so that the minimum offset is the first occurrence.
    order = _first_occurrence_indices(excerpts, doc_ids, starts)
    text, offsets = flatten_bytes(excerpts.take(order))
    substrings = np.ndarray(len(text) - min_bytes + 1, f"S{min_bytes}", text, strides=1)
    is_original = np.zeros(len(text), bool)
    for block in SuffixSorter(text).blocks(
        concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    ):
        is_original[
            np.minimum.reduceat(
                block, np.flatnonzero(run_start_mask(substrings[block]))
            )
        ] = True
    run_starts, run_ends = _find_true_runs(is_original)
    excerpt_indices = np.searchsorted(offsets, run_starts, "right") - 1
    starts_in_doc = (
        starts[order[excerpt_indices]] + run_starts - offsets[excerpt_indices]
    )
    return pa.table(
        {
            "doc_id": doc_ids[order[excerpt_indices]],
            "start": starts_in_doc,
            "size": run_ends - run_starts,
        }
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[0::2], transitions[1::2]


def _remove_duplicate_spans(min_bytes: int, piece: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten_bytes(piece["text"])
    duplicate_start_mask = np.zeros(len(data), bool)
    for column, is_duplicate in (("runs", True), ("originals", False)):
        row_indices, runs = _flatten_list_column(piece[column])
        duplicate_start_mask[
            concat_ranges(offsets[row_indices] + runs["start"], runs["size"])
        ] = is_duplicate
    starts, ends = _find_true_runs(duplicate_start_mask)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = ends + min_bytes - 1
    is_span_start = run_start_mask(row_indices) | (starts > np.roll(ends, 1))
    row_indices = row_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                data[keep_mask],
                offsets - counts_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
