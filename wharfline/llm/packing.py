"""Pack tokenised documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split. Chunks are hash-partitioned into shards of bounded size,
so each shard has the same length distribution as the corpus. Each shard is packed in one task: longest chunk
first, into the open sequence with the least remaining capacity that fits it. Sharding costs about one
partially filled sequence per shard.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate
from wharfline.llm.arrays import to_binary_array, concat_ranges
from wharfline.llm.corpus import rename_by_position, deduplicate_by_id, select_texts
from wharfline.llm.tasks import map_chunks, map_buckets
from wharfline.llm.tokenizing import broadcast_encoder
from wharfline.runtime import materialize_with_size_stats

CAPACITY = 2048
CHUNKS_PER_SHARD = 1 << 14


class OpenBins:
    """Bins indexed by remaining capacity in a segment tree. Each node records whether its subtree has any bins."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        node = self._leaves + remaining
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and remaining capacity, or None if no bin fits."""
        occupied = self._occupied
        node = self._leaves + length
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        occupied[node] = bool(self._bins[remaining])
        while node := node // 2:
            occupied[node] = occupied[2 * node] or occupied[2 * node + 1]
        return bin_id, remaining


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length to its best-fit bin in input order and return the (bin id, offset) pairs."""
    bins = OpenBins(capacity)
    num_bins = 0
    assignments = []
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}."
            )
        bin_id, remaining = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        assignments.append((bin_id, capacity - remaining))
        bins.add(bin_id, remaining - length)
    return assignments


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it every `capacity` tokens.

    Each chunk has `doc_id`, `piece` (zero-based index), `start` within the document, `length`, and `ids` as
    little-endian 32-bit integers. Null or empty text yields one chunk containing only the end id. Rows with a
    null id are dropped, and the rest are deduplicated by id (`deduplicate_by_id`).
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = encoder.value.encode(batch["text"])
        counts = -(-np.diff(doc_offsets) // capacity)
        chunk_indices = concat_ranges(np.zeros_like(counts), counts)
        chunk_offsets = np.append(
            np.repeat(doc_offsets[:-1], counts) + chunk_indices * capacity, len(ids)
        )
        return pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(ids, chunk_offsets),
            }
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(select_texts(deduplicate_by_id(documents)), chunk_batch, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a `sequence_id` and an `offset` within that sequence.

    Only `doc_id`, `piece` and `length` are sent to the packing tasks; other columns are joined back. Chunks of
    equal length are packed in id order, so the result does not depend on input order or partitioning.
    Every row is packed separately, including duplicates and rows with a null id. A null length counts as zero.
    Empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    renamed, names = rename_by_position(chunks)
    indexed = materialize_with_size_stats(
        renamed.selectExpr("*", "monotonically_increasing_id() AS row")
    )
    num_shards = max(1, ceil(indexed.count() / chunks_per_shard))
    sharded = indexed.selectExpr(
        "row",
        f"{names['doc_id']} AS doc_id",
        f"{names['piece']} AS piece",
        f"coalesce({names['length']}, 0) AS length",
    ).selectExpr(
        f"pmod(xxhash64(coalesce(doc_id, row), piece), {num_shards}) AS bucket", "*"
    )
    assignments = map_buckets(
        sharded,
        partial(_pack_shard, capacity, num_shards),
        "row bigint, sequence_id bigint, offset bigint",
    )
    return (
        indexed.join(assignments, "row")
        .drop("row")
        .toDF(*chunks.columns, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with token `ids`, `doc_ids` and `lengths`."""
    grouped = aggregate(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _pack_shard(capacity: int, num_shards: int, shard: pa.Table) -> pa.Table:
    chunks = shard.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "row")),
        ]
    )
    bin_ids, offsets = np.array(
        best_fit(chunks["length"].to_pylist(), capacity), np.int64
    ).T
    sequence_ids = bin_ids * num_shards + shard["bucket"][0].as_py()
    return pa.table(
        {"row": chunks["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
