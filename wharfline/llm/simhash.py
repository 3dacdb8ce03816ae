"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance r share a variant halfway between them. Each distinct
fingerprint therefore emits all variants within r // 2 bits. The variants are shuffled, and collisions
produce candidate edges, which are deduplicated, verified and grouped into connected components.

For odd r, one side must flip an extra bit. A majority of the r differing bits is always set in one of
the two fingerprints, so these outer variants only need to clear bits. For r = 3 this emits about 570
variants instead of 2,081 without missing any pair.

There are no hot keys: fingerprints are deduplicated first, and each variant has a bounded neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from wharfline.functions.sql import aggregate
from wharfline.llm.arrays import hash_to_buckets, duplicate_mask, run_start_mask
from wharfline.llm.corpus import deduplicate_by_id, select_texts, exclude_ids
from wharfline.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    Batches,
    compute_num_buckets,
    unpack_records,
    map_chunks,
    map_arrow_batches,
    map_buckets,
    pack_records,
)
from wharfline.operators.components import find_connected_components
from wharfline.operators.keys import join_skewed
from wharfline.runtime import materialize_with_size_stats

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_VARIANTS_PER_BATCH = 1 << 22
_VARIANTS_PER_TASK = 1 << 23
_VARIANTS_PER_BUCKET = 1 << 19
# A variant and the index of its flip mask, which is used to recover the original fingerprint.
_VARIANT_DTYPE = np.dtype([("variant", np.uint64), ("flip", np.uint16)])


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id` for each document.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    minimum id in the connected component. Null texts and texts with no words get fingerprint zero and are
    linked as usual. Rows with a null id are dropped and the rest are deduplicated by id (`deduplicate_by_id`).
    """
    return _compute_components(
        deduplicate_by_id(documents), shingle_words, max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each `find_near_duplicates` component, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        _compute_components(documents, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of UTF-8 text: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Fewer than `shingle_words` words form one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "little",
        signed=True,
    )


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`one`, `other`) between distinct `fingerprint` values at most `max_distance` bits apart.

    Fingerprints that share a variant are linked as a star rather than pairwise. Any two within
    `max_distance` are connected, either directly or transitively.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("The distance must lie between 0 and 6 bits.")
    spark = fingerprints.sparkSession
    inner = max_distance // 2
    outer = (max_distance + 1) // 2
    variants_per_fingerprint = sum(comb(64, bits) for bits in range(inner + 1)) + (
        comb(64, outer) >> outer
    ) * (outer - inner)
    num_variants = fingerprints.count() * variants_per_fingerprint
    num_buckets = compute_num_buckets(spark, num_variants, _VARIANTS_PER_BUCKET)
    repartitioned = fingerprints.select("fingerprint").repartition(
        compute_num_buckets(spark, num_variants, _VARIANTS_PER_TASK), "fingerprint"
    )
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for size in range(outer + 1)
            for bits in combinations(range(64), size)
        ],
        np.uint64,
    )
    packed_variants = map_arrow_batches(
        repartitioned,
        partial(_emit_variants, flip_masks, inner, num_buckets),
        PACKED_RECORDS_SCHEMA,
    )
    edges = map_buckets(
        packed_variants,
        partial(_link_collisions, flip_masks, inner),
        "one bigint, other bigint",
    )
    return edges.distinct().filter(f"bit_count(one ^ other) <= {max_distance}")


def _compute_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [
            compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}
        )

    fingerprints = materialize_with_size_stats(
        map_chunks(
            select_texts(documents),
            compute_fingerprints,
            "doc_id bigint, fingerprint bigint",
        )
    )
    nodes = materialize_with_size_stats(
        aggregate(fingerprints, ["fingerprint"], node="min(doc_id)")
    )
    edges = materialize_with_size_stats(link_similar_fingerprints(nodes, max_distance))
    for endpoint in ("one", "other"):
        edges = edges.join(nodes.toDF(endpoint, f"{endpoint}_id"), endpoint).drop(
            endpoint
        )
    components = nodes.join(find_connected_components(edges), "node", "left")
    return join_skewed(
        fingerprints,
        components.selectExpr("fingerprint", "coalesce(root, node) AS component_id"),
        ["fingerprint"],
    )


def _emit_variants(
    flip_masks: np.ndarray, inner: int, num_buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    required_bits = np.where(np.bitwise_count(flip_masks) > inner, flip_masks, 0)
    chunk_size = _VARIANTS_PER_BATCH // len(flip_masks)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for start in range(0, len(fingerprints), chunk_size):
            chunk = fingerprints[start : start + chunk_size]
            row_indices, flip_indices = np.nonzero(
                (~chunk[:, None] & required_bits) == 0
            )
            records = np.empty(len(row_indices), _VARIANT_DTYPE)
            records["variant"], records["flip"] = (
                chunk[row_indices] ^ flip_masks[flip_indices],
                flip_indices,
            )
            yield pack_records(
                records, hash_to_buckets(records["variant"], num_buckets)
            )


def _link_collisions(
    flip_masks: np.ndarray, inner: int, packed_variants: pa.Table
) -> pa.Table:
    """Link fingerprints sharing a variant to the one closest to that variant, if it is within the inner radius."""
    records = unpack_records(packed_variants, _VARIANT_DTYPE)
    records = records.take(np.argsort(records["variant"]))
    records = records[duplicate_mask(run_start_mask(records["variant"]))]
    fingerprints = records["variant"] ^ flip_masks[records["flip"]]
    distances = np.bitwise_count(flip_masks[records["flip"]])
    order = np.lexsort((fingerprints, distances, records["variant"]))
    fingerprints = fingerprints[order].view(np.int64)
    distances = distances[order]
    is_hub = run_start_mask(records["variant"])
    hub_indices = np.flatnonzero(is_hub)[np.cumsum(is_hub) - 1]
    edge_mask = ~is_hub & (distances[hub_indices] <= inner)
    endpoints = np.sort(
        [fingerprints[edge_mask], fingerprints[hub_indices[edge_mask]]], axis=0
    )
    return pa.table({"one": endpoints[0], "other": endpoints[1]})
