"""Sharded binary storage for token ids, with a minimal perfect hash index for lookups by document id.

A store is a folder of little-endian files:

- `tokens-N.bin`: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Ordered by N, the
  shards contain the documents in ascending id order.
- `index-N.bin`: for document ids that hash to partition N, the pilots of their perfect hash function followed
  by one entry per slot: a fingerprint of the id, and the shard, offset and length of its tokens. Document
  ids are not stored; the fingerprint rejects unknown ids with a false positive rate of one in four billion.
- `manifest.json`: the sizes of those files. It is written last, so its presence marks the store as complete.

Tasks write to a unique temporary file and then rename it, so retries are idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wharfline.functions.sql import aggregate
from wharfline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    hash_to_buckets,
    run_start_mask,
    splitmix64,
)
from wharfline.llm.corpus import deduplicate_by_id, select_and_cast, select_texts
from wharfline.llm.perfect_hash import PILOT_DTYPE, find_pilots, lookup_slots
from wharfline.llm.tasks import (
    Batches,
    BroadcastModel,
    compute_num_buckets,
    map_arrow_batches,
    map_buckets,
    split_batches,
)
from wharfline.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from wharfline.runtime import get_default_file_system, materialize_with_size_stats
from wharfline.sources import storage

KEYS_PER_PARTITION = 1 << 20

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
_PART_SEED, _FINGERPRINT_SEED = 2 << 32, 3 << 32
_TOKENS_PER_READ = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store.

    Attributes:
        folder: URI of the store.
        id_type: NumPy dtype of the token ids in the shards.
        shard_starts: Global token offset at which each shard starts.
        parts: Pilot count and entry count for each index partition.
    """

    folder: str
    id_type: str
    shard_starts: list[int]
    parts: list[list[int]]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store in `folder`. Single-document lookups do not require a Spark session."""
        folder = _resolve_uri(folder, SparkSession.getActiveSession())
        return cls(
            **json.loads(storage.read_text(f"{folder}/manifest.json"))
            | {"folder": folder}
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three small reads regardless of store size."""
        key = np.array([doc_id], np.int64)
        partition = int(hash_to_buckets(key, len(self.parts), _PART_SEED)[0])
        num_pilots, num_entries = self.parts[partition]
        if not num_entries:
            return None
        with storage.open_file(_index_path(self.folder, partition)) as file:
            (slot,) = lookup_slots(
                key, _FileArray(file, PILOT_DTYPE, 0, num_pilots), num_entries
            )
            (entry,) = _FileArray(
                file, _INDEX_ENTRY_DTYPE, num_pilots * PILOT_DTYPE.itemsize, num_entries
            )[[slot]]
        if entry["fingerprint"] != _compute_fingerprints(key)[0]:
            return None
        with storage.open_file(_shard_path(self.folder, entry["shard"])) as file:
            return self._read_ids(file, int(entry["offset"]), int(entry["n_tokens"]))

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each requested `doc_id`.

        `ids` holds little-endian 32-bit integers. Keys are deduplicated, and null or unknown keys are dropped.
        """
        doc_ids_df = select_and_cast(keys_df, doc_id="bigint").dropna().distinct()
        locations_df = materialize_with_size_stats(
            map_buckets(
                _with_index_partition(doc_ids_df, len(self.parts)),
                self._locate,
                _LOCATION_SCHEMA,
            )
        )
        partitioned_df = locations_df.repartitionByRange(
            max(1, len(self.shard_starts)), "shard", "offset"
        )
        return map_arrow_batches(
            partitioned_df.sortWithinPartitions("shard", "offset"),
            lambda batches: chain.from_iterable(map(self._read_places, batches)),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def _locate(self, bucket: pa.Table) -> pa.Table:
        keys = bucket["doc_id"].to_numpy()
        partition = bucket["bucket"][0].as_py()
        num_pilots, num_entries = self.parts[partition]
        if num_entries:
            with storage.open_file(_index_path(self.folder, partition)) as file:
                index_bytes = file.read()
            slots = lookup_slots(
                keys, np.frombuffer(index_bytes, PILOT_DTYPE, num_pilots), num_entries
            )
            entries = np.frombuffer(
                index_bytes,
                _INDEX_ENTRY_DTYPE,
                offset=num_pilots * PILOT_DTYPE.itemsize,
            )[slots]
        else:
            keys, entries = keys[:0], np.empty(0, _INDEX_ENTRY_DTYPE)
        is_match = entries["fingerprint"] == _compute_fingerprints(keys)
        return pa.table(
            {"doc_id": keys[is_match]}
            | {
                name: entries[name][is_match].astype(np.int64)
                for name in _LOCATION_COLUMNS
            }
        )

    def _read_places(self, locations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Read the tokens at each location, coalescing adjacent documents in a shard into a single read."""
        shards, offsets, counts = (
            locations[name].to_numpy() for name in _LOCATION_COLUMNS
        )
        is_batch_start = run_start_mask(shards) | run_start_mask(
            np.cumsum(counts) // _TOKENS_PER_READ
        )
        for start, end in pairwise([*np.flatnonzero(is_batch_start), len(shards)]):
            shard_offsets, output_offsets = offsets[start:end], counts_to_offsets(
                counts[start:end]
            )
            read_ranges = pairwise(
                [
                    *np.flatnonzero(
                        run_start_mask(shard_offsets - output_offsets[:-1])
                    ),
                    len(shard_offsets),
                ]
            )
            with storage.open_file(_shard_path(self.folder, shards[start])) as file:
                ids = [
                    self._read_ids(
                        file, shard_offsets[lo], output_offsets[hi] - output_offsets[lo]
                    )
                    for lo, hi in read_ranges
                ]
            yield pa.record_batch(
                {
                    "doc_id": locations["doc_id"][start:end],
                    "start": shard_offsets + self.shard_starts[shards[start]],
                    "n_tokens": counts[start:end],
                    "ids": to_binary_array(
                        np.concatenate(ids, dtype=TOKEN_ID_DTYPE), output_offsets
                    ),
                }
            )

    def _read_ids(
        self, shard_file: pa.NativeFile, offset: int, count: int
    ) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard_file.read_at(count * itemsize, offset * itemsize), self.id_type, count
        )


def write_store(
    documents_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    keys_per_part: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenize documents, append `end_id` to each, and write a store to an empty folder accessible to all tasks.

    Each non-empty shuffle partition produces one shard. Null or empty text is stored as just `end_id`.
    Rows with a null id are dropped, and the rest are deduplicated by id (`deduplicate_by_id`). Empty
    input produces an empty store.
    """
    folder = _resolve_uri(folder, documents_df.sparkSession)
    if storage.list_names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    encoder = broadcast_encoder(documents_df.sparkSession, tokenizer_file, end_id)
    id_type = "<u2" if encoder.value.greatest_id < 1 << 16 else "<u4"
    sorted_df = select_texts(deduplicate_by_id(documents_df)).orderBy("doc_id")
    locations_df = materialize_with_size_stats(
        map_arrow_batches(
            sorted_df, partial(_write_shard, folder, encoder, id_type), _LOCATION_SCHEMA
        )
    )
    shard_stats = aggregate(
        locations_df, ["shard"], tokens="sum(n_tokens)", keys="count(*)"
    ).collect()
    token_counts = {row.shard: row.tokens for row in shard_stats}
    num_partitions = compute_num_buckets(
        documents_df.sparkSession,
        sum(row["keys"] for row in shard_stats),
        keys_per_part,
    )
    index_sizes_df = map_buckets(
        _with_index_partition(locations_df, num_partitions),
        partial(_write_index, folder),
        "part bigint, sizes array<bigint>",
    )
    index_sizes = dict(index_sizes_df.collect())
    store = TokenStore(
        folder,
        id_type,
        counts_to_offsets(
            [
                token_counts.get(shard, 0)
                for shard in range(max(token_counts, default=-1) + 1)
            ]
        )[:-1].tolist(),
        [index_sizes.get(partition, [0, 0]) for partition in range(num_partitions)],
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    storage.write_text_atomically(f"{folder}/manifest.json", json.dumps(manifest))
    return store


@dataclass(frozen=True)
class _FileArray:
    """A file-backed array that reads only the requested elements."""

    file: pa.NativeFile
    dtype: np.dtype
    offset: int
    size: int

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        itemsize = self.dtype.itemsize
        items = [
            self.file.read_at(itemsize, self.offset + position * itemsize)
            for position in positions
        ]
        return np.frombuffer(b"".join(items), self.dtype)


def _resolve_uri(folder: str, spark: SparkSession | None) -> str:
    """Resolve a path without a scheme against the session's default file system, not executor-local disk."""
    return storage.locate(
        "", folder, get_default_file_system(spark) if spark else "file:"
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens-{shard:07d}.bin"


def _index_path(folder: str, partition: int) -> str:
    return f"{folder}/index-{partition:07d}.bin"


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys, _FINGERPRINT_SEED).astype(np.uint32)


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add a `bucket` column with the index partition of each `doc_id`."""

    def add_bucket_column(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "bucket",
                pa.array(
                    hash_to_buckets(
                        batch["doc_id"].to_numpy(), num_partitions, _PART_SEED
                    )
                ),
            )

    return map_arrow_batches(
        df, add_bucket_column, f"{df.schema.toDDL()}, bucket bigint"
    )


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    folder, _, name = uri.rpartition("/")
    temp_uri = f"{folder}/.{name}.{uuid4().hex}"
    with storage.create_file(temp_uri) as file:
        yield file
    filesystem, temp_path = storage.connect(temp_uri)
    filesystem.move(temp_path, storage.connect(uri)[1])


def _write_shard(
    folder: str, encoder: BroadcastModel[Encoder], id_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _atomic_write(_shard_path(folder, shard)) as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.value.encode(chunk["text"])
            file.write(ids.astype(id_type))
            location_columns = [
                np.full(chunk.num_rows, shard),
                tokens_written + offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [chunk["doc_id"], *location_columns], ["doc_id", *_LOCATION_COLUMNS]
            )
            tokens_written += len(ids)


def _write_index(folder: str, locations: pa.Table) -> pa.Table:
    keys = locations["doc_id"].to_numpy()
    partition = locations["bucket"][0].as_py()
    pilots = find_pilots(keys)
    entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
    slots = lookup_slots(keys, pilots, len(keys))
    entries["fingerprint"][slots] = _compute_fingerprints(keys)
    for name in _LOCATION_COLUMNS:
        entries[name][slots] = locations[name].to_numpy()
    with _atomic_write(_index_path(folder, partition)) as file:
        file.write(pilots.tobytes() + entries.tobytes())
    return pa.table({"part": [partition], "sizes": [[len(pilots), len(entries)]]})
