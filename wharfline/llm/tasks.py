"""Helpers for running vectorized Python on size-bounded chunks in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wharfline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_values,
    run_start_mask,
)
from wharfline.runtime import get_parallelism, register_helpers_by_value

PACKED_RECORDS_SCHEMA = "bucket bigint, records binary"

# NumPy's intermediate arrays are tens of times larger than the input text.
_CHUNK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


class BroadcastModel[Value]:
    """A size-bounded model, broadcast once per executor and cached across tasks by each Python worker."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        register_helpers_by_value()
        # A plain broadcast pickles the class by reference, which fails on executors without this package.
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """This process's copy of the model, deserialized on first access."""
        payload = self._parcel.value
        if "packed" in payload:
            payload["value"] = cloudpickle.loads(payload.pop("packed"))
        return payload["value"]


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a byte limit on batches, unless the session already configures one."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        _use_shared_allocator()
        yield from func(batches)

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    size: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows; see `split_batches`."""
    return map_arrow_batches(
        df, lambda batches: map(func, split_batches(batches, column, size)), schema
    )


def split_batches(
    batches: Batches, column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `size` bytes of `column`, excluding each chunk's last row."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(byte_offsets // size)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Shuffle rows by the `bucket` column and apply `func` to each bucket."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        _use_shared_allocator()
        return func(bucket)

    _configure_arrow_batch_size(df.sparkSession)
    return df.groupBy("bucket").applyInArrow(process_bucket, schema)


def compute_num_buckets(
    spark: SparkSession, num_items: int, items_per_bucket: int
) -> int:
    """Return a bucket count large enough to hold all items and use every core."""
    return max(ceil(num_items / items_per_bucket), get_parallelism(spark))


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-width records into one `PACKED_RECORDS_SCHEMA` row per bucket to reduce shuffle cost."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    packed = to_binary_array(
        records.take(order), np.append(bucket_starts, len(records))
    )
    return pa.record_batch({"bucket": buckets[bucket_starts], "records": packed})


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack rows produced by `pack_records` into a single array of records."""
    return flatten_values(packed["records"].combine_chunks(), dtype)[0]


def _use_shared_allocator() -> None:
    """Let Arrow and NumPy reuse each other's freed memory; with separate pools, their peak usage adds up."""
    pa.set_memory_pool(pa.system_memory_pool())


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    register_helpers_by_value()
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 << 20))
