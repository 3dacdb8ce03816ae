"""Distributed reader for large numbers of small Parquet files.

Spark's Parquet source collects every path and file status on the driver. To avoid that, as in `texts`, tasks
read small files directly and emit their rows as Arrow batches. This applies only to files that Arrow and
Spark decode to the same values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from wharfline.operators.schemas import as_nullable
from wharfline.sources.scans import make_scan_error
from wharfline.sources.storage import STORAGE_ERRORS, open_file

_ROWS_PER_BLOCK, _BYTES_PER_BLOCK = 4096, 4 << 20
_SUPPORTED_TYPE_CHECKS = (
    pa.types.is_null,
    pa.types.is_boolean,
    pa.types.is_integer,
    pa.types.is_float32,
    pa.types.is_float64,
    pa.types.is_decimal128,
    pa.types.is_string,
    pa.types.is_large_string,
    pa.types.is_binary,
    pa.types.is_large_binary,
    pa.types.is_date32,
    pa.types.is_timestamp,
)
# Spark rebases early dates in files that have one of these metadata keys or were written before Spark 3.1.
_LEGACY_CALENDAR_METADATA_KEYS = {
    b"org.apache.spark.legacyDateTime",
    b"org.apache.spark.legacyINT96",
}
_LEGACY_CALENDAR_SPARK_VERSIONS = (b"1.", b"2.", b"3.0.")


def supports_direct_read(parquet_file: pq.ParquetFile) -> bool:
    """Return whether a file has only supported types and uses the proleptic Gregorian calendar."""
    metadata = parquet_file.metadata.metadata or {}
    if _LEGACY_CALENDAR_METADATA_KEYS & metadata.keys() or metadata.get(
        b"org.apache.spark.version", b""
    ).startswith(_LEGACY_CALENDAR_SPARK_VERSIONS):
        return False
    return _has_supported_leaf_types(pa.struct(parquet_file.schema_arrow))


def read_rows_direct(
    files_df: DataFrame,
    schema: StructType,
    aliases: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Read supported files, returning the schema's columns as `aliases`, then each file's `carried` columns."""
    schema = as_nullable(schema)
    data_fields = [
        StructField(alias, field.dataType)
        for alias, field in zip(aliases, schema, strict=True)
    ]
    read_batches = partial(
        _read_batches, to_arrow_type(schema), list(aliases), list(carried)
    )
    return files_df.mapInArrow(
        read_batches,
        StructType([*data_fields, *(files_df.schema[name] for name in carried)]),
    )


def _has_supported_leaf_types(data_type: pa.DataType) -> bool:
    if pa.types.is_struct(data_type):
        return all(_has_supported_leaf_types(field.type) for field in data_type)
    if (
        pa.types.is_list(data_type)
        or pa.types.is_large_list(data_type)
        or pa.types.is_dictionary(data_type)
    ):
        return _has_supported_leaf_types(data_type.value_type)
    return any(type_check(data_type) for type_check in _SUPPORTED_TYPE_CHECKS)


def _read_batches(
    target_type: pa.StructType,
    aliases: list[str],
    carried: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each file's records with its passthrough columns, flushing at the row or byte limit."""

    def build_batch(
        batch: pa.RecordBatch, file_indices: list[int], blocks: list[pa.Array]
    ) -> pa.RecordBatch:
        arrays = (
            pa.concat_arrays(blocks).flatten()
            + batch.select(carried).take(file_indices).columns
        )
        return pa.RecordBatch.from_arrays(arrays, aliases + carried)

    for batch in batches:
        file_indices, blocks, buffered_bytes = [], [], 0
        for file_index, path in enumerate(batch["scan_path"].to_pylist()):
            for records in _iter_record_blocks(path, target_type):
                file_indices += [file_index] * len(records)
                blocks.append(records)
                if (
                    buffered_bytes := buffered_bytes + records.get_total_buffer_size()
                ) >= _BYTES_PER_BLOCK or len(file_indices) >= _ROWS_PER_BLOCK:
                    yield build_batch(batch, file_indices, blocks)
                    file_indices, blocks, buffered_bytes = [], [], 0
        if file_indices:
            yield build_batch(batch, file_indices, blocks)


def _iter_record_blocks(path: str, target_type: pa.StructType) -> Iterator[pa.Array]:
    """Yield a file's records in blocks, since the decoded data may be far larger than the file."""
    try:
        with open_file(path) as file:
            buffer_reader = pa.BufferReader(file.read_buffer())
        parquet_file = pq.ParquetFile(
            buffer_reader,
            coerce_int96_timestamp_unit="us",
            page_checksum_verification=True,
        )
        for batch in parquet_file.iter_batches(_ROWS_PER_BLOCK, use_threads=False):
            yield _cast_array(batch.to_struct_array(), target_type)
    except STORAGE_ERRORS as error:
        raise make_scan_error(path, error) from error


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast an array to a compatible type. Fields match by name, ignoring case, and missing fields become null."""
    if values.type == target_type:
        return values
    if pa.types.is_null(values.type):
        return pa.nulls(len(values), target_type)
    if pa.types.is_struct(target_type):
        columns_by_name = {
            field.name.lower(): column
            for field, column in zip(values.type, values.flatten())
        }
        field_arrays = [
            _cast_array(
                columns_by_name.get(field.name.lower(), pa.nulls(len(values))),
                field.type,
            )
            for field in target_type
        ]
        if not field_arrays:
            return pa.nulls(len(values), target_type)
        return pa.StructArray.from_arrays(
            field_arrays, fields=list(target_type), mask=values.is_null()
        )
    if pa.types.is_list(target_type):
        offsets = pa.array(
            np.append(0, values.value_lengths().fill_null(0).to_numpy().cumsum()),
            pa.int32(),
        )
        elements = _cast_array(values.flatten(), target_type.value_type)
        return pa.ListArray.from_arrays(
            offsets, elements, target_type, mask=values.is_null()
        )
    return values.cast(target_type)
