"""Distributed scanning of large numbers of text files without collecting their paths on the driver.

Spark's file sources resolve, list and plan every path on the driver, and initialize a parser per file. With
many small files, that overhead exceeds the cost of reading the data. Instead, tasks read their lines directly,
attach the file-level columns, and parse them with Spark functions. Large files go to `scans`, which splits them.
"""

from __future__ import annotations

import io
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from wharfline.model import FLAG, columns
from wharfline.sources.scans import (
    DirectReader,
    FileGroup,
    read_direct_or_scan,
    make_scan_error,
    scan_files,
)
from wharfline.sources.storage import STORAGE_ERRORS, open_decompressed

# Up to this many files, listing them on the driver is cheaper than running jobs to distribute them.
DIRECT_READ_FILE_THRESHOLD = 500
# Files larger than this are worth splitting.
SMALL_FILE_BYTES = 8 << 20

# Opening a file for a direct read takes about as long as parsing this many bytes.
_DIRECT_READ_OPEN_COST_BYTES = 2 << 10
_BYTES_PER_BLOCK = 1 << 20
_PADDING = bytes(range(ord(" ") + 1))
_BLOCK_SCHEMA = columns(lines=ArrayType(BinaryType()), is_first_block=FLAG)


class LineGroup(NamedTuple):
    """Lines from small files that share a parser configuration. `greatest` holds the maximum of each setting.

    `lines` has each non-blank `line`, its file's passthrough columns, and `is_first` to mark a file's first line.
    """

    lines: DataFrame
    greatest: Row


def scan_text_files(
    files_df: DataFrame,
    max_files: int,
    carried: Sequence[str],
    layout: str,
    read_group: Callable[[FileGroup], DataFrame],
    parse_lines: Callable[[LineGroup], DataFrame],
    settings: Sequence[str] = (),
) -> list[DataFrame]:
    """Scan like `scan_files`, using `parse_lines` for small files if `max_files` exceeds `DIRECT_READ_FILE_THRESHOLD`.

    `read_group` and `parse_lines` must produce the same rows. Both receive their group's `layout` and `settings`.
    """

    def read_direct(group_df: DataFrame, max_settings: Row) -> DataFrame:
        return parse_lines(LineGroup(_read_lines(group_df, carried), max_settings))

    if max_files <= DIRECT_READ_FILE_THRESHOLD:
        return scan_files(
            files_df, max_files, [*carried, *settings], layout, read_group
        )
    direct_reader = DirectReader(
        f"size_bytes <= {SMALL_FILE_BYTES}", _DIRECT_READ_OPEN_COST_BYTES, read_direct
    )
    return read_direct_or_scan(
        files_df, carried, layout, read_group, direct_reader, settings
    )


def _read_lines(files_df: DataFrame, carried: Sequence[str]) -> DataFrame:
    read_batches = partial(_read_batches, list(carried), to_arrow_schema(_BLOCK_SCHEMA))
    blocks_df = files_df.mapInArrow(
        read_batches,
        StructType([*(files_df.schema[name] for name in carried), *_BLOCK_SCHEMA]),
    )
    lines_df = blocks_df.selectExpr(
        *carried, "is_first_block", "posexplode(lines) AS (i, line)"
    )
    return lines_df.selectExpr(
        *carried, "string(line) AS line", "is_first_block AND i = 0 AS is_first"
    )


def _read_batches(
    carried: list[str], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's line blocks with its passthrough columns, flushing at the byte limit."""

    def build_batch(
        batch: pa.RecordBatch, file_indices: list[int], blocks: list[dict]
    ) -> pa.RecordBatch:
        arrays = (
            batch.select(carried).take(file_indices).columns
            + pa.RecordBatch.from_pylist(blocks, schema).columns
        )
        return pa.RecordBatch.from_arrays(arrays, carried + schema.names)

    for batch in batches:
        file_indices, blocks, buffered_bytes = [], [], 0
        for file_index, path in enumerate(batch["scan_path"].to_pylist()):
            for block_index, lines in enumerate(_iter_line_blocks(path)):
                file_indices.append(file_index)
                blocks.append({"lines": lines, "is_first_block": block_index == 0})
                if (
                    buffered_bytes := buffered_bytes + sum(map(len, lines))
                ) >= _BYTES_PER_BLOCK:
                    yield build_batch(batch, file_indices, blocks)
                    file_indices, blocks, buffered_bytes = [], [], 0
        if file_indices:
            yield build_batch(batch, file_indices, blocks)


def _iter_line_blocks(path: str) -> Iterator[list[bytes]]:
    """Yield a file's non-blank lines in blocks, since the decompressed data may be far larger than the file."""
    try:
        with io.BufferedReader(open_decompressed(path)) as stream:
            block = stream.read(_BYTES_PER_BLOCK).removeprefix(BOM_UTF8)
            while block:
                if lines := [
                    line
                    for line in (block + stream.readline()).splitlines()
                    if line.strip(_PADDING)
                ]:
                    yield lines
                block = stream.read(_BYTES_PER_BLOCK)
    except STORAGE_ERRORS as error:
        raise make_scan_error(path, error) from error
