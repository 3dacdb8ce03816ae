"""Pre-check each delivered file so that Spark's readers only receive files they can read.

Spark's readers fail an entire scan on one bad file and skip files whose names mark them as hidden. A probe
reads a Parquet file's footer or a CSV file's first lines, verifies that a compressed file is complete, and
copies the file to scratch space if Spark would not open it under its original name.
"""

from __future__ import annotations

import io
import re
import shutil
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from wharfline.functions.text import LINE_PADDING
from wharfline.model import CSV, FLAG, LONG, PARQUET, TEXT, columns
from wharfline.runtime import get_parallelism, new_scratch_folder_uri
from wharfline.sources.leaves import LEAF_ENTRIES_TYPE
from wharfline.sources.parquet_files import validate_pages, is_parquet, read_footer
from wharfline.sources.storage import (
    STORAGE_ERRORS,
    PathResolver,
    create_file,
    map_files,
    open_file,
)

# Compression codecs for text files, keyed by file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "lz4": "lz4", "zst": "zstd"}

_PROBE_RESULT_SCHEMA = columns(
    scan_path=TEXT,
    first_line=TEXT,
    sample=ArrayType(TEXT),
    stated_records=LONG,
    stated_columns=LEAF_ENTRIES_TYPE,
    is_plain=FLAG,
    probe_error=TEXT,
)
_NEEDS_COPY_PATTERN = re.compile(r"""(?xs)
    /[_.][^/]*\Z | \._COPYING_\Z                     # Spark hides these names.
    | (?i: \.(?:lz4|deflate|snappy|gzip|zstd) )\Z    # It has its own idea of how these are packed.
    | ^file: .* [^\x20-9;-~]                         # Locally it refuses colons, and reads non-ASCII by the locale.
    """)
_NON_BLANK_PATTERN = re.compile(f"[^{LINE_PADDING}]")
_BYTES_PER_READ = 1 << 20
_SAMPLE_CHARACTERS, _SAMPLE_LINES = 1 << 15, 32


def probe_files(files: DataFrame, resolve_path: PathResolver) -> DataFrame:
    """Probe each file that has no `settings_fault`, adding either the `scan_path` to read or a `probe_error`.

    CSV files also get `first_line`, and Parquet files get `stated_records`, `stated_columns` and `is_plain`.
    Sufficiently large CSV files get a `sample` of the lines after the first.
    """
    probe = partial(
        _probe_file, resolve_path, new_scratch_folder_uri(files.sparkSession, "copies")
    )
    repartitioned = files.repartition(get_parallelism(files.sparkSession), "file_path")
    return map_files(
        repartitioned,
        probe,
        ["file_path", "file_format", "settings_fault"],
        _PROBE_RESULT_SCHEMA,
    )


def detect_corrupt_files(files: DataFrame) -> DataFrame:
    """Read each probed file in full and record any error in `damage`. Intended for use after a failed scan."""
    repartitioned = files.repartition(get_parallelism(files.sparkSession), "file_path")
    return map_files(
        repartitioned,
        _check_file_integrity,
        ["scan_path", "file_format"],
        columns(damage=TEXT),
    )


def _probe_file(
    resolve_path: PathResolver,
    copies: str,
    file_path: str,
    file_format: str,
    settings_fault: str | None,
) -> dict:
    if settings_fault is not None:
        return {}
    metadata = {}
    try:
        with open_file(uri := resolve_path(file_path)) as file:
            if is_parquet(file):
                (
                    metadata["stated_records"],
                    metadata["stated_columns"],
                    metadata["is_plain"],
                ) = read_footer(file)
            if bool(metadata) != (file_format == PARQUET):
                raise ValueError(
                    "it is Parquet, not text" if metadata else "it is not Parquet"
                )
            codec = None if metadata else _get_codec(uri)
            if codec:
                _consume_stream(_decompress_stream(file, codec))
            if file_format == CSV:
                metadata |= _read_leading_lines(
                    io.TextIOWrapper(
                        _decompress_stream(file, codec), "utf-8-sig", "replace"
                    )
                )
            if _NEEDS_COPY_PATTERN.search(uri) or _get_codec(uri.lower()) != _get_codec(
                uri
            ):
                with create_file(
                    uri := f"{copies}/{sha256(uri.encode()).hexdigest()}"
                ) as scratch_file:
                    shutil.copyfileobj(_decompress_stream(file, codec), scratch_file)
    except STORAGE_ERRORS as error:
        return metadata | {"probe_error": str(error)}
    return metadata | {"scan_path": uri}


def _read_leading_lines(stream: io.TextIOWrapper) -> dict:
    result = {
        "first_line": next(
            (
                line.removesuffix("\n")
                for line in stream
                if _NON_BLANK_PATTERN.search(line)
            ),
            None,
        )
    }
    if len(sample_text := stream.read(_SAMPLE_CHARACTERS)) == _SAMPLE_CHARACTERS:
        result["sample"] = list(
            filter(_NON_BLANK_PATTERN.search, sample_text.split("\n")[:-1])
        )[:_SAMPLE_LINES]
    return result


def _check_file_integrity(scan_path: str, file_format: str) -> dict:
    try:
        with open_file(scan_path) as file:
            if file_format == PARQUET:
                validate_pages(file)
            else:
                _consume_stream(_decompress_stream(file, _get_codec(scan_path)))
    except STORAGE_ERRORS as error:
        return {"damage": str(error)}
    return {}


def _get_codec(path: str) -> str | None:
    return CODECS.get(path.rpartition(".")[2])


def _decompress_stream(file: pa.NativeFile, codec: str | None) -> pa.NativeFile:
    stream = file.get_stream(0, file.size())
    return pa.CompressedInputStream(stream, codec) if codec else stream


def _consume_stream(stream: pa.NativeFile) -> None:
    while stream.read_buffer(_BYTES_PER_READ).size:
        pass
