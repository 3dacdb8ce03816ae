"""File system helpers, and Spark jobs that distribute file listing and moves across executors.

Supports any storage accessible to both Hadoop and pyarrow.fs: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import itertools
import logging
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wharfline.model import LONG, TEXT, TIME, columns
from wharfline.runtime import (
    materialize_and_count,
    materialize_with_size_stats,
    get_parallelism,
)

logger = logging.getLogger(__name__)

# Errors pyarrow raises for missing, inaccessible or malformed paths, or for data it cannot decode.
STORAGE_ERRORS = (OSError, ValueError, pa.ArrowException)

LISTING_SCHEMA = columns(
    folder=TEXT,
    cause=TEXT,
    listing_error=TEXT,
    file_path=TEXT,
    size_bytes=LONG,
    modified_at=TIME,
)

_URI_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)
# Map Hadoop URI schemes to their pyarrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ROWS_PER_BATCH = 10_000
_filesystem_cache: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}
_ERROR_CAUSES = {
    FileNotFoundError: "NOT_FOUND",
    NotADirectoryError: "NOT_FOUND",
    PermissionError: "ACCESS_DENIED",
}

# Resolves a path from the control tables to a URI.
PathResolver = Callable[[str], str]


def locate(root: str, path: str, default: str = "file:") -> str:
    """Resolve a path from the control tables to a URI in the format Spark reports.

    If `root` is set, paths are resolved under it and cannot escape it. Paths without a scheme use the
    `default` file system.
    """
    if root and ".." in path.split("/"):
        raise ValueError(f"The path '{path}' leaves the storage root.")
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(
        f"{root}/{path}" if root else path
    ).groups()
    default_scheme, default_authority, _ = _URI_PATTERN.fullmatch(default).groups()
    if scheme in (None, default_scheme):
        scheme = default_scheme
        authority = authority or default_authority
    if not authority and not uri_path.startswith("/"):
        raise ValueError(f"The path '{uri_path}' is not absolute.")
    uri_path = posixpath.normpath("/" + uri_path.lstrip("/"))
    if scheme in (None, "file"):
        return f"file:{uri_path}"
    if not authority:
        raise ValueError(f"The path '{path}' names no host or bucket.")
    return f"{scheme}://{authority}{uri_path}"


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a URI and the path within it."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    if (scheme, authority) not in _filesystem_cache:
        _filesystem_cache[scheme, authority] = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
    filesystem, base_path = _filesystem_cache[scheme, authority]
    return filesystem, base_path.rstrip("/") + path


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    filesystem, path = connect(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_names(uri: str) -> list[str]:
    """The sorted names directly in a folder; none if it does not exist."""
    filesystem, path = connect(uri)
    return sorted(
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )


def get_folder_size(uri: str) -> int:
    """Return the total size in bytes of the files in a folder and its subfolders."""
    filesystem, path = connect(uri)
    return sum(
        entry.size or 0
        for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    )


def create_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = connect(uri)
    filesystem.create_dir(path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = connect(uri)
    return filesystem.open_input_file(path)


def open_decompressed(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its extension indicates a codec."""
    filesystem, path = connect(uri)
    return filesystem.open_input_stream(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open a file for writing, creating its folder. No compression is applied, regardless of the extension."""
    filesystem, path = connect(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def read_text(uri: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = connect(uri)
    with filesystem.open_input_stream(path) as stream:
        return stream.read().decode()


def write_text(uri: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    with create_file(uri) as stream:
        stream.write(text.encode())


def write_text_atomically(uri: str, text: str) -> None:
    """Create a small file by renaming a hidden temporary file, so readers never see a partial write."""
    folder, name = posixpath.split(uri)
    temp_uri = f"{folder}/.{name}.draft"
    write_text(temp_uri, text)
    if exists(uri):
        raise FileExistsError(f"Another writer has already published {uri}.")
    _rename(temp_uri, uri)


def map_files(
    files: DataFrame,
    action: Callable[..., dict],
    input_columns: Sequence[str],
    output_schema: StructType,
) -> DataFrame:
    """Call `action` with each row's `input_columns` and append its results as the `output_schema` columns."""
    passthrough_columns = files.columns
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(action, *[batch[name].to_pylist() for name in input_columns])
            )
            result_batch = pa.RecordBatch.from_pylist(results, arrow_schema)
            yield pa.RecordBatch.from_arrays(
                batch.select(passthrough_columns).columns + result_batch.columns,
                passthrough_columns + output_schema.names,
            )

    return files.mapInArrow(map_batches, StructType([*files.schema, *output_schema]))


def list_folders(folders_df: DataFrame, resolve_path: PathResolver) -> DataFrame:
    """List each distinct `folder` once, non-recursively, and materialize the result.

    Each folder produces one row with a null `file_path`, plus one row per file. If listing fails, the
    folder row has a `listing_error` and its `cause`: NOT_FOUND, ACCESS_DENIED or OTHER. Unlike Spark's own
    listing, this includes empty and hidden files.
    """
    arrow_schema = to_arrow_schema(LISTING_SCHEMA)

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for row in _list_folder(resolve_path, folder)
        )
        while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    non_null_df = folders_df.where("folder IS NOT NULL").select("folder")
    repartitioned_df = non_null_df.repartition(
        get_parallelism(folders_df.sparkSession), "folder"
    ).distinct()
    return materialize_with_size_stats(
        repartitioned_df.mapInArrow(list_batches, LISTING_SCHEMA)
    )


def move_files(files: DataFrame, resolve_path: PathResolver) -> DataFrame:
    """Move each `file_path` that has a `destination`, and add `stored_path` and `move_error` columns.

    Files are never overwritten: if the destination exists, `stored_path` gets an extra suffix. Moves are
    idempotent, so task retries are safe. A failed move leaves the file in place and does not block other moves.
    """
    # Partition by destination so that concurrent tasks cannot race for the same path.
    repartitioned_df = files.repartition(
        get_parallelism(files.sparkSession), expr("coalesce(destination, file_path)")
    )
    output_schema = columns(stored_path=TEXT, move_error=TEXT)
    moves_df = map_files(
        repartitioned_df,
        partial(_move_file, resolve_path),
        ["file_path", "destination"],
        output_schema,
    )
    result_df, failure_count = materialize_and_count(moves_df, "move_error IS NOT NULL")
    if failure_count:
        logger.warning(
            "%d files could not be moved and stay where they are.", failure_count
        )
    return result_df


def _list_folder(resolve_path: PathResolver, folder: str) -> Iterator[dict]:
    try:
        filesystem, path = connect(resolve_path(folder))
        entries = filesystem.get_file_info(fs.FileSelector(path))
    except STORAGE_ERRORS as error:
        yield {
            "folder": folder,
            "cause": _ERROR_CAUSES.get(type(error), "OTHER"),
            "listing_error": str(error),
        }
        return
    yield {"folder": folder}
    for entry in entries:
        if entry.is_file:
            file_path = f"{folder}/{entry.base_name}"
            yield {
                "folder": folder,
                "file_path": file_path,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }


def _move_file(
    resolve_path: PathResolver, file_path: str, destination: str | None
) -> dict:
    if destination is None:
        return {"stored_path": file_path}
    path_hash = hashlib.sha256(file_path.encode()).hexdigest()[:8]
    candidates = itertools.chain(
        [destination],
        (f"{destination}.{path_hash}-{index}" for index in itertools.count(1)),
    )
    try:
        last_existing, candidate = None, next(candidates)
        while exists(resolve_path(candidate)):
            last_existing, candidate = candidate, next(candidates)
        if last_existing is not None and not exists(resolve_path(file_path)):
            return {"stored_path": last_existing}
        _rename(resolve_path(file_path), resolve_path(candidate))
    except STORAGE_ERRORS as error:
        return {"stored_path": file_path, "move_error": str(error)}
    return {"stored_path": candidate}


def _rename(source: str, destination: str) -> None:
    source_fs, source_path = connect(source)
    destination_fs, destination_path = connect(destination)
    if not source_fs.equals(destination_fs):
        raise OSError(f"{source} and {destination} are on different file systems.")
    source_fs.create_dir(posixpath.dirname(destination_path))
    source_fs.move(source_path, destination_path)
