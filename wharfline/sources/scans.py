"""Scan the files listed in a DataFrame with Spark's built-in readers, tracking each row's source file.

Files with the same reader options share a scan, regardless of feed. Spark splits and packs them into
tasks as for any table, and each row is joined to its file's columns on `_metadata.file_path`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from wharfline.functions.sql import aggregate, literal
from wharfline.runtime import materialize_with_size_stats, get_parallelism, union_all

# Maximum number of files whose paths are collected and whose columns are broadcast at once.
FILES_PER_BATCH = 100_000

# Opening a file takes about as long as parsing this many bytes.
_OPEN_COST_BYTES = 16 << 10
_LEAST_BYTES_PER_TASK = 2 << 20
_MOST_BYTES_PER_TASK = 64 << 20
_TASKS_PER_CORE = 2
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
# The characters that Spark percent-encodes when it reports a path.
_URI_ESCAPE_PATTERN = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')
_ASSERT_KNOWN_FILE_SQL = "scan_path IS NOT NULL OR raise_error(concat('A scan gave rows of the unknown file ', found_in))"
_FAILED_FILE_PATTERN = re.compile(
    r"while reading file (\S+)\.\s|Path does not exist: (.+)\. SQLSTATE"
)


class FileGroup(NamedTuple):
    """Files that share reader options, as rows whose `schema` starts with `scan_path` and `size_bytes`."""

    spark: SparkSession
    files: pa.Table
    schema: StructType

    def greatest(self, column: str) -> object:
        """Return the maximum value of a column across the files."""
        return pc.max(self.files[column]).as_py()

    def load(
        self, reader: DataFrameReader, values: Sequence[Column], carried: Sequence[str]
    ) -> DataFrame:
        """Load the files with `reader`, select `values`, and join each row to its file's `carried` columns."""
        paths = self.files["scan_path"].to_pylist()
        rows = reader.load(
            [_GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path) for path in dict.fromkeys(paths)]
        )
        encoded_paths = pa.array(
            [
                _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path)
                for path in paths
            ]
        )
        # Combine chunks because Spark would treat an empty chunk as the end of the table.
        file_lookup = (
            self.files.select(carried)
            .append_column("scan_path", encoded_paths)
            .combine_chunks()
        )
        file_lookup = self.spark.createDataFrame(
            file_lookup,
            StructType([self.schema[name] for name in file_lookup.column_names]),
        )
        with_path = rows.select(
            *values, rows.metadataColumn("_metadata")["file_path"].alias("found_in")
        )
        joined = with_path.join(
            broadcast(file_lookup), expr("found_in = scan_path"), "left"
        ).filter(_ASSERT_KNOWN_FILE_SQL)
        cost_bytes = (
            pc.sum(self.files["size_bytes"], min_count=0).as_py()
            + len(paths) * _OPEN_COST_BYTES
        )
        return joined.drop("found_in", "scan_path").coalesce(
            max(ceil(cost_bytes / _LEAST_BYTES_PER_TASK), 1)
        )


class DirectReader(NamedTuple):
    """A reader that opens files matching a SQL `condition` directly in tasks, so their paths are never collected.

    Attributes:
        opening_bytes: Opening a file takes about as long as parsing this many bytes.
        fetch: Reads a group of files, given those files and a row with the group's `layout` and settings.
    """

    condition: str
    opening_bytes: int
    fetch: Callable[[DataFrame, Row], DataFrame]


def scan_files(
    files: DataFrame,
    max_file_count: int,
    required_columns: Sequence[str],
    layout_sql: str,
    read_group: Callable[[FileGroup], DataFrame],
) -> list[DataFrame]:
    """Group probed files by the string expression `layout_sql` and apply `read_group` to each group.

    Each group has its `layout` and the `required_columns`. If there may be more than `FILES_PER_BATCH` files,
    they are read in batches, and each batch is materialized to scratch space before the next is collected.
    """
    listing = files.selectExpr(
        "scan_path", "size_bytes", *required_columns, f"{layout_sql} AS layout"
    )

    def scan_batch(batch: DataFrame) -> Iterator[DataFrame]:
        table = batch.toArrow()
        for layout in sorted(table["layout"].unique().to_pylist()):
            yield read_group(
                FileGroup(
                    files.sparkSession,
                    table.filter(pc.field("layout") == layout),
                    listing.schema,
                )
            )

    if (batch_count := ceil(max_file_count / FILES_PER_BATCH)) <= 1:
        return list(scan_batch(listing))
    batches = (
        list(
            scan_batch(
                listing.filter(f"pmod(xxhash64(scan_path), {batch_count}) = {i}")
            )
        )
        for i in range(batch_count)
    )
    return [materialize_with_size_stats(union_all(batch)) for batch in batches if batch]


def read_direct_or_scan(
    files: DataFrame,
    carried: Sequence[str],
    layout_sql: str,
    read_group: Callable[[FileGroup], DataFrame],
    direct_reader: DirectReader,
    settings: Sequence[str] = (),
) -> list[DataFrame]:
    """Like `scan_files`, but distribute files eligible for `direct_reader` across tasks, with their `carried` columns.

    For those files, only one row per layout is collected, holding the maximum of each column in `settings`.
    """
    required_columns = [*carried, *settings]
    is_direct = f"({direct_reader.condition}) IS TRUE AS is_fetched"
    listing = materialize_with_size_stats(
        files.selectExpr(
            "scan_path",
            "size_bytes",
            *required_columns,
            f"{layout_sql} AS layout",
            is_direct,
        )
    )
    totals = {
        "files": "count(*)",
        "work": f"sum(greatest(size_bytes, 0) + {direct_reader.opening_bytes})",
    }
    max_settings = {name: f"max({name})" for name in settings}
    groups = aggregate(
        listing, ["is_fetched", "layout"], **totals, **max_settings
    ).collect()

    direct_groups = [group for group in groups if group.is_fetched]
    target_bytes = sum(group.work for group in direct_groups) / (
        _TASKS_PER_CORE * get_parallelism(files.sparkSession)
    )
    bytes_per_task = min(max(target_bytes, _LEAST_BYTES_PER_TASK), _MOST_BYTES_PER_TASK)
    dfs = []
    for group in direct_groups:
        group_files = listing.filter(
            f"is_fetched AND layout = {literal(group.layout)}"
        ).select("scan_path", *carried)
        dfs.append(
            direct_reader.fetch(
                group_files.repartition(ceil(group.work / bytes_per_task)), group
            )
        )
    if scan_file_count := sum(group.files for group in groups if not group.is_fetched):
        dfs += scan_files(
            listing.filter("NOT is_fetched"),
            scan_file_count,
            required_columns,
            "layout",
            read_group,
        )
    return dfs


def make_scan_error(scan_path: str, cause: Exception) -> OSError:
    """Build an error in the format Spark's readers use, so `get_failed_file_path` can extract the path."""
    return OSError(
        f"Encountered error while reading file {quote(scan_path, safe='/:')}. {cause}"
    )


def get_failed_file_path(error: Exception) -> str | None:
    """Return the `scan_path` of the file that caused a scan to fail, if Spark's error names one."""
    if match := _FAILED_FILE_PATTERN.search(str(error)):
        return unquote(match[1]) if match[1] else re.sub(r"\\(.)", r"\1", match[2])
    return None
