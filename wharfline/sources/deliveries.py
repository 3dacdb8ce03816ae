"""Describe and read a DataFrame of delivered files in any supported format.

Files are validated individually, but without a Spark job per file: one pass describes all files, and
one pass per target reads the valid ones. The number of jobs does not grow with the number of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from wharfline.functions.sql import with_columns, literal
from wharfline.model import CSV, JSON, PARQUET
from wharfline.operators.schemas import build_column_mappings, value_alias
from wharfline.runtime import (
    JOB_ERRORS,
    summarize_error,
    run_in_parallel,
    materialize,
    observe_metrics,
    union_all,
)
from wharfline.sources import csv_files, json_files, parquet_files
from wharfline.sources.probes import probe_files
from wharfline.sources.scans import get_failed_file_path
from wharfline.sources.storage import PathResolver

UNREADABLE_PREFIX_SQL = "'The file cannot be read: '"

_FORMAT_READERS = {CSV: csv_files, JSON: json_files, PARQUET: parquet_files}
_FILE_ERROR_SQL = f"""
    CASE WHEN settings_fault IS NOT NULL THEN settings_fault
         WHEN read_error IS NOT NULL THEN concat({UNREADABLE_PREFIX_SQL}, read_error)
         WHEN records = 0 THEN 'The source file is empty.' END"""


class FormatSummary(NamedTuple):
    """Summary of files of one format: the file count and one column per distinct leaf in their schemas."""

    files: int
    columns: Sequence[StructField]


def describe(files: DataFrame, resolve_path: PathResolver) -> DataFrame:
    """Add `file_no`, `scan_path`, `records` and `columns` (see `leaves`) to each file, and materialize the result.

    The input has `file_path`, `size_bytes` and the feed's settings. A file gets a `fault` if it is empty or
    unreadable, or if its feed has a `settings_fault`. A file that passes its probe but fails the scan is also
    marked unreadable, and the scan is retried without it. `is_plain` marks Parquet files that `small_parquet` can read.
    """
    probed = with_columns(
        probe_files(files, resolve_path), file_no="monotonically_increasing_id()"
    )
    failed_paths = set()
    while True:
        try:
            return _describe_probed_files(probed, files.columns)
        except JOB_ERRORS as error:
            if (path := get_failed_file_path(error)) is None or path in failed_paths:
                raise
            failed_paths.add(path)
            error_sql = f"if(scan_path = {literal(path)}, {literal(summarize_error(error))}, probe_error)"
            probed = with_columns(probed, probe_error=error_sql)


def read(
    described: DataFrame,
    summaries: Mapping[str, FormatSummary],
    schema: StructType,
    carried: Sequence[str],
) -> DataFrame:
    """Read all records of the described files without shuffling them: the values, then the file's `carried` columns.

    Values take their types from the schema and must already be known to be compatible with it. They are
    named by `value_alias`, since source column names can be arbitrary.
    """
    dfs = []
    for file_format, summary in summaries.items():
        files = described.filter(f"file_format = '{file_format}'")
        dfs += _FORMAT_READERS[file_format].read(
            files,
            summary.files,
            carried,
            build_column_mappings(schema, summary.columns),
        )
    records = union_all(dfs or [described.limit(0)])
    aliases = map(value_alias, range(len(schema)))
    present_columns = set(records.columns)
    return records.selectExpr(
        *[
            alias if alias in present_columns else f"NULL AS {alias}"
            for alias in aliases
        ],
        *carried,
    )


def _describe_probed_files(
    probed: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    is_readable = "scan_path IS NOT NULL AND probe_error IS NULL"
    scan_filters = {
        fmt: f"{is_readable} AND file_format = '{fmt}'" for fmt in (CSV, JSON)
    }
    probed, counts = observe_metrics(
        probed,
        **{fmt: f"count_if({condition})" for fmt, condition in scan_filters.items()},
    )
    probed = materialize(probed)
    scans = [
        partial(_FORMAT_READERS[fmt].describe, probed.filter(scan_filters[fmt]), n)
        for fmt, n in counts.get.items()
        if n
    ]
    footers = probed.filter(f"file_format = '{PARQUET}'").selectExpr(
        "file_no",
        "stated_records AS records",
        "stated_columns AS columns",
        "string(NULL) AS read_error",
    )
    described = with_columns(
        probed.join(
            union_all([footers, *run_in_parallel(probed.sparkSession, scans)]),
            "file_no",
            "left",
        ),
        read_error="coalesce(probe_error, read_error)",
        records="if(coalesce(probe_error, read_error) IS NULL, coalesce(records, 0), 0)",
    )
    added_columns = (
        "file_no",
        "scan_path",
        "is_plain",
        "records",
        "columns",
        f"{_FILE_ERROR_SQL} AS fault",
    )
    return materialize(described.selectExpr(*input_columns, *added_columns))
