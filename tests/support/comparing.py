"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wharfline.functions.sql import with_columns
from wharfline.model import TEXT, columns
from wharfline.runtime import create_small_dataframe


def evaluate_expression(
    spark: SparkSession, expression: str | Column, inputs: Iterable[str | None]
) -> list:
    """Evaluate an expression for each input string, exposed as the `text` column."""
    df = create_small_dataframe(spark, [(text,) for text in inputs], columns(text=TEXT))
    return [row.value for row in with_columns(df, value=expression).collect()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, in ascending order with nulls first."""
    return [
        tuple(row)
        for row in df.coalesce(1)
        .sortWithinPartitions(*range(1, len(df.columns) + 1))
        .collect()
    ]


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
        ).create_view(table_path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert both tables have the same columns and multiset of rows, comparing doubles to 12 significant digits."""
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing rows, such as {missing[:3]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
