"""Small helpers for using SQL expressions with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`{}`".format(name.replace("`", "``"))


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'{}'".format(
        text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    )


def string_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def map_lookup(mapping: Mapping[str, str], key: str) -> str:
    """Look up the SQL expression `key` in a small mapping; null if the key is missing."""
    return f"try_element_at(map_from_arrays(array({string_literals(mapping)}), array({string_literals(mapping.values())})), {key})"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp literal. Naive datetimes are assumed to be UTC."""
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def with_columns(rows: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace columns, treating strings as SQL expressions."""
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in expressions.items()
        }
    )


def aggregate(rows: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by SQL expressions and compute the named aggregates."""
    agg_columns = [
        F.expr(f"{expr} AS {quoted(name)}") for name, expr in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_columns)
