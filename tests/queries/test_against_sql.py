"""Tests that each query with reference SQL matches the DuckDB result, including on edge-case rows."""

from __future__ import annotations

import inspect
from importlib.resources import files

import pytest

from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.sessions import get_physical_plan
from wharfline.queries import (
    audit,
    ingestion,
    landing,
    recovery,
    registration,
    sql,
    streams,
    targets,
)

_QUERIES = {
    name: function
    for module in (registration, ingestion, recovery, landing, targets, audit, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}
_SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in files(sql).iterdir()
    if file.name.endswith(".sql")
)


@pytest.mark.parametrize("name", _SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, snapshot_folder, name):
    result_df = _QUERIES[name](spark, str(snapshot_folder))
    expected = (
        connect_duckdb(snapshot_folder).sql(sql.get_query_sql(name)).to_arrow_table()
    )

    assert expected.num_rows > 0
    assert_same_rows(result_df.toArrow().select(expected.column_names), expected)
    plan = get_physical_plan(result_df)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
