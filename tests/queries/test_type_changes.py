"""Tests for appends with type widening, checked against the type mismatches that SQL finds in the same files."""

from __future__ import annotations

import pytest

from tests.support.comparing import connect_duckdb, sorted_rows
from wharfline.queries import ingestion, sql


@pytest.mark.parametrize(
    ("query", "more_files", "widened"),
    [
        (ingestion.append_with_type_changes, "false", ["quantity: int"]),
        (
            ingestion.append_retyped_orders,
            "true",
            ["order_id: bigint", "quantity: int"],
        ),
    ],
)
def test_files_load_unless_no_safe_type_widening_exists(
    spark, snapshot_folder, query, more_files, widened
):
    conn = connect_duckdb(snapshot_folder)
    conn.execute(f"""
        CREATE TABLE all_files AS FROM landing_files
        UNION ALL BY NAME FROM retyped_files ANTI JOIN landing_files USING (file_path) WHERE {more_files};
        CREATE OR REPLACE VIEW landing_files AS FROM all_files""")
    expected_sql = sql.with_shared_ctes(
        r"""
        SELECT file_path, if(readable AND records > 0 AND body NOT IN (
            SELECT body FROM misfits
            WHERE NOT (column_type IN ('int', 'bigint') AND text SIMILAR TO '[+-]?0*\d{0,28}(\.\d{0,10}0*)?')
        ), 'SUCCESS', 'FAILED')
        FROM deliveries WHERE pending AND target = 'lake.retail.bronze_orders' AND mode = 'APPEND' ORDER BY ALL"""
    )

    outcomes_df = query(spark, str(snapshot_folder))

    statuses = sorted_rows(outcomes_df.select("source_path", "status"))
    assert statuses == conn.sql(expected_sql).fetchall()
    expected_changes = ", ".join(f"{column} -> decimal(38,10)" for column in widened)
    assert sorted_rows(outcomes_df.select("widened_columns").distinct()) == [
        (expected_changes,)
    ]
