"""Tests for loading mistyped JSON values and Parquet files with schema drift, with expectations defined in Python."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.comparing import assert_same_rows, connect_duckdb, sorted_rows
from wharfline.queries import ingestion, landing, sql


def test_mistyped_event_values_are_null_at_every_depth(spark, snapshot_folder):
    events_df = ingestion.ingest_events_json(spark, str(snapshot_folder)).filter(
        "_source_file_name = 'mistyped.json'"
    )
    assert sorted_rows(
        events_df.select("event_id", "kind", "serial", "firmware", "battery", "samples")
    ) == [
        (None, None, None, "f", None, None),
        (9, None, None, None, None, [(None, "u", None), None, (None, None, 4.0)]),
    ]


def test_stored_products_and_snapshot_changes_agree_on_mistyped_values(
    spark, snapshot_folder
):
    stored_df, changes_df = (
        query(spark, str(snapshot_folder)).filter("product_id = 3")
        for query in (
            ingestion.ingest_products_overwrite,
            landing.overwrite_snapshot_changes,
        )
    )
    fields = ("title", "price", "in_stock", "height_mm", "width_mm", "tags")
    assert sorted_rows(stored_df.select(*fields)) == [
        (None, None, None, None, 2, ["a", None])
    ]
    assert sorted_rows(
        changes_df.filter("file_path = '/in/products/p2.json'").select("new_price")
    ) == [(None,)]


def test_parquet_rows_with_schema_drift_match_pyarrow(spark, snapshot_folder):
    def lowercase_keys(value: object) -> object:
        return (
            {name.lower(): lowercase_keys(child) for name, child in value.items()}
            if isinstance(value, dict)
            else value
        )

    conn = connect_duckdb(snapshot_folder)
    expected = []
    conn.execute("CREATE OR REPLACE VIEW landing_files AS FROM binary_files")
    pending_sql = """
        SELECT file_path, config_id, body FROM claimed
        WHERE pending AND format = 'PARQUET' AND mode = 'APPEND' AND target = 'lake.logistics.shipments'"""
    for path, config_id, body in conn.sql(sql.with_shared_ctes(pending_sql)).fetchall():
        try:
            table = pq.read_table(pa.BufferReader(body or b""))
        except (pa.ArrowException, OSError):
            continue
        if {
            column.name.lower() for column in table.schema if column.type == pa.string()
        } <= {"shipment_no", "carrier"}:
            lineage = {"_source_file_path": path, "_config_id": config_id}
            expected += [lowercase_keys(row) | lineage for row in table.to_pylist()]

    merged = ingestion.merge_parquet_schemas(spark, str(snapshot_folder)).toArrow()

    assert expected
    assert_same_rows(merged, pa.Table.from_pylist(expected, merged.schema))
