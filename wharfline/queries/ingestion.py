"""Ingestion jobs that list, read and move real files in a sandbox copy of the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wharfline.functions.sql import aggregate, literal, string_literals
from wharfline.model import APPEND, LINEAGE_SCHEMA, LOAD_KEY, OVERWRITE, Run
from wharfline.operators.schemas import conform_to_schema
from wharfline.plans.admission import TypeRules
from wharfline.plans.discovery import claim_files, with_load_history
from wharfline.plans.feeds import ALL_FEEDS, build_target_filter, resolve_feeds
from wharfline.plans.ingestion import Manifest, audit_skips, dry_run, ingest, run_audit
from wharfline.plans.registration import parse_uploads, register_feeds
from wharfline.queries.rehearsal import (
    AUDIT,
    create_listed_targets,
    create_landing_sandbox,
    create_sandbox,
)
from wharfline.queries.snapshot import (
    CUSTOMER_SCHEMA,
    CUSTOMERS,
    ORDER_SCHEMA,
    ORDERS,
    PRODUCT_SCHEMA,
    PRODUCTS,
    SHIPMENT_SCHEMA,
    Snapshot,
)
from wharfline.reports.audit import IS_FILE_ROW, get_successful_loads
from wharfline.reports.feeds import target_status, find_unlistable_folders
from wharfline.reports.targets import get_run_lineage
from wharfline.runtime import union_all


def ingest_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: ingest every active feed, continue on failure, and return the audit rows."""
    snapshot = Snapshot(spark, folder)
    site = create_landing_sandbox(snapshot)
    run = snapshot.new_run()
    ingest(site, run)
    return run_audit(site, run)


def time_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run all feeds using wall-clock time and return each pending file's audit and row ingestion timestamps."""
    site = create_landing_sandbox(Snapshot(spark, folder))
    run = Run()
    outcomes = ingest(site, run)
    file_keys = ["config_id", "source_path"]
    lineage = get_run_lineage(site, run).withColumnsRenamed(LOAD_KEY)
    audit_rows = run_audit(site, run).join(outcomes, file_keys, "left_semi")
    timings = audit_rows.join(
        aggregate(lineage, file_keys, written_at="max(_ingestion_timestamp)"),
        file_keys,
        "left",
    )
    timestamp_columns = (
        "start_timestamp",
        "written_at",
        "end_timestamp",
        "processed_timestamp",
    )
    return timings.select(
        "source_path",
        "config_id",
        "target_table",
        "status",
        "records_written",
        *timestamp_columns,
    )


def dry_run_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Report what a run would do with each pending file, and why. Reads the files but modifies nothing."""
    return dry_run(create_landing_sandbox(Snapshot(spark, folder)))


def ingest_orders_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append order files with header drift and return the full table, including the new coupon column."""
    return _build_consumer_view(
        _load_target(Snapshot(spark, folder), ORDERS, APPEND),
        f"{ORDER_SCHEMA.toDDL()}, coupon_code string",
    )


def ingest_customers_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append customer files with quoted and Unicode text and return the rows added by this run."""
    snapshot = Snapshot(spark, folder)
    feed_filter = build_target_filter(CUSTOMERS, APPEND)
    site = create_landing_sandbox(snapshot, feed_filter)
    run = snapshot.new_run()
    ingest(site, run, feed_filter)
    return _build_consumer_view(
        site.table(CUSTOMERS).read().filter(f"_run_id = {literal(run.id)}"),
        CUSTOMER_SCHEMA.toDDL(),
    )


def ingest_products_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the products table with the last valid full JSON snapshot and return it."""
    table = _load_target(Snapshot(spark, folder), PRODUCTS, OVERWRITE)
    product_ddl = f"{PRODUCT_SCHEMA.toDDL()}, box struct<height_mm: bigint, width_mm: bigint>, tags array<string>"
    return _build_consumer_view(table, product_ddl, flatten="box", strict=True)


def ingest_rates_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the exchange rates from competing CSV feeds (last write wins) and return the table."""
    table = _load_target(Snapshot(spark, folder), "lake.finance.fx_rates", OVERWRITE)
    return _build_consumer_view(table, "currency string, rate double, valid_on date")


def ingest_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Append device events with an evolving nested schema, keeping corrupt records, and return the table."""
    table = _load_target(
        Snapshot(spark, folder),
        "lake.telemetry.device_events",
        APPEND,
        "file_format = 'JSON'",
    )
    event_ddl = (
        "event_id bigint, event_time string, kind string, "
        "device struct<serial: string, firmware: string, battery: bigint>, "
        "samples array<struct<name: string, unit: string, value: double>>, _corrupt_record string"
    )
    return _build_consumer_view(table, event_ddl, flatten="device", strict=True)


def ingest_readings_headerless(spark: SparkSession, folder: str) -> DataFrame:
    """Append headerless meter readings as positionally named string columns and return the first five of those."""
    feed_filter = "file_format = 'CSV' AND NOT header_flag AND NOT infer_schema_flag"
    table = _load_target(
        Snapshot(spark, folder), "lake.telemetry.meter_readings", APPEND, feed_filter
    )
    return _build_consumer_view(
        table, "_c0 string, _c1 string, _c2 string, _c3 string, _c4 string"
    )


def ingest_shipments_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Append Parquet shipments, preserving their decimal and nested types, and return the table."""
    table = _load_target(
        Snapshot(spark, folder),
        "lake.logistics.shipments",
        APPEND,
        "file_format = 'PARQUET'",
    )
    return _build_consumer_view(table, SHIPMENT_SCHEMA.toDDL())


def merge_parquet_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Append Parquet shipments with schema drift to a table with a declared schema and return it.

    New columns and nested fields are added and numeric types are widened. A file fails only if it is corrupt
    or has an incompatible type, such as a string for a decimal column.
    """
    snapshot = Snapshot(spark, folder).with_binary_files()
    target = "lake.logistics.shipments"
    feed_filter = f"{build_target_filter(target, APPEND)} AND file_format = 'PARQUET'"
    site = create_landing_sandbox(snapshot, feed_filter)
    site.table(target).create(StructType([*SHIPMENT_SCHEMA, *LINEAGE_SCHEMA]))
    ingest(
        site,
        snapshot.new_run(),
        feed_filter,
        TypeRules(widen_declared=True, same_kind=True),
    )
    shipment_ddl = (
        "shipment_no string, carrier string, freight decimal(14,4), shipped_at timestamp, "
        "destination struct<city: string, country: string, postcode: string>, parcel_grams array<bigint>, "
        "insured boolean"
    )
    return _build_consumer_view(site.table(target).read(), shipment_ddl).drop(
        "_source_file_name", "_run_id", "_ingestion_timestamp"
    )


def ingest_stock_new_target(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the stock feeds: infer the types, create the schema and the table, and return it."""
    feed_filter = "file_format = 'CSV' AND header_flag AND infer_schema_flag"
    rules = TypeRules(text_columns=["remark"])
    table = _load_target(
        Snapshot(spark, folder),
        "lake.inventory.stock_counts",
        APPEND,
        feed_filter,
        rules,
    )
    stock_count_ddl = (
        "sku int, pallet_code decimal(21,0), on_hand int, unit_cost double, "
        "damaged boolean, counted_on date, remark string"
    )
    return _build_consumer_view(table, stock_count_ddl)


def append_with_type_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Append the order files, widening column types where that is lossless for existing values.

    For example, fractional quantities widen an int column to decimal without rewriting any files, while a
    file with strings in a numeric column still fails. Returns one outcome row per pending file;
    `widened_columns` describes the table and is the same in every row.
    """
    return _widen_orders(Snapshot(spark, folder))


def append_retyped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Like `append_with_type_changes`, with extra landing files whose numbers do not fit the table's types."""
    snapshot = Snapshot(spark, folder)
    retyped = snapshot["retyped_files"].join(
        snapshot["landing_files"], "file_path", "left_anti"
    )
    return _widen_orders(
        snapshot.with_waiting(union_all([snapshot["landing_files"], retyped]))
    )


def register_then_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending config uploads, run all feeds, and return a load summary for each active feed."""
    snapshot = Snapshot(spark, folder)
    site = create_landing_sandbox(snapshot)
    run = snapshot.new_run()
    register_feeds(site, parse_uploads(snapshot["config_uploads"]))
    ingest(site, run)
    return aggregate(
        run_audit(site, run).join(
            snapshot.config.selectExpr("config_id", "true AS is_known"),
            "config_id",
            "left",
        ),
        ["config_id", "is_known IS NULL AS is_new"],
        feed_status=f"max(status) FILTER (WHERE NOT {IS_FILE_ROW})",
        files_loaded=f"count_if({IS_FILE_ROW} AND status = 'SUCCESS')",
        files_failed=f"count_if({IS_FILE_ROW} AND status = 'FAILED')",
        files_skipped=f"count_if({IS_FILE_ROW} AND status = 'SKIPPED')",
        records_written="sum(records_written)",
    )


def route_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run all feeds and return each landing file's final path and outcome: ARCHIVED, QUARANTINED or STAYED."""
    snapshot = Snapshot(spark, folder)
    moved = ingest(create_landing_sandbox(snapshot), snapshot.new_run()).filter(
        "stored_path != file_path"
    )
    moved = moved.selectExpr(
        "file_path",
        "if(status = 'SUCCESS', 'ARCHIVED', 'QUARANTINED') AS moved",
        "destination",
    )
    claims = claim_files(resolve_feeds(snapshot.config), snapshot.listing).select(
        "file_path", "config_id"
    )
    files = snapshot.listing.files.join(claims, "file_path", "left").join(
        moved, "file_path", "left"
    )
    final_path = "coalesce(destination, file_path) AS final_path"
    return files.selectExpr(
        "file_path", "config_id", "coalesce(moved, 'STAYED') AS outcome", final_path
    )


def verify_targets_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all feeds, then report whether each target table exists and its row count."""
    snapshot = Snapshot(spark, folder)
    site = create_landing_sandbox(snapshot)
    existing = create_listed_targets(site)
    file_counts = aggregate(
        get_successful_loads(ingest(site, snapshot.new_run())),
        ["target_table"],
        files="count(*)",
    )
    targets = target_status(site).join(file_counts, "target_table", "left")
    return targets.selectExpr(
        "target_table",
        f"target_table IN ({string_literals(existing)}) AS existed_before",
        "table_exists AS exists_after",
        "zeroifnull(files) AS files_loaded",
        "row_count",
    )


def rerun_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Run all feeds twice and return the second run's audit rows, which show that ingestion is idempotent."""
    snapshot = Snapshot(spark, folder)
    site = create_landing_sandbox(snapshot)
    rerun = snapshot.new_run()
    ingest(site, snapshot.new_run())
    ingest(site, rerun)
    return run_audit(site, rerun).select(
        "config_id", "source_file", "source_path", "status", "records_written"
    )


def audit_skips_and_feed_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the outcomes that need no file reads: feed errors, idle feeds and already loaded files."""
    snapshot = Snapshot(spark, folder)
    site = create_sandbox(snapshot, AUDIT)
    feeds = resolve_feeds(snapshot.config)
    claimed = with_load_history(
        claim_files(feeds, snapshot.listing), site.audit.read(), snapshot.listing
    )
    audit_rows = audit_skips(
        site, Manifest(feeds, snapshot.listing, claimed), snapshot.new_run()
    )
    return audit_rows.select(
        "config_id", "source_file", "source_path", "status", "error_message"
    )


def explain_unlistable_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Report listing errors for active feeds' landing folders, distinguishing not found from access denied."""
    snapshot = Snapshot(spark, folder)
    site = create_landing_sandbox(
        snapshot.with_waiting(snapshot["landing_files"].limit(0))
    )
    return find_unlistable_folders(
        snapshot.config,
        site.list_folders(resolve_feeds(snapshot.config).filter("is_active")),
    )


def load_packed_deliveries(snapshot: Snapshot, config: DataFrame) -> DataFrame:
    """Run the CSV and JSON feeds in `config` over the snapshot's compressed and uncompressed files.

    Returns each claimed file's audited outcome, with its row count and total order quantity in the target.
    """
    snapshot = snapshot.with_binary_files()
    feed_filter = "file_format IN ('CSV', 'JSON')"
    file_keys = ["config_id", "source_path"]
    site = create_landing_sandbox(snapshot)
    run = snapshot.new_run()
    site.config.replace(config)
    ingest(site, run, feed_filter)
    lineage = get_run_lineage(site, run).withColumnsRenamed(LOAD_KEY)
    orders = (
        site.table(ORDERS)
        .read()
        .filter(f"_run_id = {literal(run.id)}")
        .withColumnsRenamed(LOAD_KEY)
    )
    file_stats = (
        run_audit(site, run)
        .filter(IS_FILE_ROW)
        .join(aggregate(lineage, file_keys, row_count="count(*)"), file_keys, "left")
        .join(aggregate(orders, file_keys, quantity="sum(quantity)"), file_keys, "left")
    )
    codec = "CASE WHEN source_path LIKE '%.gz' THEN 'GZIP' WHEN source_path LIKE '%.zst' THEN 'ZSTD' ELSE 'NONE' END"
    return file_stats.selectExpr(
        "source_path",
        "config_id",
        "target_table",
        f"{codec} AS compression",
        "status",
        "records_written",
        "zeroifnull(row_count) AS rows_in_target",
        "zeroifnull(quantity) AS quantity",
    )


def _widen_orders(snapshot: Snapshot) -> DataFrame:
    feed_filter = build_target_filter(ORDERS, APPEND)
    site = create_landing_sandbox(snapshot, feed_filter)
    outcomes = ingest(
        site, snapshot.new_run(), feed_filter, TypeRules(widen_declared=True)
    )
    new_types = dict(site.table(ORDERS).read().dtypes)
    widened = [
        f"{name}: {old} -> {new_types[name]}"
        for name, old in snapshot[ORDERS].dtypes
        if old != new_types[name]
    ]
    output_columns = (
        "config_id",
        "source_path",
        "status",
        "records_read",
        "records_written",
        "error_message",
    )
    return outcomes.selectExpr(
        *output_columns, f"{literal(', '.join(widened))} AS widened_columns"
    )


def _load_target(
    snapshot: Snapshot,
    target: str,
    load_type: str,
    only: str = ALL_FEEDS,
    rules: TypeRules = TypeRules(),
) -> DataFrame:
    """Ingest the feeds for one target table and return it. A new target with no files to load is empty."""
    feed_filter = f"{build_target_filter(target, load_type)} AND {only}"
    site = create_landing_sandbox(snapshot, feed_filter)
    ingest(site, snapshot.new_run(), feed_filter, rules)
    site.table(target).create(LINEAGE_SCHEMA)
    return site.table(target).read()


def _build_consumer_view(
    table: DataFrame, payload_ddl: str, flatten: str | None = None, strict: bool = False
) -> DataFrame:
    """Conform the table to the schema its consumers expect, optionally flattening one struct column.

    JSON values are typed, so views of JSON data use `strict`: the number 7 and the string "7" are not interchangeable.
    """
    conformed = conform_to_schema(
        table, StructType([*StructType.fromDDL(payload_ddl), *LINEAGE_SCHEMA]), strict
    )
    return conformed.selectExpr(
        *[f"{name}.*" if name == flatten else name for name in conformed.columns]
    )
