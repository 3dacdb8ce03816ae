"""Maintenance jobs and reports for the snapshot's bronze tables. Maintenance runs on sandbox copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wharfline.functions.sql import aggregate, with_columns
from wharfline.model import APPEND, LOAD_KEY
from wharfline.operators.keys import deduplicate_by_key
from wharfline.operators.validation import Rules, standardise
from wharfline.plans import maintenance
from wharfline.plans.feeds import build_target_filter
from wharfline.plans.ingestion import build_manifest
from wharfline.plans.loading import load_files
from wharfline.queries.rehearsal import create_landing_sandbox, create_sandbox
from wharfline.queries.snapshot import (
    CUSTOMER_SCHEMA,
    CUSTOMERS,
    ORDER_SCHEMA,
    ORDERS,
    PRODUCTS,
    Snapshot,
)
from wharfline.reports import sketches, targets
from wharfline.reports.audit import get_successful_loads
from wharfline.runtime import run_in_parallel, union_all
from wharfline.sources.tables import Table

_ORDER_RULES = Rules(
    required=("order_id", "product_id", "order_ts", "order_status"),
    allowed={"order_status": ("NEW", "PAID", "SHIPPED", "CANCELLED")},
)
_SAMPLE_ROWS_PER_FEED = 20


def rollback_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the latest run on the orders table; report removed files and rows and remaining rows per feed."""
    return maintenance.rollback_run(_create_sandbox_orders(Snapshot(spark, folder)))


def purge_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate order files appended by multiple runs, keeping only each file's latest load."""
    return maintenance.deduplicate_loads(
        _create_sandbox_orders(Snapshot(spark, folder))
    )


def compact_target_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the orders table by load date and summarize the stored data for each date."""
    return maintenance.summarize_files_by_day(
        maintenance.compact(_create_sandbox_orders(Snapshot(spark, folder))),
        source_files="count(DISTINCT _source_file_path)",
        orders="count(DISTINCT order_id)",
        quantity="zeroifnull(sum(quantity))",
    )


def dedup_orders_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently loaded version of each order, with its version count."""
    orders = Snapshot(spark, folder)[ORDERS].filter("order_id IS NOT NULL")
    versions = orders.select(
        *ORDER_SCHEMA.names, "_source_file_path", "_ingestion_timestamp"
    )
    return deduplicate_by_key(
        versions,
        ["order_id"],
        ["_ingestion_timestamp", "order_ts"],
        versions="count(*)",
    )


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending customer files into the current customers table and return it.

    The files are first loaded into an empty staging table with the bronze schema, which rejects
    incompatible files.
    """
    snapshot = Snapshot(spark, folder)
    feed_filter = build_target_filter(CUSTOMERS, APPEND)
    site = create_landing_sandbox(snapshot, feed_filter)
    bronze = snapshot[CUSTOMERS]
    staging_table = site.table(CUSTOMERS)
    current_table = site.table("lake.retail.current_customers")

    def clean_customers(df: DataFrame, *lineage_cols: str) -> DataFrame:
        customers_with_id = df.select(*CUSTOMER_SCHEMA.names, *lineage_cols).filter(
            "customer_id IS NOT NULL"
        )
        return standardise(customers_with_id, ["country", "segment"])

    def seed_current_table() -> None:
        versions = clean_customers(bronze, "_ingestion_timestamp")
        order_by = ["_ingestion_timestamp", "changed_at"]
        latest = deduplicate_by_key(
            versions,
            ["customer_id"],
            order_by,
            created_timestamp="min(_ingestion_timestamp)",
        )
        current_table.replace(
            with_columns(latest, updated_timestamp="_ingestion_timestamp").drop(
                "_ingestion_timestamp"
            )
        )

    def stage_files() -> None:
        staging_table.create(bronze.schema, reset=True)
        pending_files = build_manifest(site, feed_filter).claimed.filter("is_pending")
        load_files(site, pending_files, snapshot.new_run())

    run_in_parallel(spark, [seed_current_table, stage_files])
    changes = deduplicate_by_key(
        clean_customers(staging_table.read()), ["customer_id"], ["changed_at"]
    )
    return maintenance.merge_into(current_table, changes, ["customer_id"], snapshot.now)


def validate_order_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Check every order load for missing values and unknown statuses, rejecting any load with an invalid row."""
    snapshot = Snapshot(spark, folder)
    site = create_sandbox(snapshot)
    orders = standardise(snapshot[ORDERS], ["order_status"])
    tables = site.table("lake.retail.validated_orders"), site.table(
        "lake.retail.offending_orders"
    )
    return maintenance.validate_loads(orders, _ORDER_RULES, *tables).withColumnRenamed(
        "unknown_values", "bad_status"
    )


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare records read, audited row counts and actual row counts for every order and customer load."""
    snapshot = Snapshot(spark, folder)
    return targets.reconcile_counts(
        snapshot.audit, {target: snapshot[target] for target in (ORDERS, CUSTOMERS)}
    )


def file_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return order counts and total amounts by currency for each successfully loaded order file."""
    snapshot = Snapshot(spark, folder)
    load_keys = list(LOAD_KEY.values())
    successful_loads = get_successful_loads(snapshot.audit).filter(
        f"target_table = '{ORDERS}'"
    )
    loads = aggregate(successful_loads, load_keys, loaded_at="max(end_timestamp)")
    totals = aggregate(
        standardise(snapshot[ORDERS], ["currency"]).withColumnsRenamed(LOAD_KEY),
        [*load_keys, "currency"],
        row_count="count(*)",
        orders="count(DISTINCT order_id)",
        amount="round(sum(amount), 2)",
    )
    by_currency = loads.join(totals, load_keys, "left").fillna(
        0, ["row_count", "orders"]
    )
    return by_currency.select(
        *load_keys, "currency", "loaded_at", "row_count", "orders", "amount"
    )


def profile_target_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each order and customer column per run to find runs that introduced nulls or outliers."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        targets.profile_columns(snapshot[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("bronze_orders", "bronze_customers")
    )


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order date's arrival curve across load dates, showing when its data is complete."""
    curve = targets.compute_arrival_curve(Snapshot(spark, folder)[ORDERS], "order_ts")
    return curve.withColumnRenamed("event_day", "order_day")


def orders_ahead_of_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count order rows per feed that were loaded before their customer or reference an unknown customer or product."""
    snapshot = Snapshot(spark, folder)
    orders = snapshot[ORDERS]
    # Pre-aggregate to avoid join skew: the guest account is reduced to one row per load.
    by_customer = aggregate(
        orders, ["_config_id", "customer_id", "_ingestion_timestamp"], n="count(*)"
    )
    customer_counts = aggregate(
        targets.add_parent_first_load_time(
            by_customer, snapshot[CUSTOMERS], "customer_id"
        ),
        ["_config_id"],
        row_count="sum(n)",
        no_customer="sum(if(customer_id IS NULL, n, 0))",
        customer_unknown="sum(if(customer_id IS NOT NULL AND known_since IS NULL, n, 0))",
        customer_later="sum(if(known_since > _ingestion_timestamp, n, 0))",
        customer_present="sum(if(known_since <= _ingestion_timestamp, n, 0))",
    )
    by_product = aggregate(orders, ["_config_id", "product_id"], n="count(*)")
    product_counts = aggregate(
        targets.add_parent_first_load_time(
            by_product, snapshot[PRODUCTS], "product_id"
        ),
        ["_config_id"],
        product_unknown="sum(if(product_id IS NOT NULL AND known_since IS NULL, n, 0))",
    )
    return customer_counts.join(product_counts, "_config_id")


def linked_load_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of files connected by shared order IDs, which must be replayed or rolled back together."""
    return targets.find_connected_files(Snapshot(spark, folder)[ORDERS], "order_id")


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct order and customer counts by load date."""
    snapshot = Snapshot(spark, folder)
    keys = ["orders", "customers"]
    orders = snapshot[ORDERS].withColumnsRenamed(
        {"order_id": "orders", "customer_id": "customers"}
    )
    daily_sketches = (
        create_sandbox(snapshot)
        .table("lake.retail.order_sketches")
        .append(sketches.build_daily_sketches(orders, keys))
    )
    return sketches.estimate_distinct_counts(daily_sketches, keys)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers, products and feeds that each account for at least 1% of order rows."""
    return sketches.find_hot_keys(
        Snapshot(spark, folder)[ORDERS], ["customer_id", "product_id", "_config_id"]
    )


def sample_rows_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 20 order rows per feed for manual review."""
    orders = Snapshot(spark, folder)[ORDERS].select(
        "_config_id", *ORDER_SCHEMA.names, "_source_file_path"
    )
    row_counts = orders.groupBy("_config_id").agg(count("*").alias("feed_rows"))
    sample = sketches.sample_per_group(
        orders, "_config_id", _SAMPLE_ROWS_PER_FEED
    ).join(row_counts, "_config_id")
    return sample.select("_config_id", "sample_no", "feed_rows", *orders.columns[1:])


def _create_sandbox_orders(snapshot: Snapshot) -> Table:
    return create_sandbox(snapshot, ORDERS).table(ORDERS)
