"""Reports on the files in the snapshot's landing folders and their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wharfline.model import OVERWRITE
from wharfline.plans.feeds import build_target_filter
from wharfline.queries.snapshot import BRONZE_TARGETS, PRODUCTS, Snapshot
from wharfline.reports import contents, landing

_CATCH_UP_BYTES_PER_RUN = 16_384


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that each active feed matches and whether it would process them, as a dry run."""
    snapshot = Snapshot(spark, folder)
    return landing.discover_files(snapshot.config, snapshot.listing, snapshot.audit)


def unclaimed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find landing files that no run would process or audit, with the reason for each."""
    snapshot = Snapshot(spark, folder)
    files = landing.find_unclaimed_files(
        snapshot.config, snapshot.listing, snapshot.now
    )
    return files.select("file_path", "reason", "size_bytes", "uploaded_by", "age_hours")


def landing_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size and age of each active feed's backlog."""
    snapshot = Snapshot(spark, folder)
    return landing.summarize_landing_backlog(
        snapshot.config, snapshot.listing, snapshot.audit, snapshot.now
    )


def plan_catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Split the backlog into successive runs of 16 KiB per feed, preserving delivery order."""
    snapshot = Snapshot(spark, folder)
    return landing.plan_catch_up_runs(
        snapshot.config, snapshot.listing, snapshot.audit, _CATCH_UP_BYTES_PER_RUN
    )


def count_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in each claimed file, flagging empty and unreadable files."""
    return contents.count_records(Snapshot(spark, folder).chunks())


def parse_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all delimited files into one raw table of string fields, regardless of delimiter or header."""
    return contents.csv_records(Snapshot(spark, folder).chunks())


def infer_csv_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each delimited file from all of its values."""
    return contents.csv_schemas(Snapshot(spark, folder).chunks())


def infer_json_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nested fields of each JSON file with their inferred types."""
    return contents.json_schemas(Snapshot(spark, folder).chunks())


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV lines with the wrong field count and malformed JSON lines, with their line numbers."""
    return contents.find_malformed_lines(Snapshot(spark, folder).chunks())


def find_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending files and columns whose values are incompatible with the bronze tables' types."""
    return contents.type_conflicts(*_get_pending_appends(Snapshot(spark, folder)))


def preview_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that pending files would add or leave null in each APPEND target."""
    return contents.detect_schema_changes(
        *_get_pending_appends(Snapshot(spark, folder))
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose CSV header differs from that of the feed's previous delivery."""
    return contents.detect_header_drift(Snapshot(spark, folder).chunks())


def identical_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find landing files that duplicate content already delivered under another path and would load it twice."""
    snapshot = Snapshot(spark, folder)
    return contents.find_duplicate_files(
        snapshot["landing_files"], snapshot["moved_files"]
    )


def overwrite_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff successive full product snapshots to show the inserts, updates and deletes that overwriting hides."""
    snapshot = Snapshot(spark, folder)
    chunks = snapshot.chunks(
        build_target_filter(PRODUCTS, OVERWRITE), pending_only=True
    )
    current_products = snapshot[PRODUCTS].select(
        "product_id", "title", "category", "price", "in_stock"
    )
    return contents.diff_snapshots(chunks, current_products, "product_id").selectExpr(
        "file_path",
        "product_id",
        "change_type",
        "old.price AS old_price",
        "new.price AS new_price",
    )


def _get_pending_appends(snapshot: Snapshot) -> tuple[DataFrame, dict[str, StructType]]:
    chunks = snapshot.chunks("load_type = 'APPEND'", pending_only=True)
    return chunks, {target: snapshot.schema(target) for target in BRONZE_TARGETS}
