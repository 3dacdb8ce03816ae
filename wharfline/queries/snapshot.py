"""Parquet snapshot of the retail data lake: control tables, folders, files and bronze tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StructType,
)

from wharfline.model import (
    AUDIT_SCHEMA,
    CONFIG_SCHEMA,
    FLAG,
    LINEAGE_SCHEMA,
    LONG,
    TEXT,
    TIME,
    Run,
    columns,
)
from wharfline.plans.discovery import claim_files, with_load_history
from wharfline.plans.feeds import ALL_FEEDS, resolve_feeds
from wharfline.runtime import (
    configure_session,
    materialize_with_size_stats,
    observe_metrics,
    union_all,
)
from wharfline.site import Listing
from wharfline.sources.bodies import split_into_chunks, repartition_chunks

SNAPSHOT_TIME = datetime(2025, 3, 6, tzinfo=UTC)

ORDERS, CUSTOMERS, PRODUCTS = BRONZE_TARGETS = (
    "lake.retail.bronze_orders",
    "lake.retail.bronze_customers",
    "lake.retail.bronze_products",
)

SHIPMENT_SCHEMA = columns(
    shipment_no=TEXT,
    carrier=TEXT,
    freight=DecimalType(12, 2),
    shipped_at=TIME,
    destination=columns(city=TEXT, country=TEXT),
    parcel_grams=ArrayType(IntegerType()),
)
ORDER_SCHEMA = columns(
    order_id=LONG,
    customer_id=LONG,
    product_id=LONG,
    order_ts=TIME,
    quantity=IntegerType(),
    amount=DoubleType(),
    currency=TEXT,
    order_status=TEXT,
    note=TEXT,
)
CUSTOMER_SCHEMA = columns(
    customer_id=LONG,
    full_name=TEXT,
    email=TEXT,
    city=TEXT,
    country=TEXT,
    segment=TEXT,
    credit_limit=DoubleType(),
    signup_date=DateType(),
    opted_in=FLAG,
    changed_at=TIME,
)
PRODUCT_SCHEMA = columns(
    product_id=LONG,
    title=TEXT,
    category=TEXT,
    price=DoubleType(),
    in_stock=FLAG,
    shelf_code=TEXT,
)
_FILE_SCHEMA = columns(
    file_path=TEXT,
    size_bytes=LONG,
    modified_at=TIME,
    uploaded_by=TEXT,
    content=TEXT,
    parquet_rows=ArrayType(SHIPMENT_SCHEMA),
)

# Schemas of the snapshot tables, each of which is stored as <name>.parquet.
SCHEMAS = {
    "feed_config": CONFIG_SCHEMA,
    "load_audit": AUDIT_SCHEMA,
    "config_uploads": columns(upload_id=LONG, uploaded_at=TIME, content=TEXT),
    "catalog_tables": columns(
        table_catalog=TEXT, table_schema=TEXT, table_name=TEXT, created_at=TIME
    ),
    "landing_folders": columns(folder_path=TEXT, listable=FLAG),
    "landing_files": _FILE_SCHEMA,
    "moved_files": _FILE_SCHEMA,
    "binary_files": StructType([*_FILE_SCHEMA[:4], *columns(body=BinaryType())]),
    "retyped_files": _FILE_SCHEMA[:5],
    "bronze_orders": StructType([*ORDER_SCHEMA, *LINEAGE_SCHEMA]),
    "bronze_customers": StructType([*CUSTOMER_SCHEMA, *LINEAGE_SCHEMA]),
    "bronze_products": StructType([*PRODUCT_SCHEMA, *LINEAGE_SCHEMA]),
}


@dataclass(frozen=True)
class Snapshot:
    """The tables in a snapshot folder, plus a fixed timestamp that jobs use as the current time."""

    spark: SparkSession
    folder: str
    now: datetime = SNAPSHOT_TIME
    _tables: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table by name. Bronze tables also accept their fully qualified target name."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(self.schema(name)).parquet(
                self.path(name)
            )
        return self._tables[name]

    def with_waiting(self, files: DataFrame) -> Snapshot:
        """Return a copy with `landing_files` replaced by `files`, whose `content` column may be binary."""
        snapshot = replace(self)
        snapshot._tables["landing_files"] = union_all(
            [files, self["landing_files"].select("parquet_rows").limit(0)]
        )
        return snapshot

    def with_binary_files(self) -> Snapshot:
        """Return a copy whose landing files are the compressed text files and the Parquet files with schema drift."""
        return self.with_waiting(
            self["binary_files"].withColumnRenamed("body", "content")
        )

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{name.rpartition('.')[2]}.parquet"

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return SCHEMAS[name.rpartition(".")[2]]

    @property
    def config(self) -> DataFrame:
        """The config table."""
        return self["feed_config"]

    @property
    def audit(self) -> DataFrame:
        """The audit table."""
        return self["load_audit"]

    @property
    def listing(self) -> Listing:
        """The recorded listing of the landing folders, including each file's uploader."""
        return Listing(
            self["landing_folders"]
            .filter("listable")
            .selectExpr("folder_path AS folder"),
            self["landing_files"].drop("content", "parquet_rows"),
        )

    @property
    def moved(self) -> DataFrame:
        """The files in archive and error folders; `is_cold` flags those stored without their content."""
        return self["moved_files"].selectExpr(
            "*", "content IS NULL AND parquet_rows IS NULL AS is_cold"
        )

    def chunks(
        self, feed_filter: str = ALL_FEEDS, pending_only: bool = False
    ) -> DataFrame:
        """Return the chunks of the files claimed by valid feeds, along with the feed settings.

        Claims are materialized first so Spark can tell when they are small enough to broadcast in the content join.
        """
        listing = self.listing
        claimed = claim_files(resolve_feeds(self.config), listing).filter(
            f"settings_problem IS NULL AND ({feed_filter})"
        )
        if pending_only:
            claimed = with_load_history(claimed, self.audit, listing).filter(
                "is_pending"
            )
        claimed, size_metrics = observe_metrics(
            claimed, total="coalesce(sum(size_bytes), 0)"
        )
        contents = self["landing_files"].selectExpr(
            "file_path",
            "array_size(parquet_rows.shipment_no) AS parquet_records",
            "if(parquet_records IS NULL, content, NULL) AS content",
        )
        return repartition_chunks(
            split_into_chunks(
                contents.join(materialize_with_size_stats(claimed), "file_path")
            ),
            size_metrics.get["total"],
        )

    def new_run(self) -> Run:
        """Create a run with a new ID and a clock fixed at the snapshot time."""
        return Run(clock=lambda: self.now)
