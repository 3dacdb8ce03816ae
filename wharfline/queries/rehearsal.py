"""Sandboxes that materialize a snapshot as real files and tables in scratch space, where any job can run."""

from __future__ import annotations

import errno
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wharfline.functions.sql import literal
from wharfline.model import LINEAGE_SCHEMA
from wharfline.plans.discovery import with_folder_and_file_name
from wharfline.plans.feeds import resolve_feeds
from wharfline.queries.snapshot import BRONZE_TARGETS, Snapshot
from wharfline.runtime import get_parallelism, new_scratch_folder_uri, union_all
from wharfline.site import Listing, Site
from wharfline.sources.storage import create_file, locate, create_folder

CONFIG = "control.feed_config"
AUDIT = "control.load_audit"
ALL_TABLES = (CONFIG, AUDIT, *BRONZE_TARGETS)

# Simulate the cause and error message that storage returns for a folder that is missing or unlistable in the snapshot.
_LISTING_ERROR_EXPRS = (
    "if(listable IS NULL, 'NOT_FOUND', 'ACCESS_DENIED')",
    f"if(listable IS NULL, {literal(os.strerror(errno.ENOENT))}, {literal(os.strerror(errno.EACCES))})",
)


@dataclass(frozen=True, kw_only=True)
class SandboxSite(Site):
    """A site in scratch space. Its tables are not registered in Spark's catalog, so they never shadow real ones."""

    snapshot: Snapshot
    in_catalog: bool = False

    def list_folders(self, folders: DataFrame) -> Listing:
        """List sandbox folders using the snapshot's permissions and modification times, which cannot be copied."""
        snapshot_listing = self.snapshot.listing
        sandbox_listing = super().list_folders(
            folders.join(snapshot_listing.folders, "folder", "left_semi")
        )
        modification_times = snapshot_listing.files.select("file_path", "modified_at")
        permissions = self.snapshot["landing_folders"].withColumnRenamed(
            "folder_path", "folder"
        )
        requested_folders = folders.select("folder").dropna().distinct()
        unlistable_folders = requested_folders.join(
            permissions, "folder", "left"
        ).filter("listable IS NOT TRUE")
        return Listing(
            sandbox_listing.folders,
            sandbox_listing.files.drop("modified_at").join(
                modification_times, "file_path", "left"
            ),
            sandbox_listing.failures.union(
                unlistable_folders.selectExpr("folder", *_LISTING_ERROR_EXPRS)
            ),
        )


def create_sandbox(snapshot: Snapshot, *tables: str) -> SandboxSite:
    """Create a sandbox with no source files, seeding the given tables from the snapshot."""
    folder = new_scratch_folder_uri(snapshot.spark, "rehearsal")
    site = SandboxSite(
        snapshot.spark, f"{folder}/warehouse", f"{folder}/files", snapshot=snapshot
    )
    for name in tables:
        site.table(name).borrow(snapshot.path(name), snapshot.schema(name))
    return site


def create_landing_sandbox(
    snapshot: Snapshot, feed_filter: str | None = None
) -> SandboxSite:
    """Create a sandbox with all snapshot tables and landing folders; `feed_filter` limits the folders by feed."""
    site = create_sandbox(snapshot, *ALL_TABLES)
    folders = snapshot["landing_folders"].selectExpr(
        "concat(folder_path, '/') AS file_path"
    )
    entries = union_all([snapshot["landing_files"], folders])
    if feed_filter is not None:
        entries = with_folder_and_file_name(entries).join(
            resolve_feeds(snapshot.config).filter(feed_filter), "folder", "left_semi"
        )
    _materialize_files(entries, site.root)
    return site


def create_moved_files_sandbox(snapshot: Snapshot) -> SandboxSite:
    """Create a sandbox with all snapshot tables and the archived and quarantined files not in cold storage."""
    site = create_sandbox(snapshot, *ALL_TABLES)
    _materialize_files(snapshot.moved.filter("NOT is_cold"), site.root)
    return site


def create_listed_targets(site: SandboxSite) -> set[str]:
    """Create empty tables for the remaining targets in the snapshot's catalog and return all existing target names."""
    catalog_tables = site.snapshot["catalog_tables"].selectExpr(
        "concat_ws('.', table_catalog, table_schema, table_name)"
    )
    targets = catalog_tables.intersect(
        resolve_feeds(site.snapshot.config).select("target_table")
    )
    existing = {*BRONZE_TARGETS, *(name for (name,) in targets.collect())}
    for name in existing:
        site.table(name).create(LINEAGE_SCHEMA)
    return existing


def _materialize_files(files: DataFrame, root: str) -> None:
    """Write each file under `root`. Paths with a trailing slash are created as folders."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, parquet_rows in zip(*batch.columns):
                _write_file(root, path.as_py(), content, parquet_rows)
            yield batch.select(["file_path"])

    # Hash-partition by path: round-robin partitioning would sort the rows first, including the file contents.
    file_contents = files.select("file_path", "content", "parquet_rows")
    partitioned = file_contents.repartition(
        get_parallelism(files.sparkSession), "file_path"
    )
    partitioned.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def _write_file(
    root: str, path: str, content: pa.BinaryScalar, parquet_rows: pa.ListScalar
) -> None:
    if path.endswith("/"):
        create_folder(locate(root, path))
        return
    with create_file(locate(root, path)) as stream:
        if parquet_rows.is_valid:
            pq.write_table(
                pa.table(
                    parquet_rows.values.flatten(),
                    pa.schema(parquet_rows.values.type).names,
                ),
                stream,
            )
        elif content.is_valid:
            stream.write(content.as_buffer())
