"""A site: the storage, tables and control tables that the loader works on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wharfline.model import TEXT, columns
from wharfline.runtime import (
    configure_session,
    get_default_file_system,
    create_small_dataframe,
)
from wharfline.sources import storage
from wharfline.sources.tables import Table, list_table_names


class Listing(NamedTuple):
    """Each successfully listed `folder`, and the files found, as `file_path`, `size_bytes` and `modified_at`.

    `failures`, if available, holds each `folder` that could not be listed, with its `cause` and `listing_error`.
    """

    folders: DataFrame
    files: DataFrame
    failures: DataFrame | None = None


@dataclass(frozen=True)
class Site:
    """The loader's storage locations. No state is kept in memory, so a new instance resumes where another stopped.

    Paths without a scheme resolve against the session's default file system.

    Attributes:
        warehouse: The folder that holds the control tables and the target tables.
        root: The prefix for every path from the config table; empty if those paths need none.
        control_schema: The schema that contains the control tables.
        in_catalog: Whether written tables are also registered in Spark's session catalog.
    """

    spark: SparkSession
    warehouse: str
    root: str = ""
    control_schema: str = "control"
    in_catalog: bool = True

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def table(self, name: str) -> Table:
        """Return the table with this qualified name, whether or not it exists yet."""
        return Table(self.spark, self._warehouse_uri, name, self.in_catalog)

    def control_table(self, name: str) -> Table:
        """Return the named table in the control schema."""
        return self.table(f"{self.control_schema}.{name}")

    @property
    def config(self) -> Table:
        """The config table: one row per feed."""
        return self.control_table("feed_config")

    @property
    def audit(self) -> Table:
        """The audit table: one row per file load attempt, or per feed that attempted no file."""
        return self.control_table("load_audit")

    @property
    def rejections(self) -> Table:
        """The table of validation errors for rejected config files."""
        return self.control_table("config_rejections")

    @property
    def job_notes(self) -> str:
        """The URI of the folder in which each job records whether its last run completed."""
        return f"{self.audit.folder}.jobs"

    def catalog(self) -> DataFrame:
        """Return one row per warehouse table, with its `table_catalog` (if any), `table_schema` and `table_name`."""
        name_parts = [
            [None, *name.rsplit(".", 2)][-3:]
            for name in list_table_names(self._warehouse_uri)
        ]
        return create_small_dataframe(
            self.spark,
            name_parts,
            columns(table_catalog=TEXT, table_schema=TEXT, table_name=TEXT),
        )

    def register_tables(self) -> None:
        """Register all tables with Spark SQL. A session with an in-memory catalog starts without them."""
        for name in list_table_names(self._warehouse_uri):
            self.table(name).register()

    @cached_property
    def locate(self) -> storage.PathResolver:
        """A resolver from config table paths to URIs. It captures only strings, so it can be serialized into tasks."""
        return partial(
            storage.locate, self.root, default=get_default_file_system(self.spark)
        )

    def list_folders(self, folders: DataFrame) -> Listing:
        """List the current contents of every `folder`."""
        entries = storage.list_folders(folders, self.locate)
        return Listing(
            entries.filter("file_path IS NULL AND listing_error IS NULL").select(
                "folder"
            ),
            entries.filter("file_path IS NOT NULL").select(
                "file_path", "size_bytes", "modified_at"
            ),
            entries.filter("listing_error IS NOT NULL").select(
                "folder", "cause", "listing_error"
            ),
        )

    @cached_property
    def _warehouse_uri(self) -> str:
        return storage.locate("", self.warehouse, get_default_file_system(self.spark))
