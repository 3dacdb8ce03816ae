"""Parquet tables with schema evolution and overwrites that are safe for concurrent readers.

Spark's own overwrite deletes the old files before it writes, and its append rejects new columns.
Instead, a small definition file acts as a metastore, recording the table's current location and schema:

    <table>/definitions/00000002.json     the highest version is current
    <table>/<location>/<write>/*.parquet  an overwrite creates a new location

A table with lineage columns is instead partitioned by load day, as `<location>/_load_day=D/_day_version=V`.
Rewriting a partition creates a new version of it, recorded in the definition; other partitions are untouched.

Files are never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection
from datetime import date
from threading import Lock
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, NullType, StructType

from wharfline.functions.sql import with_columns, literal, map_lookup
from wharfline.model import LINEAGE_SCHEMA, TEXT, columns
from wharfline.operators.schemas import (
    conform_to_schema,
    doubtful_part,
    as_nullable,
    is_readable_as,
    null_types_to_string,
)
from wharfline.runtime import JOB_ERRORS, create_small_dataframe, union_all
from wharfline.sources import storage

logger = logging.getLogger(__name__)

# Storage and Spark job errors that a table read or write can raise.
TABLE_ERRORS = (*storage.STORAGE_ERRORS, *JOB_ERRORS)

PARTITION_COLUMNS = columns(_load_day=DateType(), _day_version=TEXT)
LOAD_DAY_SQL = "date(_ingestion_timestamp)"

_FIRST_VERSION = "0"
_DEFINITIONS_FOLDER = "definitions"
_CATALOG_COMMENT = "Loaded by wharfline, version"
# Serialize catalog updates, since the steps of a run append to the audit table concurrently.
_catalog_lock = Lock()


class _TableDefinition(NamedTuple):
    """Table metadata. `day_versions` maps rewritten days to their versions, and is None for unpartitioned tables."""

    location: str
    schema: StructType
    borrowed: str | None = None
    day_versions: dict[str, str] | None = None
    number: int = 0

    @classmethod
    def fresh(
        cls, schema: StructType, external_path: str | None = None
    ) -> _TableDefinition:
        return cls(
            _generate_unique_name(),
            schema,
            external_path,
            {} if _has_lineage(schema) else None,
        )

    @property
    def version_of_day(self) -> str:
        """SQL expression for the current version of each `_load_day` partition."""
        version_sql = (
            map_lookup(self.day_versions, "string(_load_day)")
            if self.day_versions
            else "NULL"
        )
        return f"coalesce({version_sql}, '{_FIRST_VERSION}')"


class Table:
    """A table in a warehouse folder, named `schema.table` or `catalog.schema.table`."""

    def __init__(
        self, spark: SparkSession, warehouse: str, name: str, in_catalog: bool = False
    ) -> None:
        self.spark = spark
        self.name = name
        self.in_catalog = in_catalog
        namespace, _, table = name.rpartition(".")
        self._namespace_folder = f"{warehouse}/{quote(namespace, safe='')}.db"
        self.folder = f"{self._namespace_folder}/{quote(table, safe='') or '%'}"

    def exists(self) -> bool:
        """Return whether the table exists. A missing namespace is not an error."""
        return self._definition() is not None

    def schema(self) -> StructType:
        """The current columns; none if the table does not exist. A column without any value yet is void."""
        current = self._definition()
        return current.schema if current else StructType()

    def has_lineage(self) -> bool:
        """Return whether the table exists and has the lineage columns."""
        return _has_lineage(self.schema())

    def stored_bytes(self) -> int:
        """Return the total size of the files in the table's current location."""
        current = self._definition()
        return (
            storage.get_folder_size(f"{self.folder}/{current.location}")
            if current
            else 0
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table. If `days` is given, other partitions are pruned without being listed.

        Later writes neither change nor invalidate the returned DataFrame.
        """
        return self._scan(self._existing(), days)

    def create(self, schema: StructType, reset: bool = False) -> None:
        """Create an empty table if it does not exist. With `reset`, replace any existing table."""
        if reset or not self.exists():
            self._start_over(_TableDefinition.fresh(schema))

    def borrow(self, path: str, schema: StructType) -> None:
        """Replace the table with a shallow (zero-copy) clone of external Parquet files.

        The external files are never modified: appends and overwrites go to the table's own folder.
        """
        if self.in_catalog:
            raise ValueError(
                "A table in Spark's catalog has a single location, so it cannot borrow files."
            )
        self._start_over(_TableDefinition.fresh(schema, path))

    def append(self, df: DataFrame, days: Collection[date] | None = None) -> DataFrame:
        """Append rows and read them back. `df` must have every table column, and may add columns or widen types.

        Existing files are rewritten only if Spark cannot read them with the widened types. For a table
        partitioned by day, the result contains all rows of the given `days`.
        """
        current = self._definition()
        if current is None:
            return self.replace(df)
        if missing_columns := {name.lower() for name in current.schema.names} - {
            name.lower() for name in df.columns
        }:
            raise ValueError(
                f"The rows lack these columns of {self.name}: {', '.join(sorted(missing_columns))}."
            )
        if narrowed_fields := doubtful_part(df.schema, current.schema, exact=False):
            raise ValueError(
                f"The rows would narrow these columns of {self.name}: {', '.join(narrowed_fields.names)}."
            )
        if not is_readable_as(current.schema, df.schema):
            logger.warning("Rewriting %s to widen its columns.", self.name)
            self.replace(conform_to_schema(self.read(), df.schema))
            current = self._definition()
        if current.schema.simpleString() == df.schema.simpleString():
            written_df = self._write(df, current, days)
        else:
            written_df = self._write_wider(df, current, days)
        if self.in_catalog:
            self.register()
        return written_df

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema, and read the rows back. `df` may be derived from this table.

        Readers see the previous version until the write completes and `check` has validated the written rows.
        """
        current = self._definition()
        new_definition = _TableDefinition.fresh(df.schema)
        written_df = self._write(df, new_definition)
        if check is not None:
            check(written_df)
        self._publish(current, new_definition)
        return written_df

    def rewrite_days(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the given load-day partitions with the result of `transform`, and return the whole table.

        Other partitions are untouched, and all rewritten partitions are committed atomically.
        """
        current = self._existing()
        if days and current.day_versions is None:
            return self.replace(transform(self.read()))
        if days:
            new_definition = current._replace(
                day_versions=current.day_versions
                | dict.fromkeys(map(str, days), _generate_unique_name())
            )
            self._write(transform(self.read(days)), new_definition, days=())
            self._publish(current, new_definition)
        return self.read()

    def unused_folders(self) -> list[str]:
        """List folders left by superseded versions and aborted writes, which the storage owner may delete."""
        current = self._definition()
        day_folders = self._day_folders(current) if current else {}
        in_use = {self.folder: {_DEFINITIONS_FOLDER, current and current.location}}
        in_use |= {
            folder: {_get_version_folder(current, day)}
            for day, folder in day_folders.items()
        }
        return [
            f"{path}/{name}"
            for path in in_use
            for name in storage.list_names(path)
            if name not in in_use[path]
        ]

    def register(self) -> str | None:
        """Register the table in Spark's session catalog as `<catalog>__<schema>.<table>`, and return that name.

        In the catalog, a table with lineage also exposes the `_load_day` partition column. If the name belongs
        to a table that the loader did not register, leave that table unchanged and return None.
        """
        namespace, _, table = self.name.removeprefix("spark_catalog.").rpartition(".")
        database, table = (
            re.sub(r"\W", "__", part, flags=re.ASCII) or "_"
            for part in (namespace, table)
        )
        name = f"`{database}`.`{table}`"
        catalog = self.spark.catalog
        current = self._definition()
        comment = f"{_CATALOG_COMMENT} {current.location}/{current.number}"
        with _catalog_lock:
            entry = catalog.getTable(name) if catalog.tableExists(name) else None
            if entry and (
                entry.tableType != "EXTERNAL"
                or not (entry.description or "").startswith(_CATALOG_COMMENT)
            ):
                logger.warning(
                    "%s is not registered, because the name %s is taken.",
                    self.name,
                    name,
                )
                return None
            if entry is None or entry.description != comment:
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS `{database}` LOCATION {literal(self._namespace_folder)}"
                )
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                self._create_entry(name, current, comment)
            partitions = [
                f"PARTITION (_load_day = '{day}') LOCATION {literal(f'{folder}/{_get_version_folder(current, day)}')}"
                for day, folder in self._day_folders(current).items()
            ]
            if partitions:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
                )
            catalog.refreshTable(name)
        return name

    def _create_entry(self, name: str, current: _TableDefinition, comment: str) -> None:
        is_unpartitioned = current.day_versions is None
        layout_sql = (
            "OPTIONS (recursiveFileLookup true)"
            if is_unpartitioned
            else "PARTITIONED BY (_load_day date)"
        )
        location_sql = f"LOCATION {literal(f'{self.folder}/{current.location}')} COMMENT {literal(comment)}"
        schema_ddl = null_types_to_string(current.schema).toDDL()
        self.spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {layout_sql} {location_sql}"
        )

    def _definition(self) -> _TableDefinition | None:
        folder = f"{self.folder}/{_DEFINITIONS_FOLDER}"
        file_names = [
            name for name in storage.list_names(folder) if name.endswith(".json")
        ]
        if not file_names:
            return None
        metadata = json.loads(storage.read_text(f"{folder}/{file_names[-1]}"))
        version = int(file_names[-1].removesuffix(".json"))
        return _TableDefinition(
            **metadata
            | {"schema": StructType.fromJson(metadata["schema"]), "number": version}
        )

    def _existing(self) -> _TableDefinition:
        if (current := self._definition()) is None:
            raise LookupError(f"The table {self.name} does not exist.")
        return current

    def _start_over(self, definition: _TableDefinition) -> None:
        storage.create_folder(f"{self.folder}/{definition.location}")
        self._publish(self._definition(), definition)

    def _publish(
        self, previous: _TableDefinition | None, definition: _TableDefinition
    ) -> None:
        """Commit a new definition. Fails if another writer has committed since `previous` was read."""
        metadata = definition._replace(
            number=previous.number + 1 if previous else 1,
            schema=as_nullable(definition.schema).jsonValue(),
        )
        storage.write_text_atomically(
            f"{self.folder}/{_DEFINITIONS_FOLDER}/{metadata.number:08d}.json",
            json.dumps(metadata._asdict()),
        )
        if self.in_catalog:
            self.register()

    def _write_wider(
        self, df: DataFrame, current: _TableDefinition, days: Collection[date] | None
    ) -> DataFrame:
        """Commit the widened schema before writing: it can read old files, but the old schema may not read new ones."""
        widened = current._replace(schema=df.schema)
        files_before = self._scan(current, days).inputFiles()
        self._publish(current, widened)
        try:
            return self._write(df, widened, days)
        except JOB_ERRORS:
            if set(self._scan(widened, days).inputFiles()) == set(files_before):
                self._publish(self._definition(), current)
            raise

    def _write(
        self,
        df: DataFrame,
        definition: _TableDefinition,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        # Omit void columns from the files so that their first non-null value can still determine their type.
        if void_columns := [
            field.name for field in df.schema if isinstance(field.dataType, NullType)
        ]:
            df = df.drop(*void_columns)
        if definition.day_versions is None:
            definition = definition._replace(
                location=f"{definition.location}/{_generate_unique_name()}",
                borrowed=None,
            )
            writer = df.write
        else:
            output_df = with_columns(
                with_columns(df, _load_day=LOAD_DAY_SQL),
                _day_version=definition.version_of_day,
            )
            writer = output_df.write.partitionBy(*PARTITION_COLUMNS.names)
        writer.parquet(f"{self.folder}/{definition.location}", mode="append")
        return self._scan(definition, days)

    def _day_folders(self, definition: _TableDefinition) -> dict[str, str]:
        folder = f"{self.folder}/{definition.location}"
        prefix = "_load_day="
        names = [] if definition.day_versions is None else storage.list_names(folder)
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _scan(
        self, definition: _TableDefinition, days: Collection[date] | None
    ) -> DataFrame:
        folder = f"{self.folder}/{definition.location}"
        schema = null_types_to_string(definition.schema)
        dfs = []
        day_folders = self._day_folders(definition)
        if partition_paths := [
            day_folders[day]
            for day in map(str, day_folders if days is None else days)
            if day in day_folders
        ]:
            reader = self.spark.read.schema(
                StructType([*schema, *PARTITION_COLUMNS])
            ).option("basePath", folder)
            current_df = reader.parquet(*partition_paths).filter(
                f"_day_version = {definition.version_of_day}"
            )
            dfs.append(current_df.drop(*PARTITION_COLUMNS.names))
        if unpartitioned_paths := [
            path
            for path in (
                definition.day_versions is None and folder,
                definition.borrowed,
            )
            if path
        ]:
            df = self.spark.read.schema(schema).parquet(
                *unpartitioned_paths, recursiveFileLookup=True
            )
            if definition.day_versions:
                df = df.filter(
                    ~expr(LOAD_DAY_SQL).isin(
                        list(map(date.fromisoformat, definition.day_versions))
                    )
                )
            dfs.append(
                df if days is None else df.filter(expr(LOAD_DAY_SQL).isin(list(days)))
            )
        return union_all(dfs or [create_small_dataframe(self.spark, [], schema)])


def list_table_names(warehouse: str) -> list[str]:
    """Return the qualified names of all tables in a warehouse folder."""
    return [
        unquote(f"{namespace.removesuffix('.db')}.{table}")
        for namespace in storage.list_names(warehouse)
        if namespace.endswith(".db")
        for table in storage.list_names(f"{warehouse}/{namespace}")
        if storage.exists(f"{warehouse}/{namespace}/{table}/{_DEFINITIONS_FOLDER}")
    ]


def _has_lineage(schema: StructType) -> bool:
    return set(LINEAGE_SCHEMA.names) <= set(schema.names)


def _get_version_folder(definition: _TableDefinition, day: str) -> str:
    return f"_day_version={definition.day_versions.get(day, _FIRST_VERSION)}"


def _generate_unique_name() -> str:
    return uuid4().hex[:16]
