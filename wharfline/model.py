"""Control table schemas and constants, and the run context."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
FLAG = BooleanType()
TIME = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Allowed config table values, and the mapping from delimiter name to character.
CSV, JSON, PARQUET = FORMATS = ("CSV", "JSON", "PARQUET")
APPEND, OVERWRITE = LOAD_TYPES = ("APPEND", "OVERWRITE")
DELIMITERS = {"COMMA": ",", "PIPE": "|", "TAB": "\t", "SEMICOLON": ";"}

# Audit table statuses and the maximum length of a stored error message.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
MAX_MESSAGE_LENGTH = 4000

# Config file schema. Order matters because fields are bound by position.
SETTINGS_SCHEMA = columns(
    config_id=LONG,
    source_name=TEXT,
    file_name_pattern=TEXT,
    file_format=TEXT,
    delimiter_name=TEXT,
    header_flag=FLAG,
    infer_schema_flag=FLAG,
    source_path=TEXT,
    target_catalog=TEXT,
    target_schema=TEXT,
    target_table=TEXT,
    load_type=TEXT,
    archive_path=TEXT,
    error_path=TEXT,
    active_flag=FLAG,
)
FEED_ATTRIBUTES = SETTINGS_SCHEMA.names[1:]
CONFIG_SCHEMA = StructType(
    [*SETTINGS_SCHEMA, *columns(created_timestamp=TIME, updated_timestamp=TIME)]
)

# Audit table schema: one row per file attempt, or per feed if no file was attempted.
AUDIT_SCHEMA = columns(
    audit_id=TEXT,
    run_id=TEXT,
    config_id=LONG,
    source_name=TEXT,
    source_file=TEXT,
    source_path=TEXT,
    target_table=TEXT,
    load_type=TEXT,
    start_timestamp=TIME,
    end_timestamp=TIME,
    records_read=LONG,
    records_written=LONG,
    status=TEXT,
    error_message=TEXT,
    processed_timestamp=TIME,
)

# Lineage columns appended after the payload columns in every target table.
LINEAGE_SCHEMA = columns(
    _source_file_name=TEXT,
    _source_file_path=TEXT,
    _config_id=LONG,
    _run_id=TEXT,
    _ingestion_timestamp=TIME,
)

# Maps the lineage columns that identify a load (one file written by one run) to their audit table columns.
LOAD_KEY = {
    "_run_id": "run_id",
    "_config_id": "config_id",
    "_source_file_path": "source_path",
}


def get_payload_schema(schema: StructType) -> StructType:
    """Return the schema without its lineage columns, matched case-insensitively."""
    return StructType(
        [column for column in schema if column.name.lower() not in LINEAGE_SCHEMA.names]
    )


def utc_now() -> datetime:
    """Return the current UTC time. Used as the default clock."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """A single loader run. `id` tags its rows; `clock` supplies timestamps for rows and the names of moved files."""

    id: str = field(default_factory=lambda: str(uuid4()))
    clock: Callable[[], datetime] = utc_now
