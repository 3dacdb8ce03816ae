"""Normalize and validate the feed settings in the config table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wharfline.functions.paths import normalize_folder_path
from wharfline.functions.sql import literal, string_literals, map_lookup
from wharfline.functions.text import normalize_code, strip_to_null
from wharfline.model import DELIMITERS, FORMATS, LOAD_TYPES

# SQL predicate that matches every feed.
ALL_FEEDS = "true"

# Config errors that prevent a feed from loading, most basic first, as (code, failure condition, message).
_SETTINGS_CHECKS = (
    (
        "BAD_FORMAT",
        f"file_format NOT IN ({string_literals(FORMATS)})",
        "concat('The file format must be CSV, JSON or PARQUET, not: ', file_format)",
    ),
    (
        "BAD_DELIMITER",
        "file_format = 'CSV' AND delimiter IS NULL",
        "format_string('The delimiter must be COMMA, PIPE, TAB or SEMICOLON, not: %s', delimiter_name)",
    ),
    (
        "NULL_OPTION",
        "file_format = 'CSV' AND (header_flag IS NULL OR infer_schema_flag IS NULL)",
        "'A CSV feed needs both header_flag and infer_schema_flag.'",
    ),
    (
        "BAD_LOAD_TYPE",
        f"load_type NOT IN ({string_literals(LOAD_TYPES)})",
        "concat('The load type must be APPEND or OVERWRITE, not: ', load_type)",
    ),
)


def resolve_delimiter(column: str) -> str:
    """Build an expression that resolves a delimiter name or literal to its character, or null if unsupported."""
    return f"if({column} IN ({string_literals(DELIMITERS.values())}), {column}, {map_lookup(DELIMITERS, normalize_code(column))})"


def resolve_feeds(config: DataFrame) -> DataFrame:
    """Return one row per feed with normalized codes, folders and pattern. A blank folder or pattern becomes null.

    `target_table` is the fully qualified table name. A feed whose settings prevent loading has a
    `settings_problem` code and a `settings_fault` message. `pattern_setting` and `path_setting` hold
    the raw config values for use in messages.
    """
    feeds = config.selectExpr(
        "config_id",
        "source_name",
        "active_flag IS TRUE AS is_active",
        "file_name_pattern AS pattern_setting",
        "source_path AS path_setting",
        f"lower({strip_to_null('file_name_pattern')}) AS pattern",
        f"{normalize_folder_path('source_path')} AS folder",
        f"{normalize_folder_path('archive_path')} AS archive_folder",
        f"{normalize_folder_path('error_path')} AS error_folder",
        f"{normalize_code('file_format')} AS file_format",
        "delimiter_name",
        f"{resolve_delimiter('delimiter_name')} AS delimiter",
        "header_flag",
        "infer_schema_flag",
        "concat_ws('.', target_catalog, target_schema, target_table) AS target_table",
        f"{normalize_code('load_type')} AS load_type",
    )
    code_cases = " ".join(
        f"WHEN {condition} THEN '{code}'" for code, condition, _ in _SETTINGS_CHECKS
    )
    message_cases = " ".join(
        f"WHEN {condition} THEN {message}" for _, condition, message in _SETTINGS_CHECKS
    )
    return feeds.selectExpr(
        "* EXCEPT (delimiter_name)",
        f"CASE {code_cases} END AS settings_problem",
        f"CASE {message_cases} END AS settings_fault",
    )


def build_target_filter(target_table: str, load_type: str) -> str:
    """Build a SQL predicate that selects resolved feeds, or their files, by target table and load type."""
    return (
        f"target_table = {literal(target_table)} AND load_type = {literal(load_type)}"
    )
