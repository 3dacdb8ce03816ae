"""Match files to feeds and identify those already loaded, without opening any file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wharfline.functions.paths import (
    file_name,
    literal_prefix,
    literal_suffix,
    parse_original_name,
    parent_folder,
    glob_to_regex,
)
from wharfline.functions.sql import aggregate, with_columns, quoted
from wharfline.operators.keys import join_skewed
from wharfline.site import Listing

# Patterns and file names are joined on a prefix or suffix of 0, 4, 8, ... characters.
_KEY_STEP, _LONGEST_KEY = 4, 32

# Audit messages for feeds that find no files and for files that are already loaded.
UNLISTABLE_MESSAGE = (
    "format_string('Source path does not exist or cannot be accessed: %s.', folder)"
)
_IDLE_FEED_MESSAGE = rf"""
    CASE reach_problem
    WHEN 'BLANK_PATH' THEN 'Source path is missing in configuration.'
    WHEN 'FOLDER_NOT_LISTABLE' THEN {UNLISTABLE_MESSAGE}
    WHEN 'BLANK_PATTERN' THEN 'file_name_pattern is missing in configuration.'
    ELSE format_string('No files matched pattern \'%s\' inside \'%s\'.', pattern_setting, path_setting) END"""
_ALREADY_LOADED_MESSAGE = "'File was already processed successfully.'"


def match_patterns(patterns: DataFrame, files: DataFrame) -> DataFrame:
    """Join each row of `patterns` to the files in its `folder` whose `source_file` matches its `pattern`.

    The join key includes the longer of the pattern's literal prefix and suffix. Even when thousands of feeds
    share a folder, each file name is tested only against the few patterns with the same prefix or suffix.
    """
    return (
        find_candidate_matches(patterns, files)
        .filter("lower(source_file) RLIKE regex")
        .drop("regex")
    )


def find_candidate_matches(patterns: DataFrame, files: DataFrame) -> DataFrame:
    """Return the candidate pattern-file pairs that `match_patterns` tests against their `regex`."""
    prefix_len, suffix_len = (
        _join_key_length_expr(extract("pattern"))
        for extract in (literal_prefix, literal_suffix)
    )
    pattern_key = f"if({suffix_len} > {prefix_len}, concat('$', right(pattern, {suffix_len})), concat('^', left(pattern, {prefix_len})))"
    keyed_patterns = with_columns(
        patterns, literal_key=pattern_key, regex=glob_to_regex("pattern")
    )
    prefix_and_suffix = "array(concat('^', left(lower_name, size)), concat('$', right(lower_name, size)))"
    file_keys = f"flatten(transform(sequence(0, {_join_key_length_expr('lower_name')}, {_KEY_STEP}), size -> {prefix_and_suffix}))"
    keyed_files = with_columns(
        with_columns(files, lower_name="lower(source_file)"),
        literal_key=f"explode({file_keys})",
    )
    return (
        keyed_files.drop("lower_name")
        .join(keyed_patterns, ["folder", "literal_key"])
        .drop("literal_key")
    )


def match_first_feed(feeds: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per matched file, with all settings of the matching feed with the lowest id."""
    patterns = aggregate(feeds, ["folder", "pattern"], config_id="min(config_id)")
    first_matches = aggregate(
        match_patterns(patterns, files),
        map(quoted, files.columns),
        config_id="min(config_id)",
    )
    return first_matches.drop("folder").join(feeds, "config_id")


def with_folder_and_file_name(files: DataFrame) -> DataFrame:
    """Add the `folder` and file name (`source_file`) of each `file_path`."""
    return files.selectExpr(
        "*",
        f"{parent_folder('file_path')} AS folder",
        f"{file_name('file_path')} AS source_file",
    )


def filter_reachable_files(listing: Listing) -> DataFrame:
    """Return the files directly inside a listable folder, with `folder` and `source_file` added."""
    return with_folder_and_file_name(listing.files).join(
        listing.folders, "folder", "left_semi"
    )


def summarize_moved_copies(moved_files: DataFrame) -> DataFrame:
    """Group moved files by `folder` and original name (`source_file`), and count the `copies`.

    The other columns come from the copy with the greatest `file_path`, which is the most recently moved.
    """
    struct_fields = ", ".join(
        [
            "file_path",
            *(quoted(name) for name in moved_files.columns if name != "file_path"),
        ]
    )
    group_keys = [
        f"{parent_folder('file_path')} AS folder",
        f"{parse_original_name('file_path')} AS source_file",
    ]
    copies = aggregate(
        moved_files,
        group_keys,
        copies="count(*)",
        newest=f"max(struct({struct_fields}))",
    )
    return copies.selectExpr("* EXCEPT (newest)", "newest.*")


def match_files(feeds: DataFrame, listing: Listing) -> DataFrame:
    """Return every matching pair of `config_id` and listed file; `claimed_by` is the file's lowest matching id."""
    matches = match_patterns(
        feeds.selectExpr("config_id", "folder", "pattern"),
        filter_reachable_files(listing),
    )
    return join_skewed(
        matches,
        aggregate(matches, ["file_path"], claimed_by="min(config_id)"),
        ["file_path"],
    )


def claim_files(feeds: DataFrame, listing: Listing) -> DataFrame:
    """Return the files matched by active feeds, each with the settings of the feed that runs first.

    `source_path` is the path recorded in audit and lineage; `file_path` is the file's current location.
    """
    return match_first_feed(
        feeds.filter("is_active"), filter_reachable_files(listing)
    ).selectExpr("*", "file_path AS source_path")


def with_load_history(
    files: DataFrame, audit: DataFrame, listing: Listing
) -> DataFrame:
    """Add `loaded_at` (when the feed last loaded this `source_path`) and `is_pending` (true if it never has).

    The history is first filtered to the listed paths. As long as the listing is small enough to
    broadcast, which is the usual case, years of audit rows are scanned but never shuffled.
    """
    join_keys = ["config_id", "source_path"]
    listed_paths = listing.files.selectExpr("file_path AS source_path")
    successful_loads = join_skewed(
        audit.filter("status = 'SUCCESS'"), listed_paths, ["source_path"], "left_semi"
    )
    latest_loads = aggregate(
        successful_loads, join_keys, loaded_at="max(end_timestamp)"
    )
    return files.join(latest_loads, join_keys, "left").selectExpr(
        "*", "loaded_at IS NULL AS is_pending"
    )


def with_discovery_error(feeds: DataFrame, listing: Listing) -> DataFrame:
    """Add `reach_problem`: the first error, if any, that prevents file discovery for a feed."""
    error_expr = """
        CASE WHEN folder IS NULL THEN 'BLANK_PATH'
             WHEN listable IS NULL THEN 'FOLDER_NOT_LISTABLE'
             WHEN pattern IS NULL THEN 'BLANK_PATTERN' END"""
    listable_folders = listing.folders.selectExpr("folder", "true AS listable")
    return feeds.join(listable_folders, "folder", "left").selectExpr(
        "* EXCEPT (listable)", f"{error_expr} AS reach_problem"
    )


def get_idle_feed_outcomes(
    feeds: DataFrame, listing: Listing, claimed_files: DataFrame
) -> DataFrame:
    """Return an audit outcome for each active feed that claims no files: FAILED for a blank setting, else SKIPPED."""
    feeds_with_files = claimed_files.select("config_id").distinct()
    idle_feeds = with_discovery_error(feeds.filter("is_active"), listing).join(
        feeds_with_files, "config_id", "left_anti"
    )
    status_expr = (
        "if(reach_problem IN ('BLANK_PATH', 'BLANK_PATTERN'), 'FAILED', 'SKIPPED')"
    )
    return _build_audit_outcomes(
        with_columns(
            idle_feeds, source_file="pattern_setting", source_path="path_setting"
        ),
        status_expr,
        _IDLE_FEED_MESSAGE,
    )


def get_already_loaded_outcomes(claimed_files: DataFrame) -> DataFrame:
    """Return a SKIPPED audit outcome for each claimed file that is already loaded."""
    return _build_audit_outcomes(
        claimed_files.filter("NOT is_pending"), "'SKIPPED'", _ALREADY_LOADED_MESSAGE
    )


def _join_key_length_expr(text_expr: str) -> str:
    return (
        f"int(least(length({text_expr}), {_LONGEST_KEY}) DIV {_KEY_STEP} * {_KEY_STEP})"
    )


def _build_audit_outcomes(
    df: DataFrame, status_expr: str, message_expr: str
) -> DataFrame:
    return df.selectExpr(
        "config_id",
        "source_name",
        "source_file",
        "source_path",
        "target_table",
        "load_type",
        "0L AS records_read",
        "0L AS records_written",
        f"{status_expr} AS status",
        f"{message_expr} AS error_message",
    )
