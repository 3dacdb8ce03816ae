"""SQL expressions for file paths, glob patterns and the names of archived or quarantined files."""

from __future__ import annotations

from wharfline.functions.text import strip_to_null

# Moved files are named <move time>_<original name>, with the time in this format.
_MOVE_TIME_FORMAT = "yyyyMMdd_HHmmss"
_MOVE_TIME_PATTERN = r"^\d{8}_([01]\d|2[0-3])\d{4}(?=_)"


def normalize_folder_path(path: str) -> str:
    """Strip surrounding whitespace and trailing slashes from a folder path; null if it is blank."""
    return f"trim(TRAILING '/' FROM {strip_to_null(path)})"


def file_name(path: str) -> str:
    """Return the part of a path after its last slash."""
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Return the part of a path before its last slash."""
    return f"left({path}, length({path}) - length({file_name(path)}) - 1)"


def build_destination_path(folder: str, moved_at: str, name: str) -> str:
    """Build a file's timestamped path in an archive or error folder; null if the folder is null."""
    return f"concat({folder}, '/', date_format({moved_at}, '{_MOVE_TIME_FORMAT}'), '_', {name})"


def parse_move_time(path: str) -> str:
    """Parse the timestamp prefix of a moved file's name; null if it is missing or invalid."""
    return f"try_to_timestamp(regexp_substr({file_name(path)}, r'{_MOVE_TIME_PATTERN}'), '{_MOVE_TIME_FORMAT}')"


def parse_original_name(path: str) -> str:
    """Extract a moved file's original name; null if it has no valid timestamp prefix."""
    return f"if({parse_move_time(path)} IS NULL, NULL, substr({file_name(path)}, {len(_MOVE_TIME_FORMAT) + 2}))"


def literal_prefix(pattern: str) -> str:
    """Return the literal prefix shared by all names matching a glob pattern."""
    return rf"regexp_extract({pattern}, r'^[^*?\[]*', 0)"


def literal_suffix(pattern: str) -> str:
    """Return a literal suffix shared by all names matching a glob pattern."""
    return rf"reverse(regexp_extract(reverse({pattern}), r'^[^*?\]]*', 0))"


def glob_to_regex(pattern: str) -> str:
    """Convert a glob pattern to a regex that matches the full file name.

    `*`, `?`, `[a-z]` and `[!a-z]` are wildcards; everything else is literal. Each `*` opens an
    atomic group to prevent catastrophic backtracking on patterns with many wildcards.
    """
    tokens = rf"regexp_extract_all({pattern}, r'(?s)\[!?+\]?+[^\]]*\]|.', 0)"
    token_regex = f"""
        CASE WHEN token = '*' THEN ')(?>.*?'
             WHEN token = '?' THEN '.'
             WHEN length(token) > 1 THEN {_translate_character_class("token")}
             ELSE {_escape_regex("token")} END"""
    return rf"concat('(?s)^(?>', array_join(transform({tokens}, token -> {token_regex}), ''), r'\z)')"


def _escape_regex(character: str) -> str:
    return rf"regexp_replace({character}, r'\p{{Punct}}', r'\\$0')"


def _translate_character_class(token: str) -> str:
    """Convert `[...]` to regex, dropping reversed ranges. `/`, never part of a file name, keeps the class non-empty."""
    members = rf"regexp_extract_all(regexp_extract({token}, r'(?s)^\[!?(.*)\]', 1), '(?s).-.|.', 0)"
    low, high = "left(member, 1)", "right(member, 1)"
    valid_members = f"filter({members}, member -> {low} <= {high})"
    ranges = f"transform({valid_members}, member -> concat({_escape_regex(low)}, '-', {_escape_regex(high)}))"
    return f"concat(if(startswith({token}, '[!'), '[^/', '[/'), array_join({ranges}, ''), ']')"
