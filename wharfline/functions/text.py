"""SQL expressions for normalizing manually entered settings, detecting blank lines and computing durations."""

from __future__ import annotations

# Characters that Spark's text readers treat as whitespace when skipping blank lines.
LINE_PADDING = r"\x00-\x20"


def strip_to_null(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; null if the result is empty."""
    return rf"regexp_substr({text}, r'(?Us)\S(?:.*\S)?')"


def normalize_code(text: str) -> str:
    """Trim and uppercase a code such as a file format or load type; empty string if it is null or blank."""
    return rf"upper(regexp_extract(coalesce({text}, ''), r'(?Us)\S(?:.*\S)?', 0))"


def has_content(line: str) -> str:
    """Check whether a line is non-blank. Comparing the first character skips the regex for most lines."""
    return f"({line} >= '!' OR {line} RLIKE r'[^{LINE_PADDING}]')"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from `start` to `end`, including the fractional part."""
    return f"({micros_between(start, end)} / 1e6)"
