"""Parse delimited lines whose delimiter and field count vary by row, for headers and reports.

`from_csv` requires both to be constants and cannot distinguish a missing field from an empty one.
Quoting follows the defaults of Spark's CSV reader.
"""

from __future__ import annotations

# Inside quotes, a backslash escapes the next character. An unclosed quote runs to the end of the line.
_INSIDE_QUOTES = r'(?:[^"\\]++|\\.?)*+'
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})(?:"\s*)?\z'
_ESCAPED_CHARACTER = r'\\(["\\])'
# % is a placeholder for the delimiter.
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES})?+[^%]*+'


def split_raw_fields(line: str, delimiter: str) -> str:
    """Split a line into fields, preserving quotes and escapes."""
    return _split_with_fast_path(line, delimiter, _split_quoted_fields(line, delimiter))


def unquote_field(field: str) -> str:
    """Unquote and unescape a quoted field; leave other fields unchanged."""
    unescaped = f"regexp_replace(regexp_extract({field}, r'{_QUOTED_FIELD}', 1), r'{_ESCAPED_CHARACTER}', '$1')"
    return f"""if(startswith({field}, '"') AND {field} RLIKE r'{_QUOTED_FIELD}', {unescaped}, {field})"""


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into unquoted fields. Empty fields become empty strings."""
    return _split_with_fast_path(
        line,
        delimiter,
        f"transform({_split_quoted_fields(line, delimiter)}, field -> {unquote_field('field')})",
    )


def pad_or_truncate_fields(fields: str, num_fields: str) -> str:
    """Return exactly `num_fields` fields, truncating or padding with empty strings as needed."""
    return f"slice(concat({fields}, array_repeat('', {num_fields})), 1, {num_fields})"


def column_names(first_line: str, delimiter: str, has_header: str) -> str:
    """Return a file's column names as given in its header, or `_c0`, `_c1`, ... if it has no header."""
    return f"transform({split_fields(first_line, delimiter)}, (name, i) -> if({has_header}, name, concat('_c', i)))"


def _split_quoted_fields(line: str, delimiter: str) -> str:
    return f"regexp_extract_all(concat({delimiter}, {line}), replace(r'(?s)[%]({_ANY_FIELD})', '%', {delimiter}), 1)"


def _split_with_fast_path(line: str, delimiter: str, quoted_split_expr: str) -> str:
    """Use a plain split for lines without quotes (the common case) and `quoted_split_expr` otherwise."""
    return rf"""if(contains({line}, '"'), {quoted_split_expr}, split({line}, concat('\\', {delimiter})))"""
