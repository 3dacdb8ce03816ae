"""Read delimited files whose headers may differ.

Spark's CSV reader maps fields by position across all files, so two files with reordered headers would
silently swap values. It is therefore only used to read positional string fields, one scan per delimiter,
and each file's own first line maps positions to columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_csv

from wharfline.functions.delimited import column_names, split_fields
from wharfline.functions.sql import aggregate, with_columns, string_literals, map_lookup
from wharfline.functions.values import (
    INFERRED_TYPES,
    SAFE_CAST_PATTERNS,
    has_long_integers,
    narrowest_type,
    infer_type_flag,
)
from wharfline.operators.schemas import ColumnMapping
from wharfline.runtime import union_all
from wharfline.sources.leaves import build_leaf_entry
from wharfline.sources.scans import FileGroup
from wharfline.sources.texts import LineGroup, scan_text_files

_COLUMN_NAMES_SQL = column_names("first_line", "delimiter", "header_flag")
# As in Spark's reader, empty or duplicate column names are made unique using their position.
_UNIQUE_NAME_SQL = """
    CASE WHEN name = '' THEN concat('_c', i)
         WHEN size(filter(names, other -> lower(other) = lower(name))) > 1 THEN concat(name, i)
         ELSE name END"""
_LEAF_TYPES = {
    name: build_leaf_entry([""], leaf_type)["type"]
    for name, leaf_type in INFERRED_TYPES.items()
}
# A scan has as many columns as its widest file, so files with very different column counts are scanned separately.
_LAYOUT_KEY_SQL = "concat(delimiter, header_flag, ceil(log(4, greatest(width, 15))))"
# `from_csv` treats U+FFFF as a line terminator. A carriage return, which no line contains, is its placeholder.
_LINE_END, _STAND_IN = r"'\uFFFF'", r"'\r'"


def describe(files: DataFrame, file_count: int) -> DataFrame:
    """Return each file's `records` and `columns`. Inference picks the narrowest type that fits all of a column's values.

    Checking every value is slow, so the types in a file's sample are combined into one regex. A record is
    exploded into fields only if it does not match, since only then can it widen a type. Without inference,
    records are just counted.
    """
    with_names = with_columns(
        with_columns(files, names=_COLUMN_NAMES_SQL, sampled=_sample_types_sql()),
        width="if(infer_schema_flag, greatest(size(names), 1), 1)",
        familiar=_build_type_pattern("slice(sampled, 1, size(names))"),
    )
    matches_sample = r"regexp_instr(array_join(fields, '\n', ''), familiar) = 1"
    cells = union_all(
        _scan(with_names, file_count, ["file_no", "infer_schema_flag", "familiar"])
    ).selectExpr(
        "file_no",
        f"posexplode_outer(if(NOT infer_schema_flag OR {matches_sample}, NULL, fields)) AS (i, text)",
    )
    by_position = aggregate(
        cells,
        ["file_no", "i"],
        records="count(*)",
        kinds=f"bit_or({infer_type_flag('text')})",
    )
    by_file = aggregate(
        union_all(
            [
                by_position,
                with_names.select("file_no", "names", "sampled", "infer_schema_flag"),
            ]
        ),
        ["file_no"],
        records="sum(records) FILTER (WHERE coalesce(i, 0) = 0)",
        names="any_value(names, true)",
        sampled="any_value(sampled, true)",
        is_inferred="bool_or(infer_schema_flag)",
        kinds="sort_array(collect_list(struct(i, kinds)) FILTER (WHERE i IS NOT NULL)).kinds",
    )
    type_flags = "(coalesce(get(kinds, i), 0) | coalesce(get(sampled, i), 0))"
    leaf_type = map_lookup(
        _LEAF_TYPES, f"if(is_inferred, {narrowest_type(type_flags)}, 'string')"
    )
    entry = f"struct({_UNIQUE_NAME_SQL} AS name, {leaf_type} AS type, {has_long_integers(type_flags)} AS is_long)"
    return by_file.selectExpr(
        "file_no", "records", f"transform(names, (name, i) -> {entry}) AS columns"
    )


def read(
    files: DataFrame,
    file_count: int,
    carried: Sequence[str],
    mappings: Sequence[ColumnMapping],
) -> list[DataFrame]:
    """Read the mapped columns, one row per record. Short records are padded with nulls and long ones truncated."""
    source_names = (
        ", ".join(
            f"array({string_literals(mapping.spellings)})" for mapping in mappings
        )
        or "array('')"
    )
    position = "int(array_max(transform(spelled, name -> array_position(columns.name, name)))) - 1"
    with_positions = with_columns(
        files,
        positions=f"transform(array({source_names}), spelled -> {position})",
        width="size(columns)",
    )
    values = [
        f"CAST(get(fields, get(positions, {i})) AS {mapping.type.simpleString()}) AS {mapping.alias}"
        for i, mapping in enumerate(mappings)
    ]
    return [
        records.selectExpr(*carried, *values)
        for records in _scan(with_positions, file_count, [*carried, "positions"])
    ]


def _sample_types_sql() -> str:
    fields = split_fields("line", "delimiter")
    merge_flags = f"(seen, text) -> coalesce(seen, 0) | ({infer_type_flag('text')})"
    type_flags = f"aggregate(sample, CAST(array() AS array<int>), (known, line) -> zip_with(known, {fields}, {merge_flags}))"
    return f"if(infer_schema_flag, {type_flags}, NULL)"


def _build_type_pattern(kinds: str) -> str:
    """Build SQL for a regex matching newline-separated fields that are empty or fit the type flags in `kinds`."""
    field_patterns = f"transform({kinds}, seen -> {map_lookup(SAFE_CAST_PATTERNS, narrowest_type('seen'))})"
    return rf"concat('^(?:', array_join({field_patterns}, r')?+\n(?:'), r')?+\n*+\z')"


def _scan(files: DataFrame, file_count: int, carried: Sequence[str]) -> list[DataFrame]:
    """Read at least the first `width` fields of each record into `fields`. Empty fields become null."""

    def read_group(group: FileGroup) -> DataFrame:
        names = [f"_c{position}" for position in range(group.greatest("width"))]
        # An unread column triggers column pruning, so the parser selects fields by position and tolerates ragged records.
        reader = group.spark.read.format("csv").schema(
            ", ".join(f"{name} string" for name in (*names, "unread"))
        )
        reader = reader.options(
            sep=group.greatest("delimiter"), header=group.greatest("header_flag")
        )
        return group.load(
            reader, [expr(f"array({', '.join(names)}) AS fields")], carried
        )

    def parse_group(group: LineGroup) -> DataFrame:
        names = [f"_c{position}" for position in range(max(group.greatest.width, 1))]
        records = (
            group.lines.filter("NOT is_first")
            if group.greatest.header_flag
            else group.lines
        )
        has_line_end = f"contains(line, {_LINE_END})"
        schema = ", ".join(f"{name} string" for name in names)
        escaped_line = expr(
            f"if({has_line_end}, replace(line, {_LINE_END}, {_STAND_IN}), line)"
        )
        parsed = with_columns(
            records,
            record=from_csv(escaped_line, schema, {"sep": group.greatest.delimiter}),
        )
        fields = [f"record.{name}" for name in names]
        unescaped = ", ".join(
            f"replace({field}, {_STAND_IN}, {_LINE_END})" for field in fields
        )
        return parsed.selectExpr(
            f"if({has_line_end}, array({unescaped}), array({', '.join(fields)})) AS fields",
            *carried,
        )

    return scan_text_files(
        files,
        file_count,
        carried,
        _LAYOUT_KEY_SQL,
        read_group,
        parse_group,
        ["delimiter", "header_flag", "width"],
    )
