"""Read JSON Lines files, inferring each file's schema in a single pass over all of them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from wharfline.functions.json_lines import (
    CORRUPT_RECORD,
    with_corrupt_flag,
    with_inferred_schema,
)
from wharfline.functions.sql import aggregate, with_columns
from wharfline.functions.text import has_content
from wharfline.model import TEXT, columns
from wharfline.operators.schemas import (
    VARIANT,
    ColumnMapping,
    PathSegment,
    build_column_mappings,
    value_alias,
)
from wharfline.runtime import union_all
from wharfline.sources.leaves import LEAF_ENTRIES_TYPE, build_leaf_entry
from wharfline.sources.scans import FileGroup
from wharfline.sources.storage import map_files
from wharfline.sources.texts import LineGroup, scan_text_files

# Spark handles nested types recursively, so anything nested deeper than this is stored as a single variant.
_MAX_STRUCT_DEPTH = 24
_SCHEMA_CACHE_SIZE = 10_000
_LEAF_TYPES = {
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "STRING": TEXT,
    "VARIANT": VARIANT,
    "VOID": NullType(),
    "OBJECT<>": StructType(),
}
_SCHEMA_TOKEN_PATTERN = re.compile(
    r"(?:`((?:[^`]|``)*)`: |(\w+): )?(OBJECT<>|\w+<|\w+(?:\(\d+,\d+\))?|>)"
)
# A line's schema after replacing each integer that could lose precision as a double with a boolean marker.
_MARKED_SCHEMA_SQL = r"""
    CASE WHEN line RLIKE '[^.0-9][0-9]{16}'
    THEN schema_of_variant(try_parse_json(regexp_replace(line, r'(?<=[\[:,\s])-?\d{16,}+(?=\s*[,\]}])', 'true')))
    END"""


def describe(files: DataFrame, file_count: int) -> DataFrame:
    """Return each file's `records` and `columns`. A file whose records are all corrupt gets a `read_error`.

    Spark parses every line and groups the lines by schema. Only the distinct schemas are flattened into leaves.
    """
    carried = ["file_no"]
    read_group = partial(_read_lines, carried=carried)
    lines = union_all(
        scan_text_files(
            files,
            file_count,
            carried,
            "''",
            read_group,
            lambda group: group.lines.drop("is_first"),
        )
    )
    line_schemas = aggregate(
        with_inferred_schema(lines),
        ["file_no", "shape", f"{_MARKED_SCHEMA_SQL} AS marked"],
        records="sum(records)",
    )
    with_leaves = map_files(
        line_schemas,
        partial(_get_cached_leaf_entries, {}),
        ["shape", "marked"],
        columns(leaves=LEAF_ENTRIES_TYPE),
    )
    return aggregate(
        with_leaves.selectExpr(
            "* EXCEPT (leaves)", "posexplode_outer(leaves) AS (i, leaf)"
        ),
        ["file_no"],
        records="sum(records) FILTER (WHERE coalesce(i, 0) = 0)",
        read_error="if(bool_and(shape IS NULL) FILTER (WHERE records > 0), 'no line of it is a JSON object', NULL)",
        columns="sort_array(collect_set(leaf))",
    )


def read(
    files: DataFrame,
    file_count: int,
    carried: Sequence[str],
    mappings: Sequence[ColumnMapping],
) -> list[DataFrame]:
    """Read the mapped columns, one row per record.

    Spark's JSON source accepts trailing text after a record and rejects keys that differ only in case,
    so files with a corrupt line or such keys are read as lines of text.
    """
    target_schema = StructType(
        [StructField(mapping.name, mapping.type) for mapping in mappings]
    )
    aliased_schema = StructType(
        [StructField(mapping.alias, mapping.type) for mapping in mappings]
    )
    parser_schema = _get_parser_type(
        target_schema, [StructType(mapping.sources) for mapping in mappings]
    )
    typed_record = _coalesce_case_variants(
        col("record"), parser_schema, target_schema
    ).cast(aliased_schema)
    has_corrupt = f"array_contains(columns.name, '{CORRUPT_RECORD}')"
    layout_sql = (
        f"if({has_corrupt}, 'text', 'json')"
        if 0 < _leaves(parser_schema) == _leaves(target_schema)
        else "'text'"
    )

    def select_mapped_columns(records: DataFrame) -> DataFrame:
        return with_columns(records, record=typed_record).selectExpr(
            *carried, "record.*"
        )

    def parse_lines(lines: DataFrame, all_valid: bool = False) -> DataFrame:
        json_text = (
            "line"
            if all_valid
            else f"if(is_corrupt, to_json(struct(line AS {CORRUPT_RECORD})), line)"
        )
        exploded_record = explode(from_json(expr(json_text), ArrayType(parser_schema)))
        return select_mapped_columns(
            with_columns(
                lines if all_valid else with_corrupt_flag(lines), record=exploded_record
            )
        )

    def read_group(group: FileGroup) -> DataFrame:
        if group.greatest("layout") == "text":
            return parse_lines(_read_lines(group, carried))
        # The only malformed lines in these files consist of control characters, and those count as blank.
        reader = group.spark.read.format("json").options(
            mode="DROPMALFORMED", columnNameOfCorruptRecord="\0"
        )
        return select_mapped_columns(
            group.load(
                reader.schema(parser_schema), [F.struct("*").alias("record")], carried
            )
        )

    def parse_group(group: LineGroup) -> DataFrame:
        return parse_lines(group.lines, all_valid=group.greatest.layout == "json")

    return scan_text_files(
        files, file_count, carried, layout_sql, read_group, parse_group
    )


def _read_lines(group: FileGroup, carried: Sequence[str]) -> DataFrame:
    lines = group.load(
        group.spark.read.format("text"), [col("value").alias("line")], carried
    )
    return lines.filter(has_content("line"))


def _get_cached_leaf_entries(
    cache: dict, shape: str | None, marked: str | None
) -> dict:
    if (shape, marked) not in cache:
        if len(cache) >= _SCHEMA_CACHE_SIZE:
            cache.clear()
        long_int_paths = {
            path
            for path, leaf in _parse_schema_leaves(marked or "")
            if leaf in (BooleanType(), VARIANT)
        }
        leaves = _parse_schema_leaves(shape) if shape else [((CORRUPT_RECORD,), TEXT)]
        cache[shape, marked] = {
            "leaves": [
                build_leaf_entry(path, leaf, path in long_int_paths)
                for path, leaf in leaves
                if path
            ]
        }
    return cache[shape, marked]


def _parse_schema_leaves(
    shape: str,
) -> Iterator[tuple[tuple[PathSegment, ...], DataType]]:
    """Yield the leaves of a schema string like `OBJECT<a: ARRAY<BIGINT>>`. Integers over 64 bits keep full precision."""
    path: list[PathSegment] = []
    for token in _SCHEMA_TOKEN_PATTERN.finditer(
        shape[len("ARRAY<") : -1] if shape.startswith("ARRAY<") else shape
    ):
        segment = token[2] if token[1] is None else token[1].replace("``", "`")
        type_token = token[3]
        if type_token == ">":
            path.pop()
            continue
        path.append(segment)
        if type_token.endswith("<"):
            if len(path) == _MAX_STRUCT_DEPTH + 1:
                yield tuple(path[1:]), VARIANT
            continue
        if len(path) <= _MAX_STRUCT_DEPTH + 1:
            numeric_type = (
                DecimalType(38, 0)
                if re.fullmatch(r"DECIMAL\((19|[23]\d),0\)", type_token)
                else DoubleType()
            )
            yield tuple(path[1:]), _LEAF_TYPES.get(type_token, numeric_type)
        path.pop()


def _get_parser_type(
    target_type: DataType, source_types: Sequence[DataType]
) -> DataType:
    """Return the type to pass to the JSON parser, which is case-sensitive and does not coerce types.

    Each case variant of a field gets its own entry, and values written as a different JSON type are read as strings.
    """
    source_types = [
        source_type for source_type in source_types if source_type != NullType()
    ]
    if isinstance(target_type, StructType):
        mappings = {
            mapping.name: mapping
            for mapping in build_column_mappings(
                target_type, [field for struct in source_types for field in struct]
            )
        }
        fields = []
        for field in target_type:
            mapping = mappings.get(
                field.name, ColumnMapping(field.name, "", field.dataType, [field])
            )
            parser_type = _get_parser_type(
                field.dataType, [source.dataType for source in mapping.sources]
            )
            fields += [StructField(name, parser_type) for name in mapping.spellings]
        return StructType(fields)
    if isinstance(target_type, ArrayType):
        return ArrayType(
            _get_parser_type(
                target_type.elementType, [array.elementType for array in source_types]
            )
        )
    if isinstance(target_type, NumericType):
        compatible_type = (
            IntegralType if isinstance(target_type, IntegralType) else NumericType
        )
        return (
            target_type
            if all(
                isinstance(source_type, compatible_type) for source_type in source_types
            )
            else TEXT
        )
    return (
        target_type
        if target_type == VARIANT
        or all(source_type == target_type for source_type in source_types)
        else TEXT
    )


def _coalesce_case_variants(
    value: Column, parser_type: DataType, target_type: DataType
) -> Column:
    """Cast a parsed value to the target type, coalescing fields whose names differ only in case."""
    if _leaves(parser_type) == _leaves(target_type):
        return value.cast(target_type)
    if isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda element: _coalesce_case_variants(
                element, parser_type.elementType, target_type.elementType
            ),
        )
    aliased = value.cast(
        StructType(
            [StructField(value_alias(i), f.dataType) for i, f in enumerate(parser_type)]
        )
    )
    fields = []
    for field in target_type:
        positions = [
            i
            for i, name in enumerate(parser_type.names)
            if name.lower() == field.name.lower()
        ]
        coalesced = coalesce(*[aliased[value_alias(i)] for i in positions])
        fields.append(
            _coalesce_case_variants(
                coalesced, parser_type[positions[0]].dataType, field.dataType
            )
        )
    return when(value.isNotNull(), F.struct(*fields).cast(target_type))


def _leaves(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return sum(_leaves(field.dataType) for field in data_type)
    return _leaves(data_type.elementType) if isinstance(data_type, ArrayType) else 1
