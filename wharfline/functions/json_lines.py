"""Parse JSON Lines into Spark variants without a predefined schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType

from wharfline.functions.sql import with_columns, literal

CORRUPT_RECORD = "_corrupt_record"

# The parser ignores trailing content after a value, so append the line's hash as a sentinel to detect it.
_FRAMED = "try_parse_json(concat('[', line, ',', string(xxhash64(line)), ']'))"
_IS_FULLY_PARSED = "to_json(variant_get(framed, '$[1]')) <=> string(xxhash64(line))"
_IS_OBJECT = r"startswith(line, '{') OR line RLIKE r'^\s+\{'"
_IS_OBJECT_ARRAY = "forall(try_variant_get(framed, '$[0]', 'array<variant>'), item -> schema_of_variant(item) LIKE 'OBJECT%')"
_ARRAY_ITEMS = "variant_get(framed, '$[0]', 'array<variant>')"
_OBJECTS = f"""
    CASE WHEN NOT {_IS_FULLY_PARSED} THEN NULL
         WHEN {_IS_OBJECT} THEN array(variant_get(framed, '$[0]'))
         WHEN {_IS_OBJECT_ARRAY} THEN {_ARRAY_ITEMS} END"""
# Extracting a value from a variant copies it, which costs about as much as parsing it. Counting avoids the copy.
_OBJECT_COUNT = f"""
    CASE WHEN NOT {_IS_FULLY_PARSED} THEN NULL
         WHEN {_IS_OBJECT} THEN 1
         WHEN {_IS_OBJECT_ARRAY} THEN array_size({_ARRAY_ITEMS}) END"""

# Slicing a single object's schema out of a wrapper object's schema also avoids the copy. A line without the
# \u0000 escape cannot contain the wrapper's two keys, so finding only those keys proves the line is one value.
_WRAPPED_SCHEMA = r"""
    CASE WHEN startswith(line, '{') AND NOT contains(line, r'\u0000')
    THEN schema_of_variant(try_parse_json(concat(r'{"\u0000a":', line, r',"\u0000b":null}'))) END"""
_OPENING = "OBJECT<`\0a`: "
_CLOSING = ", `\0b`: VOID>"
_SINGLE_OBJECT_SCHEMA = f"""
    CASE WHEN startswith(outer_shape, '{_OPENING}') AND endswith(outer_shape, '{_CLOSING}')
    THEN substr(outer_shape, {len(_OPENING) + 1}, length(outer_shape) - {len(_OPENING + _CLOSING)}) END"""


def with_parsed_objects(lines: DataFrame, is_json: str = "true") -> DataFrame:
    """Parse each `line` matching the `is_json` predicate into an `objects` array of variants.

    A valid line contains an object or an array of objects. Any other line is corrupt and gets null `objects`.
    """
    parsed_df = lines.selectExpr("*", f"if({is_json}, {_FRAMED}, NULL) AS framed")
    return parsed_df.selectExpr("* EXCEPT (framed)", f"{_OBJECTS} AS objects")


def with_corrupt_flag(lines: DataFrame) -> DataFrame:
    """Add an `is_corrupt` flag for each `line`."""
    parsed_df = lines.selectExpr("*", f"{_FRAMED} AS framed")
    return parsed_df.selectExpr(
        "* EXCEPT (framed)", f"{_OBJECT_COUNT} IS NULL AS is_corrupt"
    )


def with_inferred_schema(lines: DataFrame) -> DataFrame:
    """Add each line's record count (`records`) and Spark schema string (`shape`, null for corrupt lines)."""
    object_schema_df = with_columns(
        with_columns(lines, outer_shape=_WRAPPED_SCHEMA),
        lone_shape=_SINGLE_OBJECT_SCHEMA,
    )
    parsed_df = with_columns(
        object_schema_df, framed=f"if(lone_shape IS NULL, {_FRAMED}, NULL)"
    )
    counted_df = with_columns(
        parsed_df, objects=f"if(lone_shape IS NULL, {_OBJECT_COUNT}, 1)"
    )
    schema_expr = "coalesce(lone_shape, if(objects IS NULL, NULL, schema_of_variant(variant_get(framed, '$[0]')))) AS shape"
    passthrough_columns = "* EXCEPT (outer_shape, lone_shape, framed, objects)"
    return counted_df.selectExpr(
        passthrough_columns, "coalesce(objects, 1) AS records", schema_expr
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse each `line` into one row per `record`, dropping corrupt lines."""
    # A plain explode would make Spark infer a filter on `objects`, which reparses every line several times.
    records_df = with_parsed_objects(lines).selectExpr(
        "* EXCEPT (objects)", "explode_outer(objects) AS record"
    )
    return records_df.filter("record IS NOT NULL")


def json_type_pattern(data_type: DataType) -> str:
    """Return a regex matching the variant schemas of JSON scalars compatible with `data_type`."""
    if isinstance(data_type, NumericType):
        return (
            "^BIGINT"
            if isinstance(data_type, IntegralType)
            else "^(BIGINT|DECIMAL|DOUBLE)"
        )
    return (
        "^BOOLEAN" if isinstance(data_type, BooleanType) else "^(STRING|DATE|TIMESTAMP)"
    )


def extract_typed_field(record: str, name: str, data_type: DataType) -> str:
    """Extract a top-level scalar from a record; null if it is missing or has an incompatible JSON type."""
    json_path = literal(f'$["{name}"]')
    return f"""
        if(schema_of_variant(try_variant_get({record}, {json_path})) RLIKE '{json_type_pattern(data_type)}',
           try_variant_get({record}, {json_path}, '{data_type.simpleString()}'), NULL)"""
