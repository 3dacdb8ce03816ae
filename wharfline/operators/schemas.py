"""Schema evolution: merging the schemas of incoming files into a table's schema.

Names match case-insensitively at every nesting level. A new column gets a type that holds the values
of all incoming files. How an existing column evolves depends on where its type came from:

* An inferred column widens with the data, so files load regardless of arrival order or batching.
  If there is no common type, it falls back to string or, for JSON, variant.
* A declared column keeps its type, unless the caller allows widening and the existing Parquet files
  can be read as the wider type without a rewrite. Exact numeric types then stay exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    lit,
    parse_json,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from wharfline.functions.json_lines import json_type_pattern
from wharfline.functions.sql import quoted
from wharfline.functions.values import is_losslessly_castable

INFERRED_METADATA_KEY = "wharfline.inferred"
VARIANT = VariantType()

_VOID, _TEXT = NullType(), StringType()
_NESTED_TYPES = (StructType, ArrayType, MapType)
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
# Decimal precision that Spark requires to hold each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 20}
# Upper bound when widening a declared exact numeric column to hold fractions or very large integers.
_WIDEST_DECIMAL = DecimalType(38, 10)
_TYPE_FAMILIES = (IntegralType, DecimalType, (FloatType, DoubleType), _TIMESTAMP_TYPES)

# One segment of a path into a nested type: a field name, or None for array elements.
PathSegment = str | None
# Returns a column's new type, given its stored type and an incoming type.
WideningRule = Callable[[DataType, DataType], DataType]


class TypeConflictError(ValueError):
    """Raised when a file's column is incompatible with the table column of the same name."""


class ColumnMapping(NamedTuple):
    """A table column and the source columns that populate it, which may differ in case or type."""

    name: str
    alias: str
    type: DataType
    sources: Sequence[StructField]

    @property
    def spellings(self) -> list[str]:
        """The distinct source column names."""
        return list(dict.fromkeys(source.name for source in self.sources))


def evolve_schema(
    stored: StructType,
    incoming: Sequence[StructType],
    widen_declared: bool = False,
    mixed: DataType = _TEXT,
) -> StructType:
    """Merge the incoming schemas into the stored schema. `mixed` is the fallback when there is no common type."""
    fields = []
    for field, incoming_types in _align_fields(stored, incoming):
        if is_declared(field):
            widening_rule = _widen_in_place if widen_declared else _keep_stored_type
            metadata = field.metadata
        else:
            widening_rule = partial(_find_common_type, mixed=mixed)
            metadata = {**field.metadata, INFERRED_METADATA_KEY: True}
        if (
            data_type := _merge_types(
                field.dataType, incoming_types, widening_rule, mixed
            )
        ) is not None:
            fields.append(StructField(field.name, data_type, metadata=metadata))
        elif field.name in stored.names:
            fields.append(field)
    return StructType(fields)


def doubtful_part(
    stored: DataType, incoming: DataType, exact: bool, path: str = ""
) -> DataType | None:
    """Prune `stored` to the fields that may not hold every incoming value, or return None if there are none.

    `exact` means each incoming type is the narrowest that fits its values, so a mismatch with any other
    type that inference could have chosen is a definite conflict. Definite conflicts raise TypeConflictError.
    """
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        pruned_types = {
            field.name: doubtful_part(
                field.dataType, match.dataType, exact, f"{path}.{field.name}"
            )
            for field, match in _match_fields(stored, incoming)
            if match is not None
        }
        fields_to_validate = [
            StructField(name, pruned_type)
            for name, pruned_type in pruned_types.items()
            if pruned_type is not None
        ]
        return StructType(fields_to_validate) if fields_to_validate else None
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        pruned_type = doubtful_part(
            stored.elementType, incoming.elementType, exact, f"{path}[]"
        )
        return None if pruned_type is None else ArrayType(pruned_type)
    if can_hold(stored, incoming):
        return None
    never_inferred = isinstance(stored, ByteType | ShortType | FloatType | DecimalType)
    if (
        isinstance(stored, _NESTED_TYPES)
        or isinstance(incoming, _NESTED_TYPES)
        or (exact and not never_inferred)
    ):
        raise TypeConflictError(
            f"Column '{path[1:]}' is {stored.simpleString()} in the target, "
            f"but the file has {incoming.simpleString()} values."
        )
    return stored


def can_hold(target: DataType, source: DataType) -> bool:
    """Return whether a column of type `target` can hold every value of type `source`."""
    if (
        target in (_TEXT, VARIANT)
        or source == _VOID
        or target.simpleString() == source.simpleString()
    ):
        return True
    if isinstance(target, DoubleType):
        return isinstance(source, NumericType)
    if isinstance(target, _TIMESTAMP_TYPES):
        return isinstance(source, (DateType, *_TIMESTAMP_TYPES))
    if isinstance(target, IntegralType) and isinstance(source, DecimalType):
        return False
    target_digits = _digit_capacity(target)
    source_digits = _digit_capacity(source)
    return (
        target_digits is not None
        and source_digits is not None
        and target_digits[0] >= source_digits[0]
        and target_digits[1] >= source_digits[1]
    )


def is_readable_as(file_type: DataType, read_type: DataType) -> bool:
    """Return whether Spark can losslessly read Parquet data of `file_type` as `read_type`."""
    if isinstance(file_type, StructType) and isinstance(read_type, StructType):
        pairs = _match_fields(file_type, read_type)
        return all(
            match is not None and is_readable_as(field.dataType, match.dataType)
            for field, match in pairs
        )
    if isinstance(file_type, ArrayType) and isinstance(read_type, ArrayType):
        return is_readable_as(file_type.elementType, read_type.elementType)
    if file_type == _VOID or file_type.simpleString() == read_type.simpleString():
        return True
    if isinstance(read_type, DoubleType):
        return isinstance(file_type, ByteType | ShortType | IntegerType | FloatType)
    if isinstance(read_type, DecimalType) and isinstance(
        file_type, ByteType | ShortType
    ):
        return can_hold(read_type, IntegerType())
    return _digit_capacity(read_type) is not None and can_hold(read_type, file_type)


def map_leaves(
    data_type: DataType, transform: Callable[[DataType], DataType]
) -> DataType:
    """Apply `transform` to every leaf type, making all fields and array elements nullable."""
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, map_leaves(f.dataType, transform), metadata=f.metadata)
            for f in data_type
        ]
        return StructType(fields)
    if isinstance(data_type, ArrayType):
        return ArrayType(map_leaves(data_type.elementType, transform))
    return transform(data_type)


def iter_leaves(
    data_type: DataType, path: tuple[PathSegment, ...] = ()
) -> Iterator[tuple[tuple[PathSegment, ...], DataType]]:
    """Yield the path and type of each leaf."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaves(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from iter_leaves(data_type.elementType, (*path, None))
    else:
        yield path, data_type


def build_nested_type(path: Sequence[PathSegment], leaf: DataType) -> DataType:
    """Build a nested type containing only `leaf` at `path`."""
    for segment in reversed(path):
        leaf = (
            ArrayType(leaf)
            if segment is None
            else StructType([StructField(segment, leaf)])
        )
    return leaf


def get_type_at_path(
    data_type: DataType | None, path: Sequence[PathSegment]
) -> DataType | None:
    """Return the type at `path`, or None if the path does not exist."""
    for segment in path:
        if segment is None:
            data_type = (
                data_type.elementType if isinstance(data_type, ArrayType) else None
            )
        else:
            fields = data_type if isinstance(data_type, StructType) else ()
            data_type = next(
                (
                    field.dataType
                    for field in fields
                    if field.name.lower() == segment.lower()
                ),
                None,
            )
    return data_type


def overlay_type(data_type: DataType, overrides: Sequence[DataType]) -> DataType:
    """Recursively apply `overrides` to `data_type`, keeping the original type wherever none applies."""
    if not overrides:
        return data_type
    if all(isinstance(dtype, StructType) for dtype in (data_type, *overrides)):
        return StructType(
            [
                StructField(f.name, overlay_type(f.dataType, field_overrides))
                for f, field_overrides in _align_fields(data_type, overrides)
            ]
        )
    if all(isinstance(dtype, ArrayType) for dtype in (data_type, *overrides)):
        return ArrayType(
            overlay_type(
                data_type.elementType, [override.elementType for override in overrides]
            )
        )
    return _merge_types(_VOID, overrides, _keep_stored_type, _TEXT)


def same_kind(left: DataType, right: DataType) -> bool:
    """Return whether two types differ at most in width, precision or time zone."""
    return left == right or any(
        isinstance(left, family) and isinstance(right, family)
        for family in _TYPE_FAMILIES
    )


def is_declared(column: StructField) -> bool:
    """Return whether a column's type was explicitly declared rather than inferred from files."""
    return not column.metadata.get(INFERRED_METADATA_KEY) and column.dataType != _VOID


def as_nullable(data_type: DataType) -> DataType:
    """Recursively make all fields and array elements nullable."""
    return map_leaves(data_type, lambda leaf: leaf)


def null_types_to_string(data_type: DataType) -> DataType:
    """Replace NullType leaves, which have no inferred type yet, with StringType."""
    return map_leaves(data_type, lambda leaf: _TEXT if leaf == _VOID else leaf)


def cast_column(
    value: Column, source: DataType, target: DataType, strict: bool = False
) -> Column:
    """Cast `value` to `target`, matching fields by name. Missing fields and incompatible values become null.

    With `strict`, casts between string and non-string types yield null, as they do for variant values.
    """
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = [
            (
                cast_column(value[match.name], match.dataType, field.dataType, strict)
                if match
                else _typed_null(field.dataType)
            )
            for field, match in _match_fields(target, source)
        ]
        return when(value.isNotNull(), F.struct(*fields).cast(as_nullable(target)))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda element: cast_column(
                element, source.elementType, target.elementType, strict
            ),
        )
    if source == VARIANT:
        return _cast_variant(value, target)
    if target == VARIANT:
        return (
            parse_json(to_json(value))
            if isinstance(source, _NESTED_TYPES)
            else value.cast(target)
        )
    if strict and _TEXT in (source, target):
        return _typed_null(target)
    if isinstance(source, _NESTED_TYPES) and target == _TEXT:
        return to_json(value)
    if isinstance(target, _NESTED_TYPES) and source == _TEXT:
        return from_json(value, target)
    if (
        isinstance(source, _NESTED_TYPES)
        or isinstance(target, _NESTED_TYPES)
        or target == _VOID
    ):
        return _typed_null(target)
    if can_hold(target, source):
        return value.cast(target)
    if can_hold(source, target) and source != _TEXT:
        narrowed = value.try_cast(target)
        return when(narrowed.cast(source) == value, narrowed)
    text = value.cast(_TEXT)
    return when(is_losslessly_castable(text, target), text.try_cast(target))


def conform_to_schema(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Select and cast columns to match `schema` exactly, following the rules of `cast_column`."""
    output_cols = [
        (
            cast_column(df[quoted(match.name)], match.dataType, field.dataType, strict)
            if match
            else _typed_null(field.dataType)
        )
        for field, match in _match_fields(schema, df.schema)
    ]
    return df.select(*output_cols).toDF(*schema.names).to(as_nullable(schema))


def check_duplicate_field_names(data_type: DataType) -> None:
    """Raise TypeConflictError if any struct in the type has duplicate field names, ignoring case."""
    if isinstance(data_type, ArrayType):
        check_duplicate_field_names(data_type.elementType)
    seen = set()
    for field in data_type if isinstance(data_type, StructType) else ():
        if field.name.lower() in seen:
            raise TypeConflictError(
                f"The file has several fields named '{field.name}' that differ at most in case."
            )
        seen.add(field.name.lower())
        check_duplicate_field_names(field.dataType)


def value_alias(position: int) -> str:
    """Return a SQL-safe alias for the column at `position` in a schema."""
    return f"value_{position}"


def build_column_mappings(
    schema: StructType, incoming_fields: Sequence[StructField]
) -> list[ColumnMapping]:
    """Map schema columns by name to their distinct incoming fields, skipping columns with no typed source."""
    sources_by_name = defaultdict(list)
    for source in dict.fromkeys(incoming_fields):
        sources_by_name[source.name.lower()].append(source)
    return [
        ColumnMapping(
            field.name,
            value_alias(position),
            field.dataType,
            sources_by_name[field.name.lower()],
        )
        for position, field in enumerate(schema)
        if any(
            source.dataType != _VOID for source in sources_by_name[field.name.lower()]
        )
    ]


def _typed_null(data_type: DataType) -> Column:
    return lit(None).cast(data_type)


def _cast_variant(value: Column, target: DataType) -> Column:
    if isinstance(target, StructType):
        fields = [
            cast_column(
                try_variant_get(value, f'$["{f.name}"]', "variant"), VARIANT, f.dataType
            )
            for f in target
        ]
        return when(
            schema_of_variant(value).startswith("OBJECT"),
            F.struct(*fields).cast(as_nullable(target)),
        )
    if isinstance(target, ArrayType):
        return cast_column(
            try_variant_get(value, "$", "array<variant>"), ArrayType(VARIANT), target
        )
    matches_type = schema_of_variant(value).rlike(json_type_pattern(target))
    return when(matches_type, try_variant_get(value, "$", target.simpleString()))


def _keep_stored_type(stored: DataType, incoming: DataType) -> DataType:
    return stored


def _widen_in_place(stored: DataType, incoming: DataType) -> DataType:
    """Widen without a rewrite. No step blocks a later one, so what a column accepts is independent of load order."""
    widened = _find_common_type(stored, incoming, _TEXT)
    blocks_widening = widened in (_TEXT, DoubleType(), DecimalType(38, 0))
    if (
        blocks_widening
        and _digit_capacity(stored)
        and isinstance(incoming, NumericType)
    ):
        widened = _WIDEST_DECIMAL
    return widened if is_readable_as(stored, widened) else stored


def _match_fields(
    left: StructType, right: StructType
) -> list[tuple[StructField, StructField | None]]:
    """Pair each `left` field with the `right` field of the same name, ignoring case, or with None."""
    by_name = {field.name.lower(): field for field in right}
    return [(field, by_name.get(field.name.lower())) for field in left]


def _align_fields(
    stored: StructType, incoming: Sequence[DataType]
) -> list[tuple[StructField, list[DataType]]]:
    """Pair each field with its incoming types. Stored fields come first, then new fields as NullType."""
    aligned = {field.name.lower(): (field, []) for field in stored}
    for struct in incoming:
        for field in struct if isinstance(struct, StructType) else ():
            _, incoming_types = aligned.setdefault(
                field.name.lower(), (StructField(field.name, _VOID), [])
            )
            incoming_types.append(field.dataType)
    return list(aligned.values())


def _merge_types(
    stored: DataType,
    incoming_types: Sequence[DataType],
    widening_rule: WideningRule,
    mixed: DataType,
) -> DataType | None:
    """Merge the incoming types into the stored type. Return None for an empty struct, which Parquet cannot store."""
    incoming_types = [incoming for incoming in incoming_types if incoming != _VOID]
    if not incoming_types:
        return stored
    if stored == _VOID:
        stored, widening_rule = incoming_types[0], partial(
            _find_common_type, mixed=mixed
        )
    if not isinstance(stored, StructType | ArrayType):
        return reduce(widening_rule, incoming_types, stored)
    stored = reduce(
        widening_rule,
        [incoming for incoming in incoming_types if type(incoming) is not type(stored)],
        stored,
    )
    if isinstance(stored, StructType):
        merged = {
            f.name: _merge_types(f.dataType, types, widening_rule, mixed)
            for f, types in _align_fields(stored, incoming_types)
        }
        fields = [
            StructField(name, null_types_to_string(field_type))
            for name, field_type in merged.items()
            if field_type is not None
        ]
        return StructType(fields) if fields else None
    if isinstance(stored, ArrayType):
        element_types = [
            incoming.elementType
            for incoming in incoming_types
            if isinstance(incoming, ArrayType)
        ]
        merged_element_type = _merge_types(
            stored.elementType, element_types, widening_rule, mixed
        )
        return (
            None
            if merged_element_type is None
            else ArrayType(null_types_to_string(merged_element_type))
        )
    return stored


def _digit_capacity(data_type: DataType) -> tuple[int, int] | None:
    """Return (integer digits, scale) for an exact numeric type, or None for any other type."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return (
        (_INTEGER_DIGITS[data_type], 0) if isinstance(data_type, IntegralType) else None
    )


def _find_common_type(left: DataType, right: DataType, mixed: DataType) -> DataType:
    """Return a common type, or `mixed`. High-precision decimals never widen to double, which would lose digits."""
    if VARIANT in (left, right):
        return VARIANT
    if _TEXT in (left, right):
        return _TEXT if left == right else mixed
    capacities = [
        capacity
        for capacity in (_digit_capacity(left), _digit_capacity(right))
        if capacity is not None
    ]
    if len(capacities) == 1 and any(
        isinstance(dtype, DecimalType) and dtype.precision > 15
        for dtype in (left, right)
    ):
        return mixed
    candidates = [left, right]
    if len(capacities) < 2:
        candidates.append(DoubleType())
    elif (integer_digits := max(capacities[0][0], capacities[1][0])) + (
        scale := max(capacities[0][1], capacities[1][1])
    ) <= 38:
        candidates.append(DecimalType(integer_digits + scale, scale))
    return next(
        (
            candidate
            for candidate in candidates
            if can_hold(candidate, left) and can_hold(candidate, right)
        ),
        mixed,
    )
