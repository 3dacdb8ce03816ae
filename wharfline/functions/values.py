"""Expressions that tell which types a value written as text fits.

Casts alone will not do: they accept `2025` as a date and `yes` as a flag, and round 2.555 into a
decimal. A failing `try_cast` also throws inside the JVM, so every cast here follows a pattern.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import forall, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r"^[+-]?0*\d{1,38}\z"
_NUMBER_PATTERN = (
    r"^(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?|NaN|-?Infinity)\z"
)
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)

# A double holds every integer up to this one.
MAX_EXACT_DOUBLE_INT = 2**53

# One bit per kind of value. A column's kinds are OR-ed together, so partial results merge freely.
_INT, _BIGINT, _LONG_BIGINT, _DECIMAL, _DOUBLE, _FLAG, _DAY, _INSTANT, _TEXT = (
    1 << bit for bit in range(9)
)
_COMPATIBLE_TYPE_FLAGS = {
    "void": 0,
    "int": _INT,
    "bigint": _INT | _BIGINT | _LONG_BIGINT,
    "decimal": _INT | _BIGINT | _LONG_BIGINT | _DECIMAL,
    "double": _INT | _BIGINT | _LONG_BIGINT | _DECIMAL | _DOUBLE,
    "boolean": _FLAG,
    "date": _DAY,
    "timestamp": _DAY | _INSTANT,
}

# The column type for each name that `narrowest_type` gives.
INFERRED_TYPES = {
    "void": NullType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}

# Patterns for the everyday spellings of each type. A value that matches one cannot widen a column of that type.
_ALWAYS_VALID_DATE_PATTERN = r"\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
SAFE_CAST_PATTERNS = {
    "void": "",
    "int": r"-?\d{1,9}+",
    "bigint": r"-?\d{1,15}+",
    "decimal": r"-?\d{1,38}+",
    "double": r"-?\d{1,15}+(?:\.\d*+)?+",
    "boolean": "(?i:true|false)",
    "date": _ALWAYS_VALID_DATE_PATTERN,
    "timestamp": _ALWAYS_VALID_DATE_PATTERN
    + r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9}+)?+Z?+",
    "string": r"[^\n]*+",
}


def infer_type_flag(text: str) -> str:
    """The bit of the narrowest type that the text fits; 0 if it is null or empty."""
    integer_kind = f"""
        CASE WHEN octet_length({text}) < 10 THEN {_INT}
             WHEN octet_length({text}) > 18 AND CAST({text} AS decimal(38,0)) NOT {_signed_range_predicate(64)} THEN {_DECIMAL}
             WHEN CAST({text} AS bigint) {_signed_range_predicate(32)} THEN {_INT}
             WHEN CAST({text} AS bigint) BETWEEN -{MAX_EXACT_DOUBLE_INT} AND {MAX_EXACT_DOUBLE_INT} THEN {_BIGINT}
             ELSE {_LONG_BIGINT} END"""
    beyond_decimals = (
        f"if(octet_length({text}) > 38 AND NOT contains({text}, '.'), {_DECIMAL}, 0)"
    )
    time_kind = f"if(octet_length({text}) = 10, {_DAY}, {_INSTANT})"
    # Cheap looks at the text come first, so that most values meet one pattern or none.
    return f"""
        CASE WHEN {text} IS NULL OR {text} = '' THEN 0
             WHEN {text} >= 'A' AND octet_length({text}) > {len("Infinity")} THEN {_TEXT}
             WHEN substr({text}, 5, 1) = '-' AND {text} RLIKE r'{_TIMESTAMP_PATTERN}'
             THEN if(try_cast({text} AS timestamp_ntz) IS NULL, {_TEXT}, {time_kind})
             WHEN NOT contains({text}, '.') AND {text} RLIKE r'{_INTEGER_PATTERN}' THEN {integer_kind}
             WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {_DOUBLE} | {beyond_decimals}
             WHEN {text} RLIKE r'{_BOOLEAN_PATTERN}' THEN {_FLAG}
             ELSE {_TEXT} END"""


def narrowest_type(kinds: str) -> str:
    """The name of the first type that holds all these kinds of value; `void` if there was no value."""
    choices = " ".join(
        f"WHEN ({kinds} & {~held}) = 0 THEN '{name}'"
        for name, held in _COMPATIBLE_TYPE_FLAGS.items()
    )
    return f"CASE {choices} ELSE 'string' END"


def has_long_integers(kinds: str) -> str:
    """Whether these kinds of value include integers that a double would round."""
    return f"({kinds} & {_LONG_BIGINT | _DECIMAL}) != 0"


def is_losslessly_castable(text: Column, data_type: DataType) -> Column:
    """Whether the type holds the value without loss. For a nested type, every leaf of the value is text."""
    if isinstance(data_type, StructType):
        held = reduce(
            and_,
            [
                is_losslessly_castable(text[field.name], field.dataType)
                for field in data_type
            ],
        )
    elif isinstance(data_type, ArrayType):
        held = forall(
            text, lambda element: is_losslessly_castable(element, data_type.elementType)
        )
    else:
        held = _is_valid_literal(text, data_type)
    return text.isNull() | held


def _signed_range_predicate(bits: int) -> str:
    return f"BETWEEN {-(2 ** (bits - 1))} AND {2 ** (bits - 1) - 1}"


def _is_valid_literal(text: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return lit(True)
        case BooleanType():
            return text.rlike(_BOOLEAN_PATTERN)
        case DoubleType() | FloatType():
            return text.rlike(_NUMBER_PATTERN)
        case DecimalType(scale=scale):
            # Surplus places show in the text or, where it has an exponent, in the value.
            unchanged = (
                text.try_cast(data_type)
                .cast("double")
                .eqNullSafe(text.try_cast("double"))
            )
            return (
                text.rlike(_NUMBER_PATTERN)
                & ~text.rlike(rf"\.\d{{{scale}}}0*[1-9]\d*\z")
                & unchanged
            )
        case IntegralType():
            pattern = _INTEGER_PATTERN
        case DateType():
            pattern = _DATE_PATTERN
        case TimestampType() | TimestampNTZType():
            pattern = _TIMESTAMP_PATTERN
        case _:
            return lit(False)
    return text.rlike(pattern) & text.try_cast(data_type).isNotNull()
