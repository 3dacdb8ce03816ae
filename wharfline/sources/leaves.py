"""Represent a file's schema within a DataFrame row, as one entry per leaf field.

Different combinations of optional nested fields produce many distinct schemas but few distinct leaves.
Each entry has the top-level column `name`, a `type` that encodes the leaf's path and data type, and `is_long`,
which is set if the leaf is stored as integers that would lose precision as doubles. For timestamps, `is_long`
means nanosecond precision.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql.types import ArrayType, DataType, StructField

from wharfline.model import FLAG, TEXT, columns
from wharfline.operators.schemas import PathSegment, build_nested_type

LEAF_ENTRIES_TYPE = ArrayType(columns(name=TEXT, type=TEXT, is_long=FLAG))


def build_leaf_entry(
    path: Sequence[PathSegment], leaf_type: DataType, is_long: bool = False
) -> dict:
    """Build the entry for the leaf at `path`, whose first segment is the column name."""
    return {
        "name": path[0],
        "type": json.dumps([*path[1:], leaf_type.jsonValue()], ensure_ascii=False),
        "is_long": is_long,
    }


def build_leaf_column(name: str, type_json: str) -> StructField:
    """Build a column containing only the leaf described by an entry."""
    *path, leaf_type = json.loads(type_json)
    return StructField(
        name,
        build_nested_type(
            path, StructField.fromJson({"name": name, "type": leaf_type}).dataType
        ),
    )
