"""Tests for the schema evolution rules applied when new files are loaded into a table."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from tests.support.comparing import sorted_rows
from wharfline.operators.schemas import (
    TypeConflictError,
    conform_to_schema,
    doubtful_part,
    evolve_schema,
    is_readable_as,
)

pytestmark = pytest.mark.usefixtures("spark")
schema = StructType.fromDDL


@pytest.mark.parametrize(
    ("first", "second", "merged"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("int", "decimal(5,2)", "decimal(12,2)"),
        ("decimal(38,0)", "double", "string"),
        ("date", "timestamp", "timestamp"),
        ("void", "boolean", "boolean"),
        ("int", "boolean", "string"),
        ("array<void>", "array<double>", "array<double>"),
        ("array<int>", "int", "string"),
        ("array<struct<a:int>>", "array<struct<a:double>>", "array<struct<a:double>>"),
    ],
)
def test_new_column_gets_common_type_regardless_of_file_order(first, second, merged):
    file_schemas = [schema(f"x {first}"), schema(f"x {second}")]
    assert {
        evolve_schema(StructType(), order)[0].dataType.simpleString()
        for order in (file_schemas, file_schemas[::-1])
    } == {merged}


def test_appends_new_fields_at_every_depth_and_preserves_name_case():
    incoming = schema("note string, BOX struct<h: int, w: double>, ID date")
    evolved = evolve_schema(schema("Id int, box struct<W: int>"), [incoming])
    assert (
        evolved.simpleString() == "struct<Id:int,box:struct<W:int,h:int>,note:string>"
    )


def test_empty_struct_neither_adds_nor_drops_columns():
    assert (
        evolve_schema(
            schema("old void"), [schema("old struct<>, new struct<>")]
        ).simpleString()
        == "struct<old:void>"
    )


def test_flags_only_potentially_incompatible_fields():
    stored = schema("a double, b struct<c: int, d: string>")
    incoming = schema("a int, b struct<c: bigint, d: date>")
    assert (
        doubtful_part(stored, incoming, exact=False).simpleString()
        == "struct<b:struct<c:int>>"
    )
    with pytest.raises(TypeConflictError, match="'b.c' is int in the target"):
        doubtful_part(stored, incoming, exact=True)


def test_spark_reads_all_supported_type_widenings_without_rewrite(spark, tmp_path):
    type_names = ["tinyint", "smallint", "int", "bigint", "float", "double"]
    type_names += ["decimal(5,1)", "decimal(12,2)", "decimal(38,0)"]
    widenings = [
        (old, new)
        for old in type_names
        for new in type_names
        if is_readable_as(schema(f"x {old}"), schema(f"x {new}"))
    ]
    narrow_df = spark.range(1).selectExpr(
        *[f"CAST(-127 AS {old}) AS c{i}" for i, (old, _) in enumerate(widenings)]
    )
    narrow_df.write.parquet(str(tmp_path / "narrow"))

    wide_reader = spark.read.schema(
        ", ".join(f"c{i} {new}" for i, (_, new) in enumerate(widenings))
    )

    assert len(widenings) > 25 and ("bigint", "double") not in widenings
    assert set(wide_reader.parquet(str(tmp_path / "narrow")).first()) == {-127}


def test_conform_to_schema_nulls_missing_and_incompatible_values(spark):
    df = spark.sql(
        "FROM VALUES ('7', 2.0D, struct(1 AS w)), ('x', 2.5D, NULL) AS r(A, b, box)"
    )
    conformed_df = conform_to_schema(
        df, schema("a int, b int, box struct<h: int, W: bigint>, absent date")
    )
    assert sorted_rows(conformed_df) == [
        (None, None, None, None),
        (7, 2, (None, 1), None),
    ]
