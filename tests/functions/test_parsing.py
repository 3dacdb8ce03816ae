"""Tests for delimited field splitting, JSON Lines parsing and type inference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tests.support.comparing import evaluate_expression, sorted_rows
from wharfline.functions import json_lines
from wharfline.functions.delimited import split_raw_fields, split_fields, unquote_field
from wharfline.functions.json_lines import (
    with_corrupt_flag,
    with_parsed_objects,
    with_inferred_schema,
)
from wharfline.functions.values import (
    is_losslessly_castable,
    narrowest_type,
    infer_type_flag,
)
from wharfline.model import DELIMITERS
from wharfline.plans.feeds import resolve_delimiter


@pytest.mark.parametrize("delimiter", DELIMITERS.values())
def test_delimited_fields_round_trip(spark, delimiter):
    def serialize_field(value: str) -> str:
        escaped = value.replace("\\", "\\\\").replace('"', '\\"')
        return (
            f'"{escaped}"'
            if delimiter in value or '"' in value or rng.random() < 0.3
            else value
        )

    rng = random.Random(delimiter)
    records = [
        ["".join(rng.choices('a ,|;\t"\\é', k=rng.randint(0, 4))) for _ in range(4)]
        for _ in range(500)
    ]
    lines = [delimiter.join(map(serialize_field, record)) for record in records]

    assert (
        evaluate_expression(spark, split_fields("text", f"'{delimiter}'"), lines)
        == records
    )
    assert (
        evaluate_expression(
            spark,
            f"transform({split_raw_fields('text', repr(delimiter))}, f -> {unquote_field('f')})",
            lines,
        )
        == records
    )


def test_malformed_quote_handling_matches_spark_csv_parser(spark):
    lines = ['a"b,c', '"a"b,c', ' "a",c', 'a,"open, to the end', '"a" ,c', 'a\\"b,c']
    expected = evaluate_expression(spark, "from_csv(text, 'a string, b string')", lines)
    assert evaluate_expression(spark, split_fields("text", "','"), lines) == [
        list(row) for row in expected
    ]


def test_resolves_delimiter_from_name_or_literal(spark):
    cases = {
        " comma\t": ",",
        "Pipe": "|",
        "TAB": "\t",
        "\t": "\t",
        ";": ";",
        " ;": None,
        ":": None,
        None: None,
    }
    assert evaluate_expression(spark, resolve_delimiter("text"), cases) == list(
        cases.values()
    )


def test_json_line_is_corrupt_unless_object_or_array_of_objects(spark):
    valid_line_counts = {' {"a": 1} ': 1, "[{}, {}]": 2, "[]": 0, '{"a": 1, "a": 2}': 1}
    corrupt_lines = [
        "7",
        "null",
        '"end"',
        "[1]",
        "[{}, null]",
        "[[{}]]",
        "{} {}",
        "{}, {}",
        '{}, "end"',
        "{}]",
        '{"a": ',
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in [*valid_line_counts, *corrupt_lines]], "line string"
    )

    counts = sorted_rows(
        with_inferred_schema(lines_df).selectExpr("line", "shape IS NULL", "records")
    )

    assert counts == sorted(
        [(line, False, n) for line, n in valid_line_counts.items()]
        + [(line, True, 1) for line in corrupt_lines]
    )


def test_single_object_schema_inference_skips_framed_parse(spark, monkeypatch):
    monkeypatch.setattr(json_lines, "_FRAMED", "parse_json(string(raise_error(line)))")
    lines_df = spark.createDataFrame(
        [('{"b": [1], "é x": {"c": "d"}} ',), ("{}",)], "line string"
    )

    schemas = sorted_rows(with_inferred_schema(lines_df).select("shape", "records"))

    assert schemas == [
        ("OBJECT<>", 1),
        ("OBJECT<b: ARRAY<BIGINT>, `é x`: OBJECT<c: STRING>>", 1),
    ]


def test_inferred_schemas_and_corrupt_flags_match_parsed_objects(spark):
    # Synthetic lines, most of which try to escape the JSON wrapper added during parsing.
    rng = random.Random(1)
    prefixes = [
        "{}",
        ' {"a": 1}',
        '{"a": 1.50, "`": [1, "é"]}',
        r'{"\u0000b": null}',
        '{"a": 1',
        '{"a": "',
        "[{}, {}]",
    ]
    fragments = [
        *'{}[]," ',
        ',"":1',
        ',"z":{}',
        r',"\u0000a":{}',
        r',"\u0000b":null',
        ',"\0a":{}',
        ',"\0b":null',
    ]
    texts = {
        rng.choice(prefixes) + "".join(rng.choices(fragments, k=rng.randrange(4)))
        for _ in range(8000)
    }
    lines_df = spark.createDataFrame([(text,) for text in texts], "line string")
    schema_expr = "if(objects IS NULL, NULL, schema_of_variant(parse_json(line)))"
    expected_df = with_parsed_objects(lines_df).selectExpr(
        "line", "coalesce(array_size(objects), 1)", schema_expr, "objects IS NULL"
    )

    actual_df = with_corrupt_flag(with_inferred_schema(lines_df))

    assert actual_df.columns == ["line", "records", "shape", "is_corrupt"]
    assert sorted_rows(actual_df) == sorted_rows(expected_df)


def test_infers_narrowest_type_for_all_column_values(spark):
    expected_types = {
        "|": "void",
        "007|-2147483648|+2147483647|": "int",
        "1|2147483648": "bigint",
        "-9223372036854775808|" + "0" * 50: "bigint",
        "1|9223372036854775808": "decimal",
        "9" * 39: "double",
        "1|.5|1e-3|-2.": "double",
        "true|FALSE": "boolean",
        "2024-02-29": "date",
        "2024-02-29|2024-02-29 23:59:59": "timestamp",
        **dict.fromkeys(
            ["2025-02-29", "2025-01-01 24:00:00", "1|true", "1|2025-01-01"], "string"
        ),
        **dict.fromkeys([" 1", "1d", "٣", "-"], "string"),
    }
    type_flags_expr = f"aggregate(split(text, '[|]'), 0, (kinds, value) -> kinds | ({infer_type_flag('value')}))"
    assert (
        dict(
            zip(
                expected_types,
                evaluate_expression(
                    spark, narrowest_type(type_flags_expr), expected_types
                ),
            )
        )
        == expected_types
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        ("int", ["7", "-007", None], ["2.5", "2.0", "2147483648", ""]),
        ("double", ["7", "-.5"], ["1f", "0x10", "1,5"]),
        ("decimal(4,2)", ["12.5", "1.250"], ["1.255", "123"]),
        (
            "decimal(38,10)",
            ["9" * 28, "0.0000000001000", "1e-10"],
            ["9" * 29, "1.00000000001", "1e-11"],
        ),
        ("boolean", ["True", "false"], ["yes", "1"]),
        ("date", ["2024-02-29"], ["2025", "2025-02-29", "2025-01-01 00:00:00"]),
        (
            "timestamp",
            ["2025-01-01", "2025-01-01 10:00:00"],
            ["12:30:00", "2025-01-01 25:00:00"],
        ),
    ],
)
def test_text_is_castable_only_when_lossless(spark, data_type, fitting, misfits):
    results = evaluate_expression(
        spark,
        is_losslessly_castable(col("text"), DataType.fromDDL(data_type)),
        fitting + misfits,
    )
    assert results == [True] * len(fitting) + [False] * len(misfits)
