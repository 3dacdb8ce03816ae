"""Tests that content reports give the same results for real files and in-column text, regardless of file size."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from tests.support.sessions import get_physical_plan
from wharfline.functions.sql import with_columns
from wharfline.model import columns
from wharfline.reports import contents
from wharfline.sources.bodies import split_into_chunks, repartition_chunks

_LINE_COUNT = 30_000
_NESTED_RECORD = {
    "a": [
        {
            "b": {
                "c": [
                    [
                        {
                            "d": {
                                "whole": 1,
                                "fraction": 2.0,
                                "large": 1e3,
                                "none": [],
                                "text": "7",
                            }
                        }
                    ]
                ]
            }
        }
    ]
}
# Synthetic test data: large files with a few malformed lines, and files with no records.
_FILE_CONTENTS = {
    "/long.csv": "\ufeff"
    + "\r\n" * 2500
    + "a,b\r"
    + "1234,5678.5\r\n" * _LINE_COUNT
    + "short\n\n1,2,3",
    "/long.json": '{"n": 12345}\n' * _LINE_COUNT
    + "broken\r"
    + json.dumps([_NESTED_RECORD, _NESTED_RECORD]),
    "/blank.csv": " \n" * 200_000,
    "/empty.json": "",
}


def test_large_input_is_parsed_once_without_shuffle(spark):
    files_df = spark.range(3).selectExpr(
        "id", "string(id) AS content", "content AS file_path", "content AS file_format"
    )
    chunks_df = split_into_chunks(
        with_columns(
            files_df, config_id="id", delimiter="content", header_flag="id > 0"
        )
    )
    plan = get_physical_plan(
        contents.find_malformed_lines(
            repartition_chunks(chunks_df, total_bytes=100 << 40)
        )
    )
    assert "Exchange" not in plan and plan.count("parseJson") == 1
