"""Tests for glob matching, folder path normalization and destination file naming."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from tests.support.comparing import evaluate_expression, sorted_rows
from wharfline.functions import paths
from wharfline.functions.sql import literal
from wharfline.plans.discovery import find_candidate_matches, match_patterns


def test_glob_matching_agrees_with_fnmatch(spark):
    rng = random.Random(1)
    prefixes = ["", "a", "abcd", "abcd_efgh", "x" * 40]
    tokens = [
        "a",
        "b",
        "*",
        "?",
        "[a-c]",
        "[!a]",
        "[]a]",
        "[c-a]",
        "[a-]",
        "[^a]",
        "[",
        "]",
        ".",
        "\\",
        "{",
        "é",
        "$",
    ]
    patterns = {
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randint(1, 4)))
        for _ in range(600)
    }
    alphabet = "aAbc-^[].\\{É$\n"
    names = {
        rng.choice(prefixes) + "".join(rng.choices(alphabet, k=rng.randint(1, 3)))
        for _ in range(600)
    }

    matches_df = match_patterns(
        spark.createDataFrame(
            [("/f", pattern) for pattern in patterns], "folder string, pattern string"
        ),
        spark.createDataFrame(
            [(f, name) for name in names for f in ("/f", "/F")],
            "folder string, source_file string",
        ),
    )

    expected = sorted(
        (pattern, name)
        for pattern in patterns
        for name in names
        if fnmatchcase(name.lower(), pattern)
    )
    assert len(expected) > 1000
    assert sorted_rows(matches_df.select("pattern", "source_file")) == expected


def test_glob_matching_with_literal_suffixes_agrees_with_fnmatch(spark):
    suffixes = [
        "",
        ".csv",
        "_eu.csv",
        "b[c.csv",
        "]_ab.csv",
        "[ab]_é.csv",
        "?_north.csv",
        "y" * 40,
    ]
    patterns = {
        prefix + suffix
        for prefix in ("", "*", "a*", "?", "[a]", "[", "abcd*")
        for suffix in suffixes
    }
    names = {
        prefix + suffix.replace("[ab]", "a")
        for prefix in ("", "a", "[", "ABCDE")
        for suffix in suffixes
    }

    matches_df = match_patterns(
        spark.createDataFrame(
            [("/f", pattern) for pattern in patterns], "folder string, pattern string"
        ),
        spark.createDataFrame(
            [("/f", name) for name in names], "folder string, source_file string"
        ),
    )

    expected = sorted(
        (pattern, name)
        for pattern in patterns
        for name in names
        if fnmatchcase(name.lower(), pattern)
    )
    assert sorted_rows(matches_df.select("pattern", "source_file")) == expected


def test_leading_wildcard_patterns_avoid_cross_join_within_folder(spark):
    suffixes_df = spark.range(1000, 2000).selectExpr(
        "'/f' AS folder", "concat('_', id, '.csv') AS ending"
    )
    patterns_df = suffixes_df.selectExpr("folder", "concat('*', ending) AS pattern")
    files_df = suffixes_df.selectExpr(
        "folder", "concat('monday', ending) AS source_file"
    )
    assert find_candidate_matches(patterns_df, files_df).count() == 1000


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    assert evaluate_expression(
        spark,
        f"repeat('a', 200) RLIKE {paths.glob_to_regex('text')}",
        ["*a" * 30 + "b"],
    ) == [False]


def test_normalize_folder_path_strips_whitespace_then_trailing_slashes(spark):
    cases = {" /a/b// \t": "/a/b", "/a /": "/a ", "\n ": None, None: None}
    assert evaluate_expression(
        spark, paths.normalize_folder_path("text"), cases
    ) == list(cases.values())


def test_destination_path_round_trips_move_time_and_original_name(spark):
    destination_expr = paths.build_destination_path(
        "'/done'", "TIMESTAMP '2025-03-06 23:59:59.9'", "text"
    )
    assert evaluate_expression(spark, destination_expr, ["a_b.csv"]) == [
        "/done/20250306_235959_a_b.csv"
    ]
    assert evaluate_expression(
        spark, paths.parse_original_name(destination_expr), ["a_b.csv"]
    ) == ["a_b.csv"]
    assert evaluate_expression(
        spark, f"string({paths.parse_move_time(destination_expr)})", ["a"]
    ) == ["2025-03-06 23:59:59"]


def test_original_name_is_null_without_valid_timestamp_prefix(spark):
    names = [
        "/d/20250230_000000_a",
        "/d/20250101_240000_a",
        "/d/20250101_000060_a",
        "/d/20250101_000000",
        "/d/a",
    ]
    assert evaluate_expression(spark, paths.parse_original_name("text"), names) == [
        None
    ] * len(names)


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        "a\\",
        "\\'",
        "${env:HOME}",
        "\\u0041",
        "100\\%_",
        "two\nlines",
        "-- 😀",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
