"""Tests that suffix sorting matches `sorted` and substring deduplication matches a set-based reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.llm.plain import reference_substring_dedup
from wharfline.llm.substring_dedup import RUNS_PER_BUCKET, remove_duplicate_substrings
from wharfline.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter


def test_difference_cover_is_complete():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    some.lists(
        some.tuples(
            some.text("ab\x00é", min_size=1, max_size=70), some.integers(1, 40)
        ),
        max_size=4,
    )
)
def test_concatenated_blocks_equal_suffix_array(repeats):
    text = "".join(pattern * count for pattern, count in repeats).encode()
    blocks = SuffixSorter(np.frombuffer(text, np.uint8)).blocks(
        np.arange(len(text)), block_size=50
    )
    assert [start for block in blocks for start in block] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def make_rows() -> list:
    """Build duplicates, shared substrings near the minimum length, periodic texts and a cross-document substring."""
    rng = random.Random(2)
    source = generate_text(3000, seed=0).encode("ascii", "ignore").decode()
    texts = [
        source,
        source[:99],
        source[:100],
        source[200:260],
        source[260:320],
        *[generate_text(60, seed=1)] * 30,
    ]
    for i in range(120):
        start = rng.choice([500, rng.randrange(10_000)])
        shared = source[start : start + rng.choice([60, 98, 99, 100, 101, 400])]
        prefix, suffix = (
            generate_text(rng.randrange(40), seed + i) for seed in (100, 300)
        )
        texts.append(f"{prefix}#{shared}#{suffix}")
    for period in (1, 2, 7, 31, 33, 64, 68, 69, 70, 99, 100, 150):
        for length_delta in (-1, 0, 1, 700):
            pattern = "".join(
                rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=period)
            )
            texts.append((pattern * 900)[: period + 100 + length_delta])
    texts.append("z" * 70_000)
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(1000)]


@pytest.mark.parametrize(
    ("min_bytes", "runs_per_bucket"), [(100, RUNS_PER_BUCKET), (100, 20), (13, 5000)]
)
def test_substring_dedup_matches_reference(spark, min_bytes, runs_per_bucket):
    rows = remove_duplicate_substrings(
        make_documents_df(spark, make_rows()), min_bytes, runs_per_bucket
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    ]
    assert sorted(actual) == reference_substring_dedup(
        texts_by_id(make_rows()), min_bytes
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert [
        row.removed
        for row in remove_duplicate_substrings(make_documents_df(spark, rows)).collect()
    ] == [[]] * len(rows)
