"""Tests that exact deduplication matches a Python reference, even with a saturated Bloom filter."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support.sessions import get_physical_plan
from wharfline.llm import exact_dedup

ROWS = [
    *(
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 250}")
        for doc_id in range(400)
    ),
    *edge_case_rows(1000),
]


def get_duplicate_ids(text: str | None) -> list[int | None]:
    return [doc_id for doc_id, row_text in ROWS if (row_text or "") == (text or "")]


@pytest.mark.parametrize("filter_words", [1, exact_dedup.BLOOM_FILTER_WORDS])
def test_maps_each_row_to_max_id_with_same_text(spark, filter_words):
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in ROWS
        for ids in [get_duplicate_ids(text)]
    ]
    actual_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, ROWS), filter_words
    )
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert not any(
        name in get_physical_plan(actual_df) for name in ("Python", "Pandas", "InArrow")
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    documents_df = make_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = {(max(get_duplicate_ids(text)), text or "") for _, text in ROWS}
    assert sorted(
        ((row[0], row[1] or "") for row in deduped_df.collect()), key=repr
    ) == sorted(expected, key=repr)


def test_nearly_all_unique_rows_bypass_shuffle(spark):
    digests_df = spark.range(20_000).selectExpr(
        "unhex(sha2(string(greatest(id, 999)), 256)) AS sha256"
    )
    unique_df, candidates_df = exact_dedup._split_by_bloom_filter(
        digests_df, digests_df, exact_dedup.BLOOM_FILTER_WORDS
    )
    assert 1000 <= candidates_df.count() < 1100
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_empty_input_returns_empty_output(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
