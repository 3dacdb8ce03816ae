"""Tests for selecting and filtering documents while preserving their other columns."""

from __future__ import annotations

import pytest

from tests.llm.corpora import texts_by_id, make_documents_df, ids_of, edge_case_rows
from tests.support.sessions import get_physical_plan, settings
from wharfline.llm import corpus


def test_deduplicate_by_id_keeps_greatest_text(spark):
    documents_df = make_documents_df(spark, edge_case_rows(0))
    deduped_df = corpus.deduplicate_by_id(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert sorted(map(tuple, corpus.select_texts(deduped_df).collect())) == list(
        texts_by_id(edge_case_rows(0)).items()
    )


def test_deduplicate_by_id_skips_shuffle_when_ids_are_unique(spark):
    assert "Exchange" not in get_physical_plan(
        corpus.deduplicate_by_id(
            spark.range(9).selectExpr("id AS doc_id", "'a' AS text")
        )
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_exclude_ids_broadcasts_only_within_limit(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = corpus.exclude_ids(
            make_documents_df(spark, enumerate("abcde")),
            spark.range(1, 4).toDF("doc_id"),
        )
        assert (
            ids_of(filtered_df) == [0, 4]
            and ("Broadcast" in get_physical_plan(filtered_df)) == broadcast
        )


def test_top_n_per_group_applies_partial_limit_before_each_shuffle(spark):
    top_n_df = corpus.top_n_per_group(
        spark.range(1000, numPartitions=7), ["id % 2"], "id DESC", 2
    )
    assert get_physical_plan(top_n_df).count("Partial") == 2
    assert sorted(map(tuple, top_n_df.collect())) == [
        (996, 2),
        (997, 2),
        (998, 1),
        (999, 1),
    ]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="text"):
        corpus.select_texts(spark.range(1).toDF("doc_id"))
