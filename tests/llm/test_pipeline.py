"""Tests for the corpus pipeline stages on the stored tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, ids_of, edge_case_rows
from wharfline.llm import queries
from wharfline.runtime import materialize_with_size_stats


@pytest.fixture(scope="module")
def folder(data_folder) -> str:
    return str(data_folder / "sf0.01")


def test_each_filter_drops_rows_and_remaining_documents_are_packed(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    documents_df = queries.read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_with_size_stats(stage(spark, documents_df, folder))
        assert (
            filtered_df.schema == documents_df.schema
            and filtered_df.exceptAll(documents_df).isEmpty()
        )
        assert 0.7 * documents_df.count() < filtered_df.count() < documents_df.count()
        documents_df = filtered_df
    assert ids_of(corpus_pipeline.run(spark, folder).filter("piece = 0")) == ids_of(
        documents_df
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    rows = [(1, "said twice"), (1, "said twice"), *edge_case_rows(10)]
    output_ids = ids_of(stage(spark, make_documents_df(spark, rows), folder))
    assert (
        set(output_ids) <= {doc_id for doc_id, _ in rows} and output_ids.count(1) <= 1
    )
    assert stage(spark, make_documents_df(spark, []), folder).isEmpty()
