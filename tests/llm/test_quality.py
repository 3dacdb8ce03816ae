"""Tests that the co-trained quality classifier is accurate on documents with held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    ids_of,
    edge_case_rows,
    generate_text,
)
from wharfline.llm.logistic import fit_binary, sigmoid
from wharfline.llm.quality import CoTrainingConfig, drop_low_quality, score_quality
from wharfline.llm.queries import read_table
from wharfline.model import LONG, TEXT, columns
from wharfline.runtime import create_small_dataframe

LABELS_SCHEMA = columns(doc_id=LONG, quality=LONG, toxic=LONG)


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    coefficients = np.array([1.5, -2, 0])
    features = rng.standard_normal((20_000, 3))
    targets = rng.random(20_000) < sigmoid(features @ coefficients)
    assert fit_binary(features, targets, ridge=0.1) == pytest.approx(
        coefficients, abs=0.1
    )


def test_held_out_labels_are_predicted_with_calibrated_risks(spark, data_folder):
    documents_df, labels_df = (
        read_table(spark, str(data_folder / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores_df = score_quality(documents_df, labels_df.where("doc_id % 2 = 0"))
    holdout = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    is_junk = holdout.quality == 0
    is_toxic = holdout.toxic == 1
    assert holdout.keep[~is_junk & ~is_toxic].mean() > 0.99
    assert holdout.keep[is_junk].mean() < 0.05 and holdout.keep[is_toxic].mean() < 0.05
    assert ((holdout.junk_risk - is_junk) ** 2).mean() < 0.01 and (
        (holdout.toxic_risk - is_toxic) ** 2
    ).mean() < 0.02


def test_content_view_pseudo_labels_train_page_view_on_unlabelled_source(spark):
    # Synthetic data with three junk sources. The third is unlabelled, and half of its pages lack the junk keyword.
    rows = []
    for doc_id in range(1500):
        source = ["farm", "mill", "unseen", "news", "blog", "wiki"][doc_id % 6]
        word = (
            "jackpot"
            if source in ("farm", "mill") or (source == "unseen" and doc_id % 12 < 6)
            else source
        )
        rows.append((doc_id, f"{generate_text(30, seed=doc_id % 5)} {word}", source))
    documents_df = create_small_dataframe(
        spark, rows, columns(doc_id=LONG, text=TEXT, source=TEXT)
    )
    labels_df = create_small_dataframe(
        spark,
        [(n, int(n % 6 > 2), None) for n in range(400) if n % 6 != 2],
        LABELS_SCHEMA,
    )

    def count_undetected_junk(num_rounds: int) -> int:
        scores_df = score_quality(
            documents_df,
            labels_df,
            CoTrainingConfig(exchanges=num_rounds, examples_per_exchange=150),
        )
        return scores_df.where("doc_id % 12 = 8 AND keep").count()

    assert (count_undetected_junk(0), count_undetected_junk(4)) == (125, 0)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *((n, generate_text(80, n) if n % 3 else "BUY!!! " * 80) for n in range(60)),
        *edge_case_rows(100),
    ]
    label_rows = [
        *((n, int(n % 3 > 0), None) for n in range(40)),
        (0, 1, None),
        (None, 0, 0),
        (41, None, None),
        (999, 0, 1),
    ]
    documents_df = make_documents_df(spark, rows)
    labels_df = create_small_dataframe(spark, label_rows, LABELS_SCHEMA)
    scores = {
        row.doc_id: row for row in score_quality(documents_df, labels_df).collect()
    }
    assert scores.keys() == texts_by_id(rows).keys()
    assert [scores[n].keep for n in range(60)] == [n % 3 > 0 for n in range(60)]
    assert [scores[n].score for n in (100, 101, 102)] == [0, 0, 0]
    assert {row.toxic_risk for row in scores.values()} == {0}
    filtered_df = drop_low_quality(documents_df, labels_df)
    assert filtered_df.columns == documents_df.columns and ids_of(
        filtered_df
    ) == sorted(n for n, row in scores.items() if row.keep)


def test_tolerates_unexpected_metadata_types(spark):
    documents_df = make_documents_df(spark, [(1, "a b"), (2, "")]).selectExpr(
        "*", "'many' AS n_chars", "array(1, 2) AS source"
    )
    assert ids_of(
        drop_low_quality(documents_df, create_small_dataframe(spark, [], LABELS_SCHEMA))
    ) == [1]


def test_handles_empty_labels_and_empty_corpus(spark):
    empty_labels_df = create_small_dataframe(spark, [], LABELS_SCHEMA)
    assert ids_of(
        drop_low_quality(
            make_documents_df(spark, [(1, "a b"), (2, None)]), empty_labels_df
        )
    ) == [1]
    assert score_quality(
        make_documents_df(spark, []),
        create_small_dataframe(spark, [(1, 1, 0), (2, 0, 1)], LABELS_SCHEMA),
    ).isEmpty()
