"""Tests that the licence scan generalises to wording outside its training data."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text
from tests.support.sessions import get_physical_plan
from wharfline.llm.licence_model import NONE, UNKNOWN, grams_of, train
from wharfline.llm.licences import find_licence_statements, scan_licences
from wharfline.llm.logistic import softmax

# Synthetic test data; the copyright holders and unknown licences are fictional.
PARAGRAPHS = {
    "This library is provided under the MIT Licence; see the file for details.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and"
    ' associated documentation\n# files (the "Software"), to deal in the Software without restriction.': "MIT",
    "Our code is offered under the Apache License 2.0.": "Apache",
    "Copyright 2031 Plinth Ltd. All rights reserved. Redistribution and use in source and binary forms, with or"
    " without modification, are permitted provided that these conditions are met.": "BSD",
    "You may share it under the terms of the GNU General Public License, version 2 or later.": "GPL",
    "The plug-in is covered by the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License v3.": "AGPL",
    "Published under the Mozilla Public License 1.1.": "MPL",
    "Photo by Quill, licensed under CC BY 2.0.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.": "CC-BY-SA",
    "LICENSED UNDER CC BY-NC-SA 3.0.": "CC-BY-NC",
    "The author has dedicated this work to the public domain under CC0.": "public-domain",
    "© 2031 Plinth Ltd. All Rights Reserved.": "proprietary",
    "This dataset is licensed under the Marrowgate Evaluation License.": UNKNOWN,
    "Distributed under the terms of the Fennwick Public License, version 7.": UNKNOWN,
    "MIT researchers released a new version of their software to the public.": NONE,
    "The Apache people have rights to all of this land.": NONE,
    "You need a fishing license to work on the lake.": NONE,
    "In general the public may use the source of the river without a fee, provided that it is kept clean.": NONE,
}


@pytest.fixture(scope="module")
def model():
    return train()


def test_distinguishes_licence_families_unknown_licences_and_ordinary_text(
    spark, model
):
    rows = [
        (n, f"{generate_text(200, n)}\n\n{text}\n{generate_text(50, -n)}")
        for n, text in enumerate(PARAGRAPHS)
    ]
    result_df = scan_licences(make_documents_df(spark, rows), model)
    assert (
        dict(
            zip(
                PARAGRAPHS,
                (row.licence for row in result_df.orderBy("doc_id").collect()),
            )
        )
        == PARAGRAPHS
    )
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Pandas", "InArrow")
    )


def test_sql_probabilities_match_model(spark, model):
    texts = list(PARAGRAPHS)
    for row in find_licence_statements(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        ngrams = grams_of(texts[row.doc_id])
        scores = np.sum(
            [
                model.bias,
                *(model.weights[ngram] for ngram in ngrams & model.weights.keys()),
            ],
            axis=0,
        )
        overlaps = [
            len(ngrams & template) / len(template)
            for template in model.templates[scores.argmax()]
        ]
        assert row.predicted == model.classes[scores.argmax()]
        assert (row.probability, row.template_share) == pytest.approx(
            (softmax(scores[None]).max(), max(overlaps or [0]))
        )


def test_prediction_without_template_match_is_unknown(spark, model):
    documents_df = make_documents_df(
        spark, [(1, "Redistribution and use in source and binary forms are permitted.")]
    )
    (row,) = find_licence_statements(documents_df, model).collect()
    assert (row.predicted, row.licence) == ("BSD", UNKNOWN)


def test_model_weights_are_sparse(model):
    assert np.mean(np.array(list(model.weights.values())) == 0) > 0.5


def test_edge_case_rows_yield_one_result_per_doc_id(spark, model):
    dual_licence_text = f"{generate_text(30_000, 1)}.\nReleased under the MIT License.\nReleased under the Marrowgate License."
    rows = [
        (1, dual_licence_text),
        (1, dual_licence_text),
        (None, "All rights reserved."),
        *edge_case_rows(10),
    ]
    actual = {
        row.doc_id: (row.licence, row.licences)
        for row in scan_licences(make_documents_df(spark, rows), model).collect()
    }
    declared = {1: ("MIT", ["MIT", UNKNOWN]), None: ("proprietary", ["proprietary"])}
    assert actual == {doc_id: (NONE, []) for doc_id, _ in rows} | declared
    assert scan_licences(make_documents_df(spark, []), model).isEmpty()
