"""Licence statement detection using only Spark SQL expressions.

Each paragraph's unigrams and bigrams are joined to the classifier's vocabulary (`licence_model`). The
vocabulary is broadcast because it comes from fixed reference texts and does not grow with the corpus. Only the
ids of matching n-grams are shuffled. Their weights are summed into a score per class, and the predicted family
must be confirmed by one of its templates. A paragraph with no known n-gram is treated as non-licence text.
"""

from __future__ import annotations

import json
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, inline, lit

from wharfline.functions.sql import aggregate, with_columns, literal, string_literals
from wharfline.llm.corpus import select_texts
from wharfline.llm.licence_model import NONE, UNKNOWN, WORD_PATTERN, LicenceModel, train
from wharfline.runtime import materialize_with_size_stats

MIN_PROBABILITY = 0.5
MIN_TEMPLATE_COVERAGE = 0.7

# A paragraph ends at a blank line or a line break after sentence-ending punctuation. Other breaks are line wraps.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"


def find_licence_statements(
    documents: DataFrame,
    model: LicenceModel | None = None,
    min_probability: float = MIN_PROBABILITY,
    min_template_coverage: float = MIN_TEMPLATE_COVERAGE,
) -> DataFrame:
    """Return the paragraphs that state a licence, with `doc_id`, `paragraph` (zero-based), `licence` and evidence.

    `predicted` is the most likely class and `probability` its calibrated probability. `template_share` is the
    highest fraction of n-grams the paragraph matches in any template of that class. If either is below its
    threshold, `licence` is `UNKNOWN`. If no model is given, one is trained on the built-in families.
    """
    model = model or train()
    scored = _score_paragraphs(select_texts(documents), model)
    with_best_class = with_columns(
        scored, best="int(array_position(scores, array_max(scores))) - 1"
    )
    template_ids = count()
    sizes = [
        [
            {"id": next(template_ids), "grams": len(template)}
            for template in class_templates
        ]
        for class_templates in model.templates
    ]
    predictions = with_columns(
        with_best_class,
        predicted=f"array({string_literals(model.classes)})[best]",
        probability="1 / aggregate(scores, 0D, (total, score) -> total + exp(score - scores[best]))",
        templates=_typed_literal(sizes, "array<array<struct<id: int, grams: int>>>")[
            col("best")
        ],
    ).filter(f"predicted != {literal(NONE)}")
    with_coverage = with_columns(
        predictions,
        template_share="""coalesce(array_max(transform(
            templates, template -> size(filter(matches, id -> id = template.id)) / template.grams)), 0D)""",
    )
    is_confirmed = f"probability >= {min_probability} AND template_share >= {min_template_coverage}"
    licence = f"if({is_confirmed}, predicted, {literal(UNKNOWN)}) AS licence"
    return with_coverage.selectExpr(
        "doc_id", "paragraph", licence, "predicted", "probability", "template_share"
    )


def scan_licences(documents: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """Return each document's `doc_id`, top `licence` with its `probability`, and all detected `licences`.

    A known family takes precedence over `UNKNOWN`, and ties go to the first paragraph. Documents with no licence
    statement, including those with null or empty text, get `NONE`. Rows with the same id (including null) are
    merged into one document by paragraph index. Empty input produces empty output.
    """
    detected = aggregate(
        find_licence_statements(documents, model),
        ["doc_id AS found_in"],
        best=f"max(struct(licence != {literal(UNKNOWN)}, probability, -paragraph, licence))",
        licences="sort_array(collect_set(licence))",
    )
    all_documents = (
        select_texts(documents)
        .select("doc_id")
        .distinct()
        .join(detected, expr("doc_id <=> found_in"), "left")
    )
    return all_documents.selectExpr(
        "doc_id",
        f"coalesce(best.licence, {literal(NONE)}) AS licence",
        "best.probability",
        "coalesce(licences, array()) AS licences",
    )


def _score_paragraphs(texts: DataFrame, model: LicenceModel) -> DataFrame:
    """Return class `scores` and `matches` (each n-gram's template ids) for paragraphs with a known n-gram."""
    vocabulary = _build_vocabulary(texts.sparkSession, model)
    paragraphs = texts.selectExpr(
        "doc_id",
        f"posexplode(split(text, {literal(_PARAGRAPH_END)})) AS (paragraph, body)",
    )
    ngrams = (
        with_columns(
            paragraphs,
            words=f"regexp_extract_all(replace(lower(body), 'licence', 'license'), {literal(WORD_PATTERN)}, 0)",
        )
        .selectExpr(
            "doc_id",
            "paragraph",
            "inline_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (a, b)",
        )
        .selectExpr(
            "doc_id", "paragraph", "explode(array(xxhash64(a), xxhash64(a, b))) AS gram"
        )
    )
    matched = ngrams.join(broadcast(vocabulary.select("gram", "number")), "gram")
    ngram_sets = aggregate(
        matched, ["doc_id", "paragraph"], numbers="collect_set(number)"
    )
    weighted = with_columns(ngram_sets, number="explode(sort_array(numbers))").join(
        broadcast(vocabulary), "number"
    )
    scores = ", ".join(
        f"{bias!r}D + sum(weights[{class_index}])"
        for class_index, bias in enumerate(model.bias)
    )
    return aggregate(
        weighted,
        ["doc_id", "paragraph"],
        scores=f"array({scores})",
        matches="flatten(collect_list(templates))",
    )


def _build_vocabulary(spark: SparkSession, model: LicenceModel) -> DataFrame:
    """Build the n-gram lookup table: hash (`gram`), id (`number`), `weights` and ids of matching `templates`."""
    templates = [
        template for class_templates in model.templates for template in class_templates
    ]
    entries = [
        {
            "number": ngram_id,
            "words": ngram,
            "weights": weights,
            "templates": [
                template_id
                for template_id, template in enumerate(templates)
                if ngram in template
            ],
        }
        for ngram_id, (ngram, weights) in enumerate(model.weights.items())
    ]
    schema = "array<struct<number: int, words: array<string>, weights: array<double>, templates: array<int>>>"
    df = spark.range(1, numPartitions=1).select(inline(_typed_literal(entries, schema)))
    return materialize_with_size_stats(
        with_columns(df, gram="xxhash64(words[0], get(words, 1))").drop("words")
    )


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
