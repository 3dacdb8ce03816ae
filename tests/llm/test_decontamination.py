"""Tests that latent retrieval finds the same benchmark leaks as a brute-force search of all document spans."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    ids_of,
    edge_case_rows,
    generate_text,
)
from wharfline.llm import decontamination
from wharfline.llm.decontamination import (
    RetrievalConfig,
    common_subsequence_length,
    find_leaks,
)
from wharfline.llm.latent_space import TERM_DTYPE, fit_latent_space
from wharfline.llm.queries import benchmark_contamination, read_table
from wharfline.model import LONG, TEXT, columns
from wharfline.runtime import create_small_dataframe

ITEMS = {
    item_id: generate_text(15 + 2 * item_id, seed=5000 + item_id)
    for item_id in range(40)
}


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, columns(item_id=LONG, text=TEXT))


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@settings(deadline=None, database=None)
@given(some.text("abc"), some.text("abcd"))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for row, left_char in enumerate(left):
        for column, right_char in enumerate(right):
            diagonal = table[row, column] + (left_char == right_char)
            table[row + 1, column + 1] = max(
                diagonal, table[row, column + 1], table[row + 1, column]
            )
    assert common_subsequence_length(left, right) == table[-1, -1]


def test_latent_space_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    passages = (
        1 + 20 * rng.integers(6, size=(600, 1)) + rng.integers(20, size=(600, 32))
    ).astype(TERM_DTYPE)
    terms = pa.array([passage.tobytes() for passage in passages])
    space = fit_latent_space(
        spark.createDataFrame(pa.table({"terms": terms})).repartition(3),
        terms,
        120,
        rank=6,
    )
    matrix = (
        np.stack([np.bincount(passage, minlength=121)[1:] for passage in passages])
        * space.weights[1:]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    approx_singular_values = np.linalg.norm(
        matrix @ (space.term_vectors[1:] / space.weights[1:, None]), axis=0
    )
    assert approx_singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:6], rel=0.03
    )


def perturb_text(text: str, mode: int, rng: random.Random) -> str:
    words = text.split()
    if mode == 1:
        return " -- ".join(words).upper()
    if mode == 2:
        return " ".join(
            "otherwise" if i % 6 == 2 else word for i, word in enumerate(words)
        )
    if mode == 3:
        return " ".join(
            f"{word} indeed" if rng.random() < 0.2 else word for word in words
        )
    if mode == 4:
        return " ".join(words[len(words) // 2 :] + words[: len(words) // 2])
    return text


@pytest.mark.parametrize("block_bytes", [8000, RetrievalConfig().block_bytes])
def test_detects_verbatim_and_paraphrased_items_without_false_positives(
    spark, block_bytes
):
    rng = random.Random(0)
    injected_leaks = {doc_id: doc_id // 5 for doc_id in range(200)}
    rows = [
        (
            n,
            f"{generate_text(rng.randrange(300), n)} {perturb_text(ITEMS[item_id], n % 5, rng)} {generate_text(n % 3 * 90, 900 + n)}",
        )
        for n, item_id in injected_leaks.items()
    ]
    rows += [
        *((n, generate_text(400, n)) for n in range(200, 400)),
        *edge_case_rows(1000),
    ]
    benchmark_df = make_benchmark_df(
        spark, [*ITEMS.items(), (0, ITEMS[0]), (50, None), (51, ""), (52, "ka")]
    )
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        benchmark_df,
        RetrievalConfig(block_bytes=block_bytes),
    )
    actual = [(row.doc_id, row.item_id) for row in leaks_df.collect()]
    assert len(actual) == len(set(actual)) and set(actual) <= set(
        injected_leaks.items()
    )
    assert {pair for pair in injected_leaks.items() if pair[0] % 5 < 2} <= set(actual)
    assert len(actual) >= 0.97 * len(injected_leaks)


def test_detects_paragraph_of_long_item_but_ignores_short_phrase(spark):
    rng = random.Random(0)
    items = {item_id: generate_text(600, seed=7000 + item_id) for item_id in range(5)}

    def make_row_with_excerpt(doc_id: int, num_words: int) -> tuple[int, str]:
        excerpt = items[doc_id % 5].split()[rng.randint(0, 600 - num_words) :][
            :num_words
        ]
        return doc_id, " ".join(
            [
                generate_text(rng.randrange(200), doc_id),
                *excerpt,
                generate_text(100, 900 + doc_id),
            ]
        )

    rows = [
        make_row_with_excerpt(doc_id, num_words)
        for doc_id, num_words in enumerate([50] * 100 + [600] * 5 + [8] * 200)
    ]
    actual = [
        row[:2]
        for row in find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items.items())
        ).collect()
    ]
    assert sorted(actual) == [(doc_id, doc_id % 5) for doc_id in range(105)]


@pytest.mark.parametrize(("words", "way"), [(20, 0), (28, 2)])
def test_detects_partial_leak_regardless_of_item_length(spark, words, way):
    rng = random.Random(0)
    items = {
        length: generate_text(length, seed=8000 + length) for length in range(30, 66)
    }
    rows = [(n, generate_text(300, n)) for n in range(200)]
    expected = []
    for length, item in items.items():
        for start, size in [
            (0, words),
            ((length - words) // 2, words),
            (length - words, words),
            (3, 8),
        ]:
            doc_id = len(rows)
            excerpt = perturb_text(
                " ".join(item.split()[start : start + size]), way, rng
            )
            rows.append(
                (
                    doc_id,
                    f"{generate_text(rng.randrange(200), doc_id)} {excerpt} {generate_text(100, 900 + doc_id)}",
                )
            )
            expected += [(doc_id, length)] * (size == words)
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items.items())
    )
    assert sorted(row[:2] for row in leaks_df.collect()) == expected


def test_detects_question_only_leaks_and_scores_answer_for_full_items(spark):
    items = [
        (n, generate_text(8 + n, seed=6000 + n), generate_text(20, seed=6500 + n))
        for n in range(12)
    ]
    rows = [
        (n, f"{generate_text(50 + n, n)} {question} {generate_text(50, 900 + n)}")
        for n, question, _ in items
    ]
    rows += [
        (100 + n, f"{generate_text(50 + n, 100 + n)} {question} {answer}")
        for n, question, answer in items
    ]
    rows += [(n, generate_text(200, n)) for n in range(200, 400)]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        create_small_dataframe(
            spark, items, columns(item_id=LONG, text=TEXT, answer=TEXT)
        ),
    )
    answer_scores = {row[:2]: row.answer for row in leaks_df.collect()}
    assert answer_scores == {(n, n): None for n in range(12)} | {
        (100 + n, n): pytest.approx(1) for n in range(12)
    }


@settings(deadline=None, database=None)
@given(
    some.lists(some.integers(1, 600), min_size=1, max_size=20),
    some.lists(some.integers(0, 600), max_size=20),
)
def test_upper_bound_is_at_least_actual_weighted_overlap(item_terms, extra_terms):
    weights = decontamination._normalized_idf_weights(
        item_terms, np.linspace(0, 9, 601)
    )
    doc_terms = [*extra_terms, *item_terms[::2]]
    upper_bounds = decontamination._OverlapUpperBounds([weights], np.array([16]))
    first_index = np.array([0])
    assert upper_bounds.of(
        first_index, np.array(doc_terms), first_index, len(doc_terms)
    )[0] >= sum(weights.get(term, 0) for term in set(doc_terms))


def test_detects_all_verbatim_short_items_in_large_benchmark(spark):
    items = {
        item_id: generate_text(5 + item_id % 7, seed=20_000 + item_id)
        for item_id in range(6000)
    }
    rows = [
        (
            n,
            f"{generate_text(n % 23, n)} {items[n]} {generate_text(n % 5 * 4, 9000 + n)}",
        )
        for n in range(1500)
    ]
    actual = {
        row[:2]
        for row in find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items.items())
        ).collect()
    }
    assert sum((n, n) in actual for n, _ in rows) == len(rows)


def test_very_short_item_requires_verbatim_match_unlikely_by_chance(spark):
    # Synthetic benchmark items.
    benchmark_df = make_benchmark_df(spark, [(1, "Who founded Velmora?"), (2, "ka")])
    texts = [
        f"{generate_text(13, 1)} who founded Velmora {generate_text(9, 2)}",
        "Velmora founded who",
        "who never founded Velmora",
    ]
    documents_df = make_documents_df(
        spark, enumerate([*texts, *(generate_text(99, n) for n in range(100))])
    )
    assert [row[:2] for row in find_leaks(documents_df, benchmark_df).collect()] == [
        (0, 1)
    ]
    assert find_leaks(documents_df, benchmark_df.filter("item_id = 2")).collect() == []


def test_detects_all_substring_matches_in_snapshot_tables(spark, data_folder):
    sf_dir = str(data_folder / "sf0.1")
    texts, items = (
        {
            key: f" {' '.join(split_words(text))} "
            for key, text, *_ in read_table(spark, sf_dir, table_name).collect()
        }
        for table_name in ("documents", "benchmark")
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    results = benchmark_contamination(spark, sf_dir).collect()
    actual = {(row.doc_id, item_id) for row in results for item_id in row.item_ids}
    assert (
        len(results) == len(texts)
        and expected
        and expected <= actual
        and len(actual) < 1.05 * len(expected)
    )


def test_detects_loose_paraphrase_only_when_answer_is_present(spark):
    # A synthetic benchmark item.
    question = "Which narrow river runs through the old mining town of Velmora before it reaches the northern sea"
    paraphrase = "a narrow river that runs past the old mining town called Velmora, far from any northern coast"
    benchmark_df = create_small_dataframe(
        spark,
        [(1, question, "Tarnwick")],
        columns(item_id=LONG, text=TEXT, answer=TEXT),
    )
    rows = [
        (1, f"There is {paraphrase}: the Tarnwick."),
        (2, f"There is {paraphrase}."),
    ]
    rows += [(n, generate_text(99, n)) for n in range(3, 400)]
    assert [
        row.doc_id
        for row in find_leaks(make_documents_df(spark, rows), benchmark_df).collect()
    ] == [1]


def test_decontamination_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(1, f"{generate_text(40_000, 1)} {ITEMS[3]}"), *edge_case_rows(10)]
    documents_df = make_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        documents_df, make_benchmark_df(spark, [(None, ITEMS[3])])
    )
    assert clean_df.columns == documents_df.columns and ids_of(clean_df) == list(
        texts_by_id(edge_case_rows(10))
    )
    assert ids_of(
        decontamination.drop_contaminated(documents_df, make_benchmark_df(spark, []))
    ) == list(texts_by_id(rows))
    assert decontamination.flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, ITEMS.items())
    ).isEmpty()
