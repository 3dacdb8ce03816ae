"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wharfline.model import LONG, TEXT, columns
from wharfline.runtime import create_small_dataframe

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "vu",
    "ñe",
    "thé",
    "bra",
    "dil",
    "op",
    "zu",
    "we",
    "ix",
]
_WORDS = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in ["", *_SYLLABLES]
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_WORDS))]
# Names that collide with the operators' intermediate and output columns.
_CONFLICTING_COLUMNS = [
    "bucket",
    "row",
    "count",
    "start",
    "word",
    "sha256",
    "fingerprint",
    "keep",
    "ids",
    "_0",
    "_1",
    "TEXT",
]

Row = tuple[int | None, str | None]


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS, _WEIGHTS, k=num_words)
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to exercise name collisions."""
    documents_df = create_small_dataframe(
        spark, rows, columns(doc_id=LONG, text=TEXT)
    ).repartition(3)
    return documents_df.select(
        "*", *[lit("extra").alias(name) for name in _CONFLICTING_COLUMNS]
    )


def edge_case_rows(first_id: int) -> list[Row]:
    """Return rows covering null, empty, blank and very long texts, a null id, a duplicate row and an id with two texts."""
    texts = [None, "", " \t\n", "é", "😀 \x00 ß", generate_text(30_000, seed=-1)]
    duplicate_id = first_id + len(texts)
    conflicting_id = first_id + len(texts) + 1
    return [
        *enumerate(texts, first_id),
        (None, "nobody's text"),
        (duplicate_id, "said twice"),
        (duplicate_id, "said twice"),
        (conflicting_id, "first version"),
        (conflicting_id, "second version"),
        (-5, "below zero"),
    ]


def texts_by_id(rows: Iterable[Row]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def ids_of(documents_df: DataFrame) -> list[int | None]:
    """Collect all document ids in ascending order, nulls first."""
    return sorted(
        (row[0] for row in documents_df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )
