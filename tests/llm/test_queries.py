"""Tests that queries over stored tables match the reference implementations used in the operator tests."""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import texts_by_id
from tests.llm.plain import (
    ids_of_text,
    reference_connected_components,
    reference_pii_spans,
    reference_substring_dedup,
    reference_simhash,
)
from tests.support.comparing import assert_same_rows, connect_duckdb, sorted_rows
from wharfline.llm import queries


@pytest.fixture(scope="module")
def folder(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return texts_by_id(
        connect_duckdb(folder).sql("SELECT doc_id, text FROM documents").fetchall()
    )


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4"))


def test_repeated_passages(spark, folder, texts):
    assert sorted_rows(queries.repeated_passages(spark, folder)) == [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_substring_dedup(texts, 100)
    ]


def test_declared_licences(spark, folder, texts):
    phrases = {
        "MIT": "mit license",
        "Apache": "apache license",
        "GPL": "gnu general public license",
        "CC-BY-NC": "cc by-nc",
        "proprietary": "all rights reserved",
    }
    expected = {
        doc_id: [name for name in sorted(phrases) if phrases[name] in text.lower()]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.declared_licences(spark, folder)
            .select("doc_id", "licences")
            .collect()
        )
        == expected
    )


def test_stored_token_ids(spark, folder, texts):
    ids = list(map(ids_of_text, texts.values()))
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted_rows(queries.stored_token_ids(spark, folder)) == list(expected)


def test_near_duplicate_groups(spark, folder, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert sorted_rows(queries.near_duplicate_groups(spark, folder)) == expected


def test_personal_data_spans(spark, folder, texts):
    actual = sorted_rows(queries.personal_data_spans(spark, folder))
    assert [row[0] for row in actual] == list(texts)
    for (_, *counts, digest, spans), text in zip(actual, texts.values()):
        base_spans = ["{}:{}:{}".format(*span) for span in reference_pii_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(
            ",".join(base_spans).encode()
        ).hexdigest() and spans.startswith(",".join(base_spans))
        assert not spans or any(map(str.isdigit, text))


def test_packed_chunks(spark, folder, texts):
    expected = [
        (doc_id, start // 2048, start, len(chunk), checksum(chunk))
        for doc_id, ids in zip(
            texts, (ids_of_text(text, end_id=0) for text in texts.values())
        )
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    actual = sorted_rows(queries.packed_chunks(spark, folder))
    sequence_lengths = {}
    assert [row[:5] for row in actual] == expected
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert (
            offset == sequence_lengths.get(sequence_id, 0) and offset + length <= 2048
        )
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048


def test_exact_duplicate_groups(spark, folder):
    expected = connect_duckdb(folder).sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicate_groups(spark, folder).toArrow(), expected)
