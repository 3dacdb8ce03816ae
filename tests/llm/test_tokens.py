"""Tests that encoding, packing and the token store reproduce the tokenizer's output exactly."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark import TaskContext

from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.llm.plain import BYTE_TOKENIZER, WORD_TOKENIZER, ids_of_text, tokenizer
from tests.support.sessions import settings as spark_settings
from wharfline.llm import packing, tokenizing
from wharfline.llm.perfect_hash import find_pilots, lookup_slots
from wharfline.llm.token_store import TokenStore, write_store
from wharfline.llm.tokenizing import Encoder, tokenizer_path
from wharfline.model import LONG, columns
from wharfline.runtime import create_small_dataframe
from wharfline.sources import storage

FRAGMENTS = [*" \t\n\x0b\x1c\x85\xa0'sAΣİé日1.!😀\x00", "'ll", "<|endoftext|>", "word"]
ROWS = [
    *((3 * i, generate_text(i**2 % 311, i)) for i in range(200)),
    *edge_case_rows(1000),
]


@cache
def encoder(tokenizer_name: str) -> Encoder:
    return Encoder(tokenizer(tokenizer_name).to_str(), end_id=1)


def encode_texts(texts: list[str], tokenizer_name: str) -> list[list[int]]:
    ids, offsets = encoder(tokenizer_name).encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=200, deadline=None, database=None)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS)).map("".join) | some.text(), max_size=5
    )
)
def test_word_cache_preserves_token_ids(name, texts):
    assert encode_texts(texts, name) == [ids_of_text(text, name) for text in texts]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    for seed in range(5):
        assert encode_texts([generate_text(300, seed)], WORD_TOKENIZER) == [
            ids_of_text(generate_text(300, seed))
        ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    some.integers(1, 70).flatmap(
        lambda size: some.tuples(some.just(size), some.lists(some.integers(1, size)))
    )
)
def test_best_fit_selects_tightest_bin(case):
    capacity, lengths = case
    free_space = []
    for length, (bin_index, offset) in zip(
        lengths, packing.best_fit(lengths, capacity)
    ):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == min(space for space in free_space if space >= length)
            == capacity - offset
        )
        free_space[bin_index] -= length


@pytest.mark.parametrize("pieces_per_shard", [200, packing.CHUNKS_PER_SHARD])
def test_sequences_are_densely_packed_and_contain_each_document_once(
    spark, pieces_per_shard
):
    chunks_df = packing.chunk_documents(
        make_documents_df(spark, ROWS),
        tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        capacity=256,
    )
    packed_df = packing.pack_chunks(chunks_df, 256, pieces_per_shard)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    rebuilt = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == 256 * row.piece == len(rebuilt[row.doc_id])
        rebuilt[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert rebuilt == {
        doc_id: ids_of_text(text) for doc_id, text in texts_by_id(ROWS).items()
    }
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 256 and sum(sizes) == sum(
        map(len, rebuilt.values())
    ) > 0.98 * 256 * len(sizes)


def test_packs_duplicate_and_null_chunks_without_overlap(spark):
    input_rows = [*[(1, 0, 6)] * 3, *[(None, None, 4)] * 3, (2, 0, None)]
    chunks_df = create_small_dataframe(
        spark, input_rows, columns(doc_id=LONG, piece=LONG, length=LONG)
    ).repartition(3)
    chunks_df = chunks_df.selectExpr(
        "*", "'x' AS row", "'x' AS bucket", "'y' AS bucket", "'x' AS LENGTH"
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "'stale' AS offset"), capacity=10
    )
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    rows = packed_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(input_rows)
    placements = sorted(
        (row.sequence_id, row.offset, row.length) for row in rows if row.length
    )
    assert placements == [
        (sequence_id, *span) for sequence_id in range(3) for span in ((0, 6), (6, 4))
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 50_000])
def test_hash_function_is_perfect_and_minimal(size):
    for keys in (
        np.arange(size),
        np.array(
            random.Random(size).sample(range(-(2**62), 2**62 - 1), size), np.int64
        ),
    ):
        assert sorted(lookup_slots(keys, find_pilots(keys), size)) == list(range(size))


def test_store_preserves_token_order_and_supports_lookup_by_doc_id(spark, tmp_path):
    expected = {doc_id: ids_of_text(text) for doc_id, text in texts_by_id(ROWS).items()}
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_store(
            make_documents_df(spark, ROWS),
            str(tmp_path),
            tokenizer_path(WORD_TOKENIZER),
            end_id=1,
            keys_per_part=2,
        )
    shards = sorted(tmp_path.glob("tokens-*"))
    payload = np.frombuffer(
        b"".join(shard.read_bytes() for shard in shards), "<u2"
    ).tolist()
    assert len(shards) > 1 and payload == [
        token for ids in expected.values() for token in ids
    ]

    store = TokenStore.open(str(tmp_path))
    assert {
        key: ids.tolist()
        for key in range(-10, 1100)
        if (ids := store.get(key)) is not None
    } == expected
    keys = [None, 6, *range(-10, 1100, 2)]
    fetched = store.fetch(
        make_documents_df(spark, [(key, None) for key in keys])
    ).collect()
    assert sorted(row.doc_id for row in fetched) == sorted(expected.keys() & keys)
    for row in fetched:
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == payload[row.start :][: row.n_tokens]
            == expected[row.doc_id]
        )
    with pytest.raises(FileExistsError):
        write_store(
            make_documents_df(spark, ROWS),
            str(tmp_path),
            tokenizer_path(WORD_TOKENIZER),
            end_id=1,
        )


def test_store_is_idempotent_under_task_retries(spark, tmp_path, monkeypatch):
    def map_and_fail_first_attempt(df, function, schema):
        def run(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("The executor is lost.")

        return map_in_arrow(df, run, schema)

    documents_df = make_documents_df(spark, ROWS[:50])
    map_in_arrow = type(documents_df).mapInArrow
    monkeypatch.setattr(type(documents_df), "mapInArrow", map_and_fail_first_attempt)
    fetched_df = write_store(
        documents_df, str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id=1
    ).fetch(documents_df)
    stored = sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in fetched_df.collect()
    )
    assert stored == [(doc_id, ids_of_text(text)) for doc_id, text in ROWS[:50]]


def test_store_path_without_scheme_uses_default_filesystem(spark, monkeypatch):
    def raise_connection_error(uri: str) -> None:
        raise ConnectionError(uri)

    monkeypatch.setattr(storage, "connect", raise_connection_error)
    with spark_settings(spark, {"fs.defaultFS": "hdfs://name:8020"}):
        with pytest.raises(ConnectionError, match="^hdfs://name:8020/tokens$"):
            write_store(
                make_documents_df(spark, []),
                "/tokens",
                tokenizer_path(WORD_TOKENIZER),
                end_id=1,
            )
        with pytest.raises(ConnectionError, match="^hdfs://name:8020/tokens/"):
            TokenStore.open("/tokens")


def test_token_ids_above_uint16_are_not_truncated(spark, tmp_path):
    store = write_store(
        make_documents_df(spark, [(4, None)]),
        str(tmp_path),
        tokenizer_path(WORD_TOKENIZER),
        end_id=70_000,
    )
    assert store.get(4).tolist() == [70_000]


def test_empty_input_produces_no_chunks_and_empty_store(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    assert packing.pack_chunks(
        packing.chunk_documents(empty_df, tokenizer_file, end_id=0)
    ).isEmpty()
    store = write_store(empty_df, str(tmp_path), tokenizer_file, end_id=1)
    assert (
        store.get(0) is None
        and store.fetch(make_documents_df(spark, [(0, None)])).isEmpty()
    )
