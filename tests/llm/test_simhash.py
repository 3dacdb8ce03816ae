"""Tests that SimHash groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    ids_of,
    edge_case_rows,
    generate_text,
)
from tests.llm.plain import reference_connected_components, reference_simhash
from wharfline.llm import simhash
from wharfline.model import LONG, columns
from wharfline.runtime import create_small_dataframe

ALL_BITS = (1 << 64) - 1


def make_rows() -> list:
    """Build rows with chains of incrementally edited texts, exact duplicates and edge cases."""
    rng = random.Random(1)
    texts = ["One", "ONE\ttwo", "É é\xa0x\x0by\x1cz"]
    for seed in range(6):
        words = generate_text(400, seed).split(" ")
        for _ in range(12):
            words[rng.randrange(len(words))] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(1000)]


def test_groups_match_pairwise_comparison(spark):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in texts_by_id(make_rows()).items()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    group_ids = reference_connected_components(fingerprints, similar_pairs)
    assert len(set(group_ids.values())) < len(set(fingerprints.values()))
    documents_df = make_documents_df(spark, make_rows())
    actual = [
        (doc_id, fingerprint & ALL_BITS, group_id)
        for doc_id, fingerprint, group_id in simhash.find_near_duplicates(
            documents_df
        ).collect()
    ]
    assert sorted(actual) == [
        (doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in fingerprints
    ]
    deduped_df = simhash.drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns and ids_of(deduped_df) == sorted(
        set(group_ids.values())
    )


@pytest.mark.parametrize("distance", range(6))
def test_links_fingerprints_within_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), {0, -1, 7, -8}
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        neighbour = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.choice([0, 0, 1]))
        )
        fingerprints |= {fingerprint - (1 << 63), neighbour - (1 << 63)}
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= distance
    ]
    edges_df = simhash.link_similar_fingerprints(
        create_small_dataframe(spark, zip(fingerprints), columns(fingerprint=LONG)),
        distance,
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
