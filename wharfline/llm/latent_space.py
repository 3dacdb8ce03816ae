"""Latent semantic analysis: a randomised SVD of the TF-IDF matrix of all passages of a corpus.

The matrix A has one row per passage and is never materialised. Each pass over the corpus multiplies a
tall-and-skinny matrix by A^T A: tasks compute partial products for their own passages, and Spark sums them.
The first pass turns a random matrix into a basis for the leading right singular vectors, and the second finds
them within that basis (Halko, Martinsson and Tropp, 2011). Only matrices with one row per term are broadcast
or collected.

Texts are passed as `terms`: binary arrays of `TERM_DTYPE` ids, with zero for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate
from wharfline.llm.arrays import (
    counts_to_offsets,
    flatten_values,
    concat_ranges,
    run_start_mask,
)
from wharfline.llm.tasks import (
    Batches,
    BroadcastModel,
    map_arrow_batches,
    split_batches,
)

TERM_DTYPE = np.dtype("<u4")
BATCH_BYTES = 1 << 20

_PASSAGE_WORDS = 32
_OVERSAMPLING = 8
# Terms that occur in more than this fraction of passages are down-weighted. Otherwise they would dominate the
# latent space and make all texts in the same language look similar.
_COMMON_TERM_FRACTION = 0.001
_CACHE_BLOCK_ROWS = 512


class LatentSpace(NamedTuple):
    """A fitted LSA model: each term's inverse document frequency, weight in A, and latent vector."""

    idf: np.ndarray
    weights: np.ndarray
    term_vectors: np.ndarray
    passages: float

    def chance_copies(self, terms: list[int]) -> float:
        """Estimate how often this term sequence would occur in the corpus if word order were random."""
        return (
            self.passages
            * _PASSAGE_WORDS
            * np.prod(np.exp(-self.idf[terms]) / _PASSAGE_WORDS, dtype=float)
        )


def fit_latent_space(
    corpus: DataFrame, focus: pa.Array, vocabulary_size: int, rank: int
) -> LatentSpace:
    """Fit a latent space on all corpus passages and the `focus` texts.

    The focus texts are up-weighted so that their total weight matches that of the corpus. Otherwise a low-rank
    space would lose the rare words that distinguish them.
    """
    size = vocabulary_size + 1
    focus_passages = _split_passages(focus)
    frequencies = _sum_over_passages(
        corpus, partial(_document_frequencies, size), (size, 1)
    )[:, 0]
    focus_weight = max(frequencies[0] / len(focus_passages), 1)
    frequencies += _document_frequencies(size, focus_passages)[:, 0]
    idf = np.log((frequencies[0] + 1) / np.maximum(frequencies, 1)).astype(np.float32)
    idf[0] = 0
    weights = idf * np.sqrt(np.minimum(_COMMON_TERM_FRACTION * np.exp(idf), 1))

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        product = partial(
            _gram_product, weights, (weights[:, None] * matrix).astype(np.float32)
        )
        return _sum_over_passages(
            corpus, product, matrix.shape
        ) + focus_weight * product(focus_passages)

    random_matrix = np.random.default_rng(0).standard_normal(
        (size, min(rank + _OVERSAMPLING, size))
    )
    basis, _ = np.linalg.qr(multiply_by_gram(random_matrix))
    _, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    term_vectors = (
        weights[:, None] * (basis @ eigenvectors[:, ::-1][:, :rank])
    ).astype(np.float32)
    return LatentSpace(idf, weights, term_vectors, frequencies[0])


def to_padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment into rows of `width`, zero-padding the last. Return the rows and per-segment row offsets."""
    row_offsets = counts_to_offsets(-(-np.diff(offsets) // width))
    padded = np.zeros(row_offsets[-1] * width, np.int64)
    padded[concat_ranges(row_offsets[:-1] * width, np.diff(offsets))] = values
    return padded.reshape(-1, width), row_offsets


def sum_vectors_by_row(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of `indices`."""
    sums = np.zeros((len(indices), vectors.shape[1]), vectors.dtype)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        block_sums = sums[start : start + _CACHE_BLOCK_ROWS]
        for column in indices[start : start + _CACHE_BLOCK_ROWS].T:
            block_sums += vectors.take(column, axis=0)
    return sums


def _split_passages(terms: pa.Array) -> np.ndarray:
    return to_padded_rows(*flatten_values(terms, TERM_DTYPE), _PASSAGE_WORDS)[0]


def _term_frequencies(
    passages: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term-frequency matrix in COO format: passage indices, term ids and counts."""
    sorted_terms = np.sort(passages, axis=1).ravel()
    is_run_start = run_start_mask(sorted_terms)
    is_run_start[::_PASSAGE_WORDS] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        run_starts // _PASSAGE_WORDS,
        sorted_terms[run_starts],
        np.diff(run_starts, append=len(sorted_terms)),
    )


def _document_frequencies(size: int, passages: np.ndarray) -> np.ndarray:
    """Count the passages containing each term, as a column vector. Row zero holds the total passage count."""
    counts = np.bincount(_term_frequencies(passages)[1], minlength=size)
    counts[0] = len(passages)
    return counts[:, None]


def _gram_product(
    weights: np.ndarray, weighted: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Compute A^T A X for the passages' L2-normalised TF-IDF rows A. `weighted` is X with rows scaled by `weights`."""
    rows, terms, counts = _term_frequencies(passages)
    squared_norms = np.bincount(rows, (counts * weights[terms]) ** 2, len(passages))
    # Row zero stays all zeros because `to_padded_rows` pads with index zero.
    projected = np.zeros((len(passages) + 1, weighted.shape[1]), np.float32)
    projected[1:] = (
        sum_vectors_by_row(weighted, passages)
        / np.maximum(squared_norms, 1e-12).astype(np.float32)[:, None]
    )
    positions = np.flatnonzero(passages)
    postings = np.sort(
        passages.ravel()[positions] << 32 | positions // _PASSAGE_WORDS + 1
    )
    run_starts = np.flatnonzero(run_start_mask(postings >> 32))
    blocks, block_offsets = to_padded_rows(
        postings & 0xFFFFFFFF, np.append(run_starts, len(postings)), 16
    )
    product = np.zeros_like(weighted)
    product[postings[run_starts] >> 32] = np.add.reduceat(
        sum_vectors_by_row(projected, blocks), block_offsets[:-1]
    )
    return weights[:, None] * product


def _sum_over_passages(
    corpus: DataFrame,
    function: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply a function to all passages in batches and sum the results, which have one row per term."""
    broadcast_fn = BroadcastModel(corpus.sparkSession, function)
    names = [f"sum_{column}" for column in range(shape[1])]

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in split_batches(batches, "terms", BATCH_BYTES):
            total += broadcast_fn.value(_split_passages(batch["terms"]))
        (terms,) = np.nonzero(total.any(axis=1))
        yield pa.record_batch(
            [terms, *total[terms].T.astype(np.float32)], ["term", *names]
        )

    partial_sums = map_arrow_batches(
        corpus.select("terms"),
        sum_partition,
        ", ".join(["term bigint", *map("{} float".format, names)]),
    )
    sums = aggregate(
        partial_sums, ["term"], sums=f"array({', '.join(map('sum({})'.format, names))})"
    ).toArrow()
    total = np.zeros(shape)
    total[sums["term"].to_numpy()] = (
        sums["sums"].combine_chunks().flatten().to_numpy().reshape(-1, shape[1])
    )
    return total
