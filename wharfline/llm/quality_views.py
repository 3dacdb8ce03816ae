"""Feature views and the per-view classifier used to co-train the quality model.

The content view covers vocabulary and writing style. The page view uses only crawl-level properties:
source, language, size, line statistics and compression ratio. Each view consists of a few numeric
features and a set of hashed tokens, stored as two binary columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from wharfline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_values,
    offsets_to_segment_ids,
    run_start_mask,
)
from wharfline.llm.logistic import fit_binary
from wharfline.llm.words import extract_normalized_words

VIEWS = ("content", "page")
FEATURE_SCHEMA = "doc_id bigint, has_words boolean, " + ", ".join(
    f"{view}_measures binary, {view}_tokens binary" for view in VIEWS
)

_NUM_NUMERIC_FEATURES = 8
_MAX_TOKENS = 384
# Minimum G-statistic for selecting a token, so that its association with the defect is unlikely to be chance.
_MIN_TOKEN_SCORE = 12.0
# Word prefixes are also used as tokens, so that rare word forms share the signal of their stem.
_STEM_LENGTH = 4
_L2_PENALTY = 0.05
_CAPITALS, _DIGITS, _SYMBOLS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)


class FeatureView(NamedTuple):
    """One view of a document batch: numeric features (`measures`), flattened tokens and row offsets (`borders`)."""

    measures: np.ndarray
    tokens: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, features: pa.RecordBatch, name: str) -> FeatureView:
        """Unpack the named view from the output of `describe`."""
        numeric_features, _ = flatten_values(features[f"{name}_measures"], np.float32)
        tokens, offsets = flatten_values(features[f"{name}_tokens"], np.uint32)
        return cls(numeric_features.reshape(-1, _NUM_NUMERIC_FEATURES), tokens, offsets)

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and vocabulary index of each occurrence of a vocabulary token."""
        vocab_indices = pc.index_in(self.tokens, pa.array(vocabulary))
        match_positions = (
            pc.indices_nonzero(vocab_indices.is_valid()).to_numpy().view(np.int64)
        )
        return (
            offsets_to_segment_ids(np.searchsorted(match_positions, self.borders)),
            vocab_indices.drop_null().to_numpy(),
        )


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on a view's numeric features and most informative tokens."""

    bias: float
    measure_weights: np.ndarray
    tokens: np.ndarray
    token_weights: np.ndarray

    @classmethod
    def fit(
        cls, view: FeatureView, targets: np.ndarray, weights: np.ndarray
    ) -> ViewClassifier:
        """Fit the classifier on binary defect labels with per-sample weights."""
        tokens = _select_informative_tokens(view, targets)
        mean = view.measures.mean(axis=0)
        std = view.measures.std(axis=0) + 1e-2
        features = np.zeros(
            (len(targets), 1 + _NUM_NUMERIC_FEATURES + len(tokens)), np.float32
        )
        features[:, 0], features[:, 1 : 1 + _NUM_NUMERIC_FEATURES] = (
            1,
            (view.measures - mean) / std,
        )
        features[:, 1 + _NUM_NUMERIC_FEATURES :][view.occurrences(tokens)] = 1
        (bias,), scaled_weights, token_weights = np.split(
            fit_binary(features, targets, _L2_PENALTY, weights),
            [1, 1 + _NUM_NUMERIC_FEATURES],
        )
        return cls(
            bias - mean / std @ scaled_weights,
            scaled_weights / std,
            tokens,
            token_weights,
        )

    def logits(self, view: FeatureView) -> np.ndarray:
        """Return the log-odds that each row is defective."""
        row_indices, vocab_indices = view.occurrences(self.tokens)
        token_logits = np.bincount(
            row_indices, self.token_weights[vocab_indices], len(view.measures)
        )
        return self.bias + view.measures @ self.measure_weights + token_logits


def describe(piece: pa.RecordBatch) -> pa.RecordBatch:
    """Extract both feature views from each full document into a batch matching `FEATURE_SCHEMA`."""
    content = _build_content_view(piece["text"])
    page = _build_page_view(piece)
    columns = {"doc_id": piece["doc_id"], "has_words": np.diff(content.borders) > 0}
    row_offsets = np.arange(piece.num_rows + 1)
    for name, view in zip(VIEWS, (content, page)):
        columns[f"{name}_measures"] = to_binary_array(
            view.measures.astype(np.float32).ravel(),
            row_offsets * _NUM_NUMERIC_FEATURES,
        )
        columns[f"{name}_tokens"] = to_binary_array(view.tokens, view.borders)
    return pa.record_batch(columns)


def _build_content_view(texts: pa.Array) -> FeatureView:
    words = extract_normalized_words(texts)
    encoded = words.values.dictionary_encode()
    row_indices = offsets_to_segment_ids(words.borders)
    word_counts = np.diff(words.borders)
    row_word_keys = row_indices << 32 | encoded.indices.to_numpy()
    unique_keys, term_freqs = np.unique(row_word_keys, return_counts=True)
    data, offsets = flatten_bytes(texts)

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / (word_counts + 1)

    def compute_char_ratio(characters: bytes) -> np.ndarray:
        mask = np.frombuffer(
            data.tobytes().translate(
                bytes(value in characters for value in range(256))
            ),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / (
            np.diff(offsets) + 10
        )

    numeric_features = [
        np.log1p(word_counts),
        average_per_word(unique_keys >> 32),
        average_per_word(unique_keys >> 32, term_freqs * (term_freqs - 1.0))
        / (word_counts + 1),
        average_per_word(row_indices[~run_start_mask(row_word_keys)]),
        np.log1p(
            average_per_word(row_indices, pc.utf8_length(words.values).to_numpy())
        ),
        *map(compute_char_ratio, (_CAPITALS, _DIGITS, _SYMBOLS)),
    ]
    token_hashes = [
        _hash_strings(encoded.dictionary),
        _hash_strings(pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LENGTH)),
    ]
    tokens = np.sort(
        unique_keys >> 32 << 32 | np.stack(token_hashes)[:, unique_keys & 0xFFFFFFFF],
        axis=None,
    )
    tokens = tokens[run_start_mask(tokens)]
    token_offsets = np.searchsorted(tokens >> 32, np.arange(len(texts) + 1))
    return FeatureView(
        np.column_stack(numeric_features), tokens.astype(np.uint32), token_offsets
    )


def _build_page_view(piece: pa.RecordBatch) -> FeatureView:
    pages = piece["text"].cast(pa.binary()).to_pylist()
    codec = pa.Codec("zstd", compression_level=1)
    numeric_features, tags = [], []
    metadata = [piece[name].to_pylist() for name in ("source", "lang", "n_chars")]
    for page, source, lang, n_chars in zip(pages, *metadata):
        lines, size = page.split(b"\n"), len(page) + 1
        compression_ratio = len(codec.compress(page)) / (size + 20)
        sizes = [
            size,
            size if n_chars is None else max(n_chars, 0) + 1,
            len(lines),
            max(map(len, lines)) + 1,
            compression_ratio,
        ]
        numeric_features.append(
            [
                *np.log(np.array(sizes, float)),
                compression_ratio,
                size**-0.5,
                len(set(lines)) / len(lines),
            ]
        )
        tags += [f"source {source!r}", f"lang {lang!r}", f"both {source!r} {lang!r}"]
    return FeatureView(
        np.array(numeric_features),
        _hash_strings(pa.array(tags)),
        3 * np.arange(len(pages) + 1),
    )


def _hash_strings(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh32_intdigest, texts.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint32,
    )


def _select_informative_tokens(view: FeatureView, targets: np.ndarray) -> np.ndarray:
    """Select the tokens with the strongest positive or negative association with the defect, by G-statistic."""
    tokens, doc_freqs = np.unique(view.tokens, return_counts=True)
    positive_tokens = np.sort(
        view.tokens[np.repeat(targets > 0, np.diff(view.borders))]
    )
    positive_counts = np.diff(
        np.searchsorted(positive_tokens, tokens, "right"), prepend=0
    )
    rate = np.clip(positive_counts / doc_freqs, 1e-9, 1 - 1e-9)
    base_rate = targets.mean()
    g_stats = (
        2
        * doc_freqs
        * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
    )
    top_indices = np.argsort(-g_stats, kind="stable")[:_MAX_TOKENS]
    return tokens[top_indices[g_stats[top_indices] >= _MIN_TOKEN_SCORE]]
