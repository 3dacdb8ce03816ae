"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wharfline.llm.arrays import flatten_values
from wharfline.llm.tasks import BroadcastModel
from wharfline.llm.words import split_on_whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 28 << 20

# Pipeline config for a tokenizer that lowercases, drops whitespace and processes each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# This pipeline maps Latin-1 letters individually, and splits words made of them only before trailing punctuation.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;?'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]*[{re.escape(_TRAILING_PUNCTUATION)}]*$"


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    Supports any tokenizer. Those that allow per-word caching are several times faster, since most words repeat.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = (
            _WordCache(self._tokenizer)
            if _supports_per_word_encoding(json.loads(tokenizer_json))
            else None
        )
        self._end_id = end_id
        self.greatest_id = max(end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memory is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids, offsets = flatten_values(
                pa.array(
                    [_pack_ids(encoding.ids) for encoding in encodings], pa.binary()
                ),
                TOKEN_ID_DTYPE,
            )
        else:
            words = split_on_whitespace(texts)
            dict_encoded = words.values.dictionary_encode()
            ids, word_offsets = flatten_values(
                self._memory.ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
                TOKEN_ID_DTYPE,
            )
            offsets = word_offsets[words.borders]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _WordCache:
    """Size-bounded cache mapping words to packed token ids, backed by two Arrow arrays."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )[0][0]
            for letter in _LETTERS
        }

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word. `Word`, `word` and `word.` share a cache entry."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.utf8_rtrim(words, _TRAILING_PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        dict_encoded = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        self._make_room()
        query_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[query_indices.drop_null()] = pc.indices_nonzero(
            query_indices.is_valid()
        )
        cache_misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._encode(cache_misses), pa.binary())]
        )
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> Iterator[bytes]:
        """Encode each word, passing plain letters and punctuation directly to the tokenizer's model."""
        tokenize = self._tokenizer.model.tokenize
        for word, is_plain in zip(
            words.to_pylist(),
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_pylist(),
        ):
            if is_plain:
                yield _pack_ids(
                    [token.id for token in tokenize(word.translate(self._spelling))]
                )
            else:
                yield _pack_ids(
                    self._tokenizer.encode(word, add_special_tokens=False).ids
                )

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits; words seen first tend to be the most frequent."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            num_retained = len(self._words) * 7 // 8
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )


def tokenizer_path(name: str) -> str:
    """Return the path to `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> BroadcastModel[Encoder]:
    """Broadcast an encoder so executors do not need access to the tokenizer file."""
    return BroadcastModel(
        spark, Encoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _supports_per_word_encoding(config: dict) -> bool:
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        config.get("normalizer")
        == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and all(
            token.split() == [token] and not re.match(_PLAIN_WORD_PATTERN, token)
            for token in added_tokens
        )
    )
