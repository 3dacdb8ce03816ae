"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wharfline.llm.arrays import to_binary_array, counts_to_offsets, flatten_bytes

# Lookup tables that flag which byte values are part of a word.
_NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
_WORD_BYTE_MASK = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


class Words(NamedTuple):
    """Flattened words of a text batch. The words of text `i` are `values[borders[i]:borders[i + 1]]`."""

    values: pa.StringArray
    borders: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace, without normalization."""
    return _split_by_byte_mask(texts, _NOT_SPACE)


def extract_normalized_words(texts: pa.Array) -> Words:
    """Extract lowercased alphanumeric words from each text."""
    return _split_by_byte_mask(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _WORD_BYTE_MASK,
    )


def _split_by_byte_mask(texts: pa.Array, byte_mask: bytes) -> Words:
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(byte_mask), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    values = to_binary_array(
        data[is_word_byte], counts_to_offsets(inclusive_ends + 1 - starts)
    )
    return Words(values.view(pa.string()), np.searchsorted(starts, text_offsets))
