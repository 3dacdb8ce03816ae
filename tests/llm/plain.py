"""Naive reference implementations used to verify the production operators."""

from __future__ import annotations

import re
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from wharfline.llm.tokenizing import tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def reference_substring_dedup(texts: dict[int, str], min_bytes: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return results


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card_number(candidate: str) -> bool:
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in extract_digits(candidate)[-2::-2]
        ]
        return (
            16 <= len(extract_digits(candidate)) <= 19
            and (sum(doubled) + sum(extract_digits(candidate)[::-2])) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@cache
def tokenizer(name: str = WORD_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def ids_of_text(text: str, name: str = WORD_TOKENIZER, end_id: int = 1) -> list[int]:
    return [*tokenizer(name).encode(text, add_special_tokens=False).ids, end_id]
