"""Exact deduplication with a two-pass Bloom filter, implemented entirely in SQL expressions.

The first pass inserts every text's hash into a blocked Bloom filter, where each hash sets a few bits
of one 64-bit word. A hash whose bits were all set more than once is a candidate duplicate and is added
to a second, much smaller filter. The second pass broadcasts that filter and probes it with every row.
Only the matching rows are shuffled and compared by SHA-256; all others skip the shuffle.

The first filter is a DataFrame of words and grows with the corpus. The second is folded to at most
`filter_words` words, which bounds the broadcast size. As it saturates, false positives cause more
unique rows to be shuffled, but the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wharfline.functions.sql import aggregate
from wharfline.llm.corpus import rename_by_position, select_texts
from wharfline.operators.keys import join_skewed
from wharfline.runtime import materialize_with_size_stats

# Sized for 25 million distinct duplicated texts at a false positive rate of about 2%.
BLOOM_FILTER_WORDS = 1 << 22
_HASHES_PER_WORD = 2
_BITS_PER_HASH = 5

_HASH_EXPR = "xxhash64(sha256)"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(xxhash64({bit}, sha256) & 63))" for bit in range(_BITS_PER_HASH)
)


def find_exact_duplicates(
    documents: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts must match exactly; null text is treated as empty. The highest id in each duplicate group is
    kept, with null ids ranked lowest. Repeated rows each count towards `group_size` and get the same
    result. Empty input gives empty output.
    """
    digests = _compute_digests(documents)
    unique, candidates = _split_by_bloom_filter(digests, digests, filter_words)
    groups = aggregate(
        candidates, ["sha256"], keep_id="max(doc_id)", group_size="count(*)"
    )
    rows = join_skewed(candidates, groups, ["sha256"]).unionByName(
        unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    )
    return rows.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return exactly one full row per distinct text, choosing the same id as `find_exact_duplicates`."""
    renamed, column_map = rename_by_position(documents)
    rows = renamed.selectExpr(
        "struct(*) AS row", f"{_sha256(column_map['text'])} AS sha256"
    )
    unique, candidates = _split_by_bloom_filter(
        rows, _compute_digests(documents), filter_words
    )
    deduplicated = aggregate(
        candidates,
        ["sha256"],
        row=f"max_by(row, struct(row.{column_map['doc_id']}, xxhash64(to_json(row))))",
    )
    return unique.unionByName(deduplicated).select("row.*").toDF(*documents.columns)


def _sha256(text_col: str) -> str:
    return f"unhex(sha2(coalesce(string({text_col}), ''), 256))"


def _compute_digests(documents: DataFrame) -> DataFrame:
    return materialize_with_size_stats(
        select_texts(documents).selectExpr("doc_id", f"{_sha256('text')} AS sha256")
    )


def _split_by_bloom_filter(
    rows: DataFrame, digests: DataFrame, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `sha256` is guaranteed unique in `digests`, and candidate duplicates."""
    num_words = digests.count() // _HASHES_PER_WORD + 1
    duplicate_filter = materialize_with_size_stats(
        _build_duplicate_filter(digests, num_words, filter_words)
    )
    probed = rows.join(
        broadcast(duplicate_filter),
        expr(f"pmod({_HASH_EXPR}, {num_words}) % {filter_words} = word"),
        "left",
    )
    is_candidate = expr(f"({_BIT_MASK_EXPR}) & ~coalesce(bits, 0L) = 0")
    return probed.filter(~is_candidate).select(rows.columns), probed.filter(
        is_candidate
    ).select(rows.columns)


def _build_duplicate_filter(
    digests: DataFrame, num_words: int, filter_words: int
) -> DataFrame:
    """Build the second Bloom filter, with one row for each `word` that has any `bits` set.

    Identical entries are combined map-side, so even a text with a billion duplicates shuffles one row per task.
    """
    entries = aggregate(
        digests,
        [f"pmod({_HASH_EXPR}, {num_words}) AS word", f"{_BIT_MASK_EXPR} AS mask"],
        again="count(*) > 1",
    )
    first_filter = aggregate(
        entries, ["word"], entries="collect_list(struct(mask, again))"
    ).selectExpr(
        "word",
        "entries.mask AS masks",
        """aggregate(
            entries,
            named_struct('once', 0L, 'twice', 0L),
            (seen, entry) -> named_struct(
                'once', seen.once | entry.mask,
                'twice', seen.twice | if(entry.again, entry.mask, seen.once & entry.mask))
        ).twice AS twice""",
    )
    candidate_masks = first_filter.selectExpr(
        "word", "twice", "explode(masks) AS mask"
    ).filter("mask & ~twice = 0")
    return aggregate(
        candidate_masks, [f"word % {filter_words} AS word"], bits="bit_or(mask)"
    )
