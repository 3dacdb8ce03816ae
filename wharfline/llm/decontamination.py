"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Encode texts as sequences of term ids. The vocabulary comes from the benchmark, since no other word can
   make a passage more similar to an item.
2. Fit a latent space with a randomised SVD of the TF-IDF matrix of all passages (`latent_space`).
3. Slide windows of roughly an item's length over every document. A window with high cosine similarity to
   the item in the latent space is a candidate. This ignores word order and tolerates word substitutions.
   Short items are also compared with exact-length windows at every word, so context cannot dilute a match.
4. Verify each candidate by its longest common subsequence (LCS) with the item. Either most of the item
   must appear in order, or a substantial part of it must appear in order along with its answer.

Partial quotes also count as leaks, so item excerpts and questions without their answers are searched too.
The items are the queries and are broadcast to the executors in blocks of bounded size. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from wharfline.functions.sql import aggregate
from wharfline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_values,
    offsets_to_segment_ids,
)
from wharfline.llm.corpus import (
    deduplicate_by_id,
    select_and_cast,
    select_texts,
    exclude_ids,
)
from wharfline.llm.latent_space import (
    BATCH_BYTES,
    TERM_DTYPE,
    LatentSpace,
    fit_latent_space,
    to_padded_rows,
    sum_vectors_by_row,
)
from wharfline.llm.tasks import BroadcastModel, map_chunks
from wharfline.llm.words import extract_normalized_words
from wharfline.model import LONG, columns
from wharfline.runtime import (
    materialize_with_size_stats,
    create_small_dataframe,
    union_all,
)

LEAK_SCHEMA = columns(
    doc_id=LONG,
    item_id=LONG,
    cosine=DoubleType(),
    in_order=DoubleType(),
    answer=DoubleType(),
)

_STRIDE_WORDS = 8
_SHORT_ITEM_WORDS = 12
_WINDOWS_PER_BATCH = 2048
_ITEMS_PER_BATCH = 256
_WORDS_PER_BATCH = 1 << 16
_SLOTS_PER_WORD = 16

# The window size in words, then each candidate's cosine similarity, window start offset and item index.
_Candidates = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RetrievalConfig:
    """Leak search settings. Word overlap weights distinct words by IDF; LCS ratios use unweighted word counts.

    Attributes:
        rank: The number of latent dimensions.
        min_cosine: The minimum latent cosine similarity for a window to be a candidate.
        min_words_share: The minimum word overlap with the item, in any order, required for any leak.
        verbatim_share: The minimum LCS ratio for a candidate to count as a verbatim leak.
        paraphrase_share: The minimum LCS ratio for a candidate that also contains the answer.
        answer_share: The minimum word overlap with the answer for it to count as present.
        min_item_words: Shorter items and questions need an exact match, and are skipped if likely to occur by chance.
        max_chance_copies: The expected number of chance occurrences in the corpus above which a short item is skipped.
        excerpt_words: The length of the excerpts that longer items are split into, with 50% overlap.
        block_bytes: The approximate size of each benchmark block that is collected and broadcast.
    """

    rank: int = 96
    min_cosine: float = 0.55
    min_words_share: float = 0.5
    verbatim_share: float = 0.7
    paraphrase_share: float = 0.35
    answer_share: float = 0.6
    min_item_words: int = 5
    excerpt_words: int = 16
    block_bytes: int = 4 << 20
    max_chance_copies: float = 0.001


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one `LEAK_SCHEMA` row for each benchmark item found in each document.

    The benchmark has `item_id`, `text` and an optional `answer`, which defaults to the last quarter of the
    text. Matching ignores case and punctuation. Null and empty texts match nothing, duplicate items count
    once, and an item without an id is reported with a null `item_id`. Documents with a null id are dropped,
    and the rest are deduplicated (`deduplicate_by_id`). Empty input gives no leaks. If only an excerpt or
    the question matches, the scores refer to that part and `answer` is null.
    """
    return _compute_leaks(deduplicate_by_id(documents), benchmark, config)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return each document's `doc_id`, a `contaminated` flag, and the `item_ids` matched by `find_leaks`."""
    documents = deduplicate_by_id(documents)
    leaks = aggregate(
        _compute_leaks(documents, benchmark, config),
        ["doc_id"],
        items="sort_array(collect_set(item_id))",
    )
    joined = select_and_cast(documents, doc_id="bigint").join(leaks, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(documents, _compute_leaks(documents, benchmark, config))


def common_subsequence_length(left: Sequence, right: Sequence) -> int:
    """Return the LCS length, using a bit-parallel algorithm that stores each DP table row as one integer."""
    position_masks: dict = {}
    for position, item in enumerate(left):
        position_masks[item] = position_masks.get(item, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for item in right:
        matched = unmatched & position_masks.get(item, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


class _BenchmarkItem:
    """A benchmark item, or a part of one with no answer, that candidates are verified against."""

    def __init__(
        self, item_id: int | None, terms: list[int], answer_words: int, idf: np.ndarray
    ) -> None:
        self.id = item_id
        self.terms = terms
        self.answer_words = answer_words
        self._idf = idf

    @cached_property
    def _shares(self) -> dict[int, float]:
        return _normalized_idf_weights(self.terms, self._idf)

    @cached_property
    def _answer_shares(self) -> dict[int, float]:
        return (
            _normalized_idf_weights(self.terms[-self.answer_words :], self._idf)
            if self.answer_words
            else {}
        )

    def confirm(
        self, words: list[int], config: RetrievalConfig, loosely: bool
    ) -> tuple[float, float | None] | None:
        """Return the LCS ratio and answer overlap for a match, else None. `loosely` also accepts paraphrases."""
        num_terms = len(self.terms)
        if num_terms < config.min_item_words and all(
            words[i : i + num_terms] != self.terms for i in range(len(words))
        ):
            return None
        shared_terms = self._shares.keys() & words
        if sum(map(self._shares.get, shared_terms)) < config.min_words_share:
            return None
        lcs_ratio = common_subsequence_length(self.terms, words) / num_terms
        answer_overlap = (
            sum(self._answer_shares.get(term, 0.0) for term in shared_terms)
            if self._answer_shares
            else None
        )
        is_paraphrase = (
            answer_overlap is not None
            and lcs_ratio >= config.paraphrase_share
            and answer_overlap >= config.answer_share
        )
        return (
            (lcs_ratio, answer_overlap)
            if (loosely and is_paraphrase) or lcs_ratio >= config.verbatim_share
            else None
        )


class _OverlapUpperBounds:
    """Vectorised upper bounds on the word overlap between items and candidate windows.

    Each item has a small hash table of its term weights. Rounding, collisions and repeated words can only
    increase the sum, so a candidate whose bound is below the threshold can be safely pruned.
    """

    def __init__(
        self, item_weights: Iterable[dict[int, float]], sizes: np.ndarray
    ) -> None:
        self._masks = sizes * _SLOTS_PER_WORD - 1
        self._firsts = counts_to_offsets(sizes * _SLOTS_PER_WORD)
        self._table = np.zeros(self._firsts[-1], np.uint8)
        for weights, mask, offset in zip(item_weights, self._masks, self._firsts):
            rounded_up = np.array(
                [int(weight * 254) + 1 for weight in weights.values()], np.uint8
            )
            np.maximum.at(
                self._table, offset + (np.array(list(weights)) & mask), rounded_up
            )

    def of(
        self, items: np.ndarray, words: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return each item's overlap bound for the window of `length` words at the corresponding start."""
        sums = np.zeros(len(items))
        batch_size = ceil(_WORDS_PER_BATCH / length)
        for batch_start in range(0, len(items), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            window_terms = words.take(
                starts[batch, None] + np.arange(length), mode="clip"
            )
            item_idx = items[batch, None]
            sums[batch] = (
                self._table.take(
                    self._firsts[item_idx] + (window_terms & self._masks[item_idx])
                )
                * (window_terms > 0)
            ).sum(axis=1)
        return sums / 254


class _LeakSearcher:
    """Searches document batches for one block of benchmark items embedded in a latent space."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, config: RetrievalConfig
    ) -> None:
        self._items = list(_expand_items(items, space, config))
        self._retrieval = config
        self._term_vectors = space.term_vectors
        self._schema = to_arrow_schema(LEAK_SCHEMA)
        vectors = np.array(
            [space.term_vectors[item.terms].sum(axis=0) for item in self._items]
        )
        self._vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12
        )
        # Each item's window size is the power-of-two number of strides closest to its length.
        self._lengths = np.array([len(item.terms) for item in self._items], int)
        self._strides = 2 ** np.maximum(
            np.rint(np.log2(self._lengths / _STRIDE_WORDS)), 1
        ).astype(int)
        item_weights = (
            _normalized_idf_weights(item.terms, space.idf) for item in self._items
        )
        self._ceilings = _OverlapUpperBounds(
            item_weights, self._strides * _STRIDE_WORDS
        )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find leaks in a batch. Candidates are verified by descending similarity, extended half a window each way."""
        strides, offsets = to_padded_rows(
            *flatten_values(batch["terms"], TERM_DTYPE), _STRIDE_WORDS
        )
        stride_to_row = offsets_to_segment_ids(offsets)
        words = strides.ravel()
        doc_ids = batch["doc_id"].to_numpy()
        leaks = {}
        candidates = chain(
            self._candidates(strides, stride_to_row),
            self._short_candidates(words, stride_to_row),
        )
        for window_size, cosines, starts, item_indices in candidates:
            rows = stride_to_row[starts // _STRIDE_WORDS]
            context_starts = np.maximum(
                starts - window_size // 2, offsets[rows] * _STRIDE_WORDS
            )
            context_ends = np.minimum(
                starts + window_size * 3 // 2, offsets[rows + 1] * _STRIDE_WORDS
            )
            upper_bounds = self._ceilings.of(
                item_indices, words, context_starts, 2 * window_size
            )
            eligible_idx = np.flatnonzero(
                upper_bounds >= self._retrieval.min_words_share
            )
            ranked_idx = eligible_idx[np.argsort(-cosines[eligible_idx])]
            candidate_columns = [
                values[ranked_idx].tolist()
                for values in (
                    doc_ids[rows],
                    item_indices,
                    cosines,
                    context_starts,
                    context_ends,
                )
            ]
            for doc_id, item_idx, cosine, start, end in zip(*candidate_columns):
                item = self._items[item_idx]
                # Scores for the full item overwrite those for an excerpt or question, which have no answer.
                if (existing := leaks.get((doc_id, item.id))) and (
                    existing["answer"] is not None or not item.answer_words
                ):
                    continue
                # Disable paraphrase matching for short windows, where two incidental words can cause a false positive.
                if scores := item.confirm(
                    words[start:end].tolist(),
                    self._retrieval,
                    loosely=window_size >= _SHORT_ITEM_WORDS,
                ):
                    leaks[doc_id, item.id] = dict(
                        zip(self._schema.names, (doc_id, item.id, cosine, *scores))
                    )
        return pa.RecordBatch.from_pylist(list(leaks.values()), self._schema)

    def _candidates(
        self, strides: np.ndarray, stride_to_row: np.ndarray
    ) -> Iterator[_Candidates]:
        """Yield candidates from stride-aligned windows, summing adjacent windows to double the window size."""
        max_strides = self._strides.max(initial=0)
        for batch_start in range(0, len(strides), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH + max_strides)
            windows = sum_vectors_by_row(self._term_vectors, strides[batch])
            rows = stride_to_row[batch]
            num_strides = 1
            while num_strides < max_strides:
                next_windows = windows[num_strides:].copy()
                next_windows[rows[num_strides:] != rows[:-num_strides]] = 0
                windows[:-num_strides] += next_windows
                num_strides *= 2
                for cosines, positions, items in self._similar(
                    windows[:_WINDOWS_PER_BATCH], self._strides == num_strides
                ):
                    yield num_strides * _STRIDE_WORDS, cosines, (
                        batch_start + positions
                    ) * _STRIDE_WORDS, items

    def _short_candidates(
        self, words: np.ndarray, stride_to_row: np.ndarray
    ) -> Iterator[_Candidates]:
        """Yield candidates for short items from exact-length windows at every word offset."""
        if not (
            sizes := set(self._lengths[self._lengths < _SHORT_ITEM_WORDS].tolist())
        ):
            return
        for batch_start in range(0, len(words), _WINDOWS_PER_BATCH):
            num_windows = min(_WINDOWS_PER_BATCH, len(words) - batch_start)
            word_idx = np.arange(batch_start, batch_start + num_windows + max(sizes))
            vectors = self._term_vectors[words.take(word_idx, mode="clip")]
            rows = np.where(
                word_idx < len(words),
                stride_to_row.take(word_idx // _STRIDE_WORDS, mode="clip"),
                -1,
            )
            windows = np.zeros_like(vectors[:num_windows])
            for size in range(1, max(sizes) + 1):
                windows += vectors[size - 1 :][:num_windows]
                if size in sizes:
                    for cosines, positions, items in self._similar(
                        windows, self._lengths == size
                    ):
                        within_doc = rows[positions] == rows[positions + size - 1]
                        yield size, cosines[within_doc], batch_start + positions[
                            within_doc
                        ], items[within_doc]

    def _similar(
        self, windows: np.ndarray, item_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        items = np.flatnonzero(item_mask)
        unit_vectors = (
            windows
            / np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-12)[
                :, None
            ]
        )
        for batch_start in range(0, len(items), _ITEMS_PER_BATCH):
            batch_items = items[batch_start : batch_start + _ITEMS_PER_BATCH]
            cosines = self._vectors[batch_items] @ unit_vectors.T
            item_idx, window_idx = np.divmod(
                np.flatnonzero(cosines >= self._retrieval.min_cosine), len(windows)
            )
            yield cosines[item_idx, window_idx], window_idx, batch_items[item_idx]


def _expand_items(
    items: pa.Table, space: LatentSpace, config: RetrievalConfig
) -> Iterator[_BenchmarkItem]:
    """Yield each full item, its question alone if an answer was provided, and its excerpts."""

    def is_distinctive(words: list[int]) -> bool:
        return (
            len(words) >= config.min_item_words
            or space.chance_copies(words) <= config.max_chance_copies
        )

    terms, offsets = flatten_values(items["terms"].combine_chunks(), TERM_DTYPE)
    metadata = zip(
        *(
            items[name].to_pylist()
            for name in ("item_id", "question_words", "answer_words")
        )
    )
    for (item_id, question_words, answer_words), (start, end) in zip(
        metadata, pairwise(offsets)
    ):
        item_terms = terms[start:end].tolist()
        if is_distinctive(item_terms):
            yield _BenchmarkItem(item_id, item_terms, answer_words, space.idf)
        if 0 < question_words < len(item_terms) and is_distinctive(
            item_terms[:question_words]
        ):
            yield _BenchmarkItem(item_id, item_terms[:question_words], 0, space.idf)
        yield from (
            _BenchmarkItem(item_id, excerpt, 0, space.idf)
            for excerpt in _split_excerpts(item_terms, config.excerpt_words)
        )


def _split_excerpts(terms: list[int], size: int) -> list[list[int]]:
    if len(terms) <= size:
        return []
    return [
        *(
            terms[start : start + size]
            for start in range(0, len(terms) - size, ceil(size / 2))
        ),
        terms[-size:],
    ]


def _normalized_idf_weights(terms: list[int], idf: np.ndarray) -> dict[int, float]:
    unique_terms = np.unique(terms)
    return dict(
        zip(
            unique_terms.tolist(),
            (idf[unique_terms] / idf[unique_terms].sum(dtype=float)).tolist(),
        )
    )


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, config: RetrievalConfig
) -> DataFrame:
    block_leaks = [
        _search_block(select_texts(documents), items, config)
        for items in _iter_item_blocks(benchmark, config)
    ]
    return union_all(
        block_leaks or [create_small_dataframe(documents.sparkSession, [], LEAK_SCHEMA)]
    )


def _iter_item_blocks(
    benchmark: DataFrame, config: RetrievalConfig
) -> Iterator[pa.Table]:
    """Yield tables of `item_id`, `text` with the answer appended, and `question_words` and `answer_words` counts."""
    answer_schema = {"answer": "string"} if "answer" in benchmark.columns else {}
    items = select_and_cast(benchmark, item_id="bigint", text="string", **answer_schema)
    items = items.selectExpr(
        "item_id",
        "text",
        "coalesce(answer, '') AS answer" if answer_schema else "'' AS answer",
    )
    items = items.selectExpr(
        "item_id", "concat_ws(' ', text, answer) AS text", "answer"
    )
    (total_bytes,) = items.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    num_blocks = ceil(total_bytes / config.block_bytes)
    for block_idx in range(num_blocks):
        block = (
            items.where(f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_idx}")
            .distinct()
            .toArrow()
        )
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        total_words, answer_words = (
            np.diff(extract_normalized_words(block[name].combine_chunks()).borders)
            for name in ("text", "answer")
        )
        block = block.append_column(
            "question_words", pa.array(total_words - answer_words)
        )
        block = block.append_column(
            "answer_words",
            pa.array(np.where(answer_words > 0, answer_words, -(-total_words // 4))),
        )
        if searchable := block.filter(pa.array(total_words > 0)):
            yield searchable


def _search_block(
    texts: DataFrame, items: pa.Table, config: RetrievalConfig
) -> DataFrame:
    spark = texts.sparkSession
    item_texts = items["text"].combine_chunks()
    vocabulary = extract_normalized_words(item_texts).values.unique()
    encoder = BroadcastModel(spark, partial(_encode_terms, vocabulary))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "terms": encoder.value(batch["text"])}
        )

    corpus = materialize_with_size_stats(
        map_chunks(texts, encode, "doc_id bigint, terms binary")
    )
    item_terms = _encode_terms(vocabulary, item_texts)
    space = fit_latent_space(corpus, item_terms, len(vocabulary), config.rank)
    searcher = BroadcastModel(
        spark, _LeakSearcher(items.append_column("terms", item_terms), space, config)
    )
    return map_chunks(
        corpus,
        lambda batch: searcher.value.search(batch),
        LEAK_SCHEMA.toDDL(),
        "terms",
        BATCH_BYTES,
    )


def _encode_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    words = extract_normalized_words(texts)
    term_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1
    return to_binary_array(term_ids.astype(TERM_DTYPE), words.borders)
