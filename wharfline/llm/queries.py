"""Queries that run each operator with production settings, replacing large outputs with digests.

The input folder contains the `documents`, `labels` and `benchmark` Parquet tables. Constants ending in
`_SQL` are equivalent DuckDB queries over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharfline.llm import (
    chat,
    decontamination,
    exact_dedup,
    licences,
    packing,
    personal_data,
    quality,
    simhash,
    substring_dedup,
    token_store,
)
from wharfline.llm.span_labelers import BASE_PII_PATTERNS
from wharfline.llm.tokenizing import tokenizer_path
from wharfline.runtime import new_scratch_folder_uri

TOKENIZER_FILE = "word_bpe_49k.json"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return each document's removal counts and output digest."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, quality score and `keep` flag."""
    return quality.score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def declared_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence declared in each document."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the built-in template, then audit the resulting turns and loss masks."""
    return chat.audit_instructions(
        chat.format_conversations(turns, chat.instruction_format())
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    return decontamination.flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store in scratch space, then read them back through the index."""
    documents = read_table(spark, folder, "documents")
    store_folder = new_scratch_folder_uri(spark, "tokens")
    token_store.write_store(
        documents, store_folder, tokenizer_path(TOKENIZER_FILE), end_id=1
    )
    fetched = token_store.TokenStore.open(store_folder).fetch(documents)
    return fetched.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and connected component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-type counts and a digest of each document's base PII spans, plus all spans as `kind:start:end`."""
    pii_spans = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return pii_spans.selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PII_PATTERNS
        ],
        f"sha2({format_spans_sql('filter(spans, span -> span.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def packed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = packing.chunk_documents(
        read_table(spark, folder, "documents"), tokenizer_path(TOKENIZER_FILE), end_id=0
    )
    return packing.pack_chunks(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))
