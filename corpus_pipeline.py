"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and the directory containing the `labels` and
`benchmark` tables. The four filter stages preserve all input columns. Every stage treats null text as
empty, keeps at most one copy of a duplicate row, and returns empty output for empty input. See the
operators' docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharfline.llm import decontamination, exact_dedup, packing, quality, simhash
from wharfline.llm.queries import TOKENIZER_FILE, read_table
from wharfline.llm.tokenizing import tokenizer_path
from wharfline.runtime import materialize_with_size_stats


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that the co-trained classifier flags as low quality or abusive."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the highest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the lowest id in each connected component."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    return packing.pack_chunks(
        packing.chunk_documents(docs, tokenizer_path(TOKENIZER_FILE), end_id=0)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize_with_size_stats(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
