"""Read file contents as chunks of numbered lines, for reports that inspect the contents.

Each file has one or more chunks, so a very large file can be parsed by many tasks. In addition to the
file's own columns, each chunk has:

    content          complete lines of the file; null if the file has no text
    lines_before     the number of preceding lines, which is 0 in exactly one chunk per file
    first_line       the file's first non-blank line, if any
    first_line_no    the line number of that line
    parquet_records  the row count if the file is Parquet, otherwise null
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from wharfline.functions.sql import aggregate, with_columns
from wharfline.functions.text import LINE_PADDING, has_content
from wharfline.runtime import (
    materialize,
    materialize_and_count,
    get_parallelism,
    union_all,
)
from wharfline.sources.probes import probe_files
from wharfline.sources.scans import FileGroup, scan_files
from wharfline.sources.storage import PathResolver

_LINES_PER_CHUNK, _BYTES_PER_CHUNK = 2000, 1 << 18
# No text exceeds Spark's maximum string size, so with this much data per core no single file can cause a straggler.
_SKIP_SHUFFLE_BYTES_PER_CORE = 1 << 31


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Chunk files whose full text is in the `content` column, as in an inventory or an upload queue."""
    without_bom = with_columns(
        files,
        content="if(startswith(content, '\N{BYTE ORDER MARK}'), substr(content, 2), content)",
    )
    chunk_pattern = rf"r'(?:[^\r\n]*+(?:\r\n?+|\n|\z)){{1,{_LINES_PER_CHUNK}}}+'"
    is_small = f"(octet_length(content) > {_BYTES_PER_CHUNK}) IS NOT TRUE"
    with_first_line = without_bom.selectExpr(
        "* EXCEPT (content)",
        rf"regexp_substr(content, r'(?<![^\r\n])[^\r\n]*?[^{LINE_PADDING}][^\r\n]*') AS first_line",
        rf"1L + regexp_count(regexp_extract(content, r'^[{LINE_PADDING}]*', 0), r'\r\n?|\n') AS first_line_no",
        f"if({is_small}, array(content), regexp_extract_all(content, {chunk_pattern}, 0)) AS chunks",
    )
    chunks = with_first_line.selectExpr(
        "* EXCEPT (chunks)", "posexplode_outer(chunks) AS (chunk_no, content)"
    )
    return chunks.selectExpr(
        "* EXCEPT (chunk_no)", f"chunk_no * {_LINES_PER_CHUNK}L AS lines_before"
    )


def read_chunks(files: DataFrame, resolve_path: PathResolver) -> DataFrame:
    """Read claimed files from storage as chunks. A file that fails its probe has null content."""
    is_text = "scan_path IS NOT NULL AND stated_records IS NULL"
    probed, text_file_count = materialize_and_count(
        probe_files(files, resolve_path), is_text
    )
    all_files = probed.selectExpr(*files.columns, "stated_records AS parquet_records")
    if not text_file_count:
        return split_into_chunks(with_columns(all_files, content="string(NULL)"))
    chunks = materialize(
        union_all(
            scan_files(
                probed.filter(is_text),
                text_file_count,
                ["file_path"],
                "''",
                _scan_chunks,
            )
        )
    )
    # The window processes all of a file's chunks in one task, so leave out the content and join it back afterwards.
    join_keys = ["file_path", "split", "chunk_no"]
    running_window = "OVER (PARTITION BY file_path ORDER BY split, chunk_no)"
    first_line_sql = "struct(lines_before + filled.place - first_place + 1 AS first_line_no, filled.value AS first_line)"
    chunk_offsets = with_columns(
        chunks, lines_before=f"sum(line_count) {running_window} - line_count"
    ).selectExpr(
        *join_keys,
        "lines_before",
        f"min(if(filled IS NULL, NULL, {first_line_sql})) OVER (PARTITION BY file_path) AS first",
    )
    text_chunks = chunk_offsets.join(chunks, join_keys).select(
        "file_path", "content", "lines_before", "first.*"
    )
    return repartition_chunks(
        all_files.join(text_chunks, "file_path", "left").fillna({"lines_before": 0})
    )


def repartition_chunks(chunks: DataFrame, total_bytes: int = 0) -> DataFrame:
    """Repartition chunks evenly, unless the total file size is large enough to make the shuffle unnecessary."""
    spark = chunks.sparkSession
    if total_bytes >= _SKIP_SHUFFLE_BYTES_PER_CORE * get_parallelism(spark):
        return chunks
    return chunks.repartition(
        max(get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def explode_lines(chunks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `content` into non-blank lines, with `line`, `line_no` (counting blank lines too) and `is_first`.

    With `keep_empty`, a file with no non-blank lines is retained with a null `line`.
    """
    normalized_text = r"""
        CASE WHEN first_line IS NULL THEN NULL
             WHEN contains(content, '\r') THEN replace(replace(content, '\r\n', '\n'), '\r', '\n')
             ELSE content END"""
    lines = chunks.selectExpr(
        "* EXCEPT (content)",
        rf"posexplode_outer(split({normalized_text}, '\n')) AS (i, line)",
    )
    return lines.filter(f"coalesce({has_content('line')}, {keep_empty})").selectExpr(
        "* EXCEPT (i)",
        "lines_before + i + 1 AS line_no",
        "line_no = first_line_no AS is_first",
    )


def _scan_chunks(group: FileGroup) -> DataFrame:
    """Chunk each split's consecutive lines, recording the line count and the first non-blank line with its row ID."""
    split_offset = col("_metadata.file_block_start").alias("split")
    row_id = monotonically_increasing_id().alias("place")
    return aggregate(
        group.load(
            group.spark.read.format("text"),
            [split_offset, row_id, col("value")],
            ["file_path"],
        ),
        ["file_path", "split", f"place DIV {_LINES_PER_CHUNK} AS chunk_no"],
        content=r"array_join(sort_array(collect_list(struct(place, value))).value, '\n')",
        line_count="count(*)",
        first_place="min(place)",
        filled=f"min(struct(place, value)) FILTER (WHERE {has_content('value')})",
    )
