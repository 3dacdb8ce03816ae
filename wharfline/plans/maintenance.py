"""Repair and rewrite target tables. Readers see the old version until the new one is complete.

A repair uses the lineage columns to find the affected load day partitions, and rewrites only those.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, pmod
from pyspark.sql.types import DateType

from wharfline.functions.sql import aggregate, with_columns, literal, timestamp_literal
from wharfline.model import LOAD_KEY, LONG, columns
from wharfline.operators.keys import join_skewed, upsert
from wharfline.operators.validation import Rules
from wharfline.runtime import (
    run_in_parallel,
    materialize,
    materialize_with_size_stats,
    get_parallelism,
    create_small_dataframe,
)
from wharfline.sources.tables import LOAD_DAY_SQL, Table

_FILE_KEY = ["_config_id", "_source_file_path"]
_ROWS_PER_BLOCK = 100


def rollback_run(table: Table, run_id: str | None = None) -> DataFrame:
    """Delete a run's rows (default: the run of the newest row) and return removed and remaining counts per feed."""
    original_df = table.read()
    if run_id is None:
        runs = aggregate(
            original_df, ["_run_id"], written_at="max(_ingestion_timestamp)"
        )
        run_id = runs.selectExpr(
            "coalesce(max(struct(written_at, _run_id))._run_id, '')"
        ).first()[0]
    run_filter = f"_run_id <=> {literal(run_id)}"
    affected_days = _collect_distinct_days(original_df.filter(run_filter), LOAD_DAY_SQL)
    rewritten_df = table.rewrite_days(
        affected_days, lambda df: df.filter(f"NOT {run_filter}")
    )
    removed_counts = aggregate(
        original_df,
        ["_config_id"],
        run_id=literal(run_id),
        files_removed=f"count(DISTINCT if({run_filter}, _source_file_path, NULL))",
        rows_removed=f"count_if({run_filter})",
    )
    return removed_counts.join(
        aggregate(rewritten_df, ["_config_id"], rows_left="count(*)"),
        "_config_id",
        "left",
    ).fillna(0)


def deduplicate_loads(table: Table) -> DataFrame:
    """Keep only the latest load of each file, and return per-file counts of loads, rows kept and rows removed."""
    row_counts = table.read().groupBy(*LOAD_KEY, "_ingestion_timestamp").count()
    aggregations = {
        "loaded_at": "max(_ingestion_timestamp)",
        "row_count": "sum(count)",
        "days": f"collect_set({LOAD_DAY_SQL})",
    }
    loads = materialize(aggregate(row_counts, LOAD_KEY, **aggregations))
    latest_run_expr = "max(struct(loaded_at, _run_id))._run_id"
    file_stats = aggregate(
        loads,
        _FILE_KEY,
        loads="count(*)",
        kept_run_id=latest_run_expr,
        rows_before="sum(row_count)",
    )
    duplicate_loads = materialize_with_size_stats(
        join_skewed(loads, file_stats, _FILE_KEY)
        .filter("_run_id != kept_run_id")
        .select(*LOAD_KEY, "days")
    )
    rewritten_df = table.rewrite_days(
        _collect_distinct_days(duplicate_loads, "explode(days)"),
        lambda df: _exclude_loads(df, duplicate_loads),
    )
    summary = file_stats.join(
        aggregate(rewritten_df, _FILE_KEY, rows_kept="count(*)"), _FILE_KEY
    )
    return summary.selectExpr(
        "* EXCEPT (rows_before)", "rows_before - rows_kept AS rows_removed"
    )


def compact(table: Table, rows_per_file: int = 4_000_000) -> DataFrame:
    """Compact each load day partition into a few large files, and read the table back.

    The number of files scales with a partition's row count, so a large partition is written by many tasks.
    The new version is published only if every partition's row count is unchanged.
    """
    original_df = table.read()
    day_col = expr(LOAD_DAY_SQL)

    def count_rows_by_day(df: DataFrame) -> dict:
        return dict(df.groupBy(day_col).count().collect())

    def check_row_counts(written_df: DataFrame) -> None:
        if count_rows_by_day(written_df) != expected_counts:
            raise RuntimeError(
                f"Compacting {table.name} changed its row counts; the old table stays."
            )

    expected_counts = count_rows_by_day(original_df)
    file_counts = [
        (load_day, ceil(count / rows_per_file))
        for load_day, count in expected_counts.items()
    ]
    file_counts_df = create_small_dataframe(
        table.spark, file_counts, columns(_day=DateType(), _files=LONG)
    )
    # Salting by scan position distributes even identical rows, and is stable across task retries.
    salt_expr = f"xxhash64(monotonically_increasing_id() DIV {_ROWS_PER_BLOCK})"
    num_partitions = max(
        get_parallelism(table.spark),
        ceil(sum(expected_counts.values()) / rows_per_file),
    )
    repartitioned_df = (
        with_columns(original_df, _place=salt_expr)
        .join(broadcast(file_counts_df), day_col.eqNullSafe(col("_day")))
        .repartition(num_partitions, day_col, pmod("_place", "_files"))
        .drop("_place", "_day", "_files")
    )
    return table.replace(repartitioned_df, check_row_counts)


def summarize_files_by_day(df: DataFrame, **aggregations: str) -> DataFrame:
    """Return row and file counts, plus any `aggregations`, per load day. `df` must be read directly from a table."""
    day_expr = f"{LOAD_DAY_SQL} AS load_day"
    return aggregate(
        df,
        [day_expr],
        row_count="count(*)",
        **aggregations,
        data_files="count(DISTINCT _metadata.file_name)",
    )


def validate_loads(
    df: DataFrame, rules: Rules, validated_table: Table, violations_table: Table
) -> DataFrame:
    """Validate each load against the rules and return its counts. One invalid row rejects the whole load.

    Accepted loads overwrite `validated_table`. Invalid rows, with their `violations`, overwrite `violations_table`.
    """
    load_stats = aggregate(
        df,
        LOAD_KEY,
        row_count="count(*)",
        missing_required=f"count_if({rules.lacks_required()})",
        unknown_values=f"count_if({rules.has_unknown_value()})",
        bad_rows=f"count_if({rules.broken()})",
        accepted=f"NOT bool_or({rules.broken()})",
    )

    def write_accepted_loads() -> DataFrame:
        results = materialize(load_stats)
        validated_table.replace(
            _exclude_loads(
                df,
                materialize_with_size_stats(
                    results.filter("NOT accepted").select(*LOAD_KEY)
                ),
            )
        )
        return results

    def write_invalid_rows() -> DataFrame:
        return violations_table.replace(
            with_columns(df.filter(rules.broken()), violations=rules.violations())
        )

    return run_in_parallel(df.sparkSession, [write_accepted_loads, write_invalid_rows])[
        0
    ]


def merge_into(
    table: Table, source_df: DataFrame, keys: Sequence[str], merged_at: datetime
) -> DataFrame:
    """Upsert one row per key, maintaining `created_timestamp` and `updated_timestamp`, and read the table back."""
    updates_df = with_columns(
        source_df,
        created_timestamp=timestamp_literal(merged_at),
        updated_timestamp=timestamp_literal(merged_at),
    )
    return table.replace(
        upsert(table.read(), updates_df, keys, keep=["created_timestamp"])
    )


def _exclude_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Drop the rows of `loads`. These are usually few; if size statistics allow a broadcast, `df` is not shuffled."""
    return df.join(loads, list(LOAD_KEY), "left_anti").to(df.schema)


def _collect_distinct_days(df: DataFrame, day_expr: str) -> list[date]:
    return [day for (day,) in df.selectExpr(day_expr).distinct().collect()]
