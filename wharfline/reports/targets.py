"""Reports on the rows of target tables, based on their lineage columns."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from wharfline.functions.sql import (
    aggregate,
    with_columns,
    literal,
    string_literals,
    quoted,
)
from wharfline.model import LINEAGE_SCHEMA, LOAD_KEY, Run, get_payload_schema
from wharfline.operators.components import find_connected_components
from wharfline.operators.keys import join_skewed
from wharfline.reports.audit import deduplicate_audit_events, get_successful_loads
from wharfline.runtime import get_parallelism, create_small_dataframe, union_all
from wharfline.site import Site

# Memory overhead of a value in a task's hash table, excluding its text.
_BYTES_PER_CELL = 128


def get_run_lineage(site: Site, run: Run) -> DataFrame:
    """Return the lineage columns of every row that a run wrote and that is still in its target table."""
    target_names = (
        get_successful_loads(site.audit.read())
        .filter(f"run_id = {literal(run.id)}")
        .select("target_table")
        .distinct()
    )
    lineage_dfs = [
        site.table(name).read().select(LINEAGE_SCHEMA.names)
        for (name,) in target_names.collect()
    ]
    return union_all(
        [create_small_dataframe(site.spark, [], LINEAGE_SCHEMA), *lineage_dfs]
    ).filter(f"_run_id = {literal(run.id)}")


def reconcile_counts(audit: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each load's audited read and write counts with the rows found in its target, and add a `verdict`."""
    join_keys = ["target_table", *LOAD_KEY.values()]
    loads = get_successful_loads(audit).filter(
        f"target_table IN ({string_literals(targets)})"
    )
    loads = deduplicate_audit_events(
        loads, *join_keys, "records_read", "records_written"
    )
    audit_counts = aggregate(
        loads,
        join_keys,
        records_read="sum(records_read)",
        records_written="sum(records_written)",
    )
    lineage = union_all(
        df.selectExpr(literal(name), *LOAD_KEY).toDF(*join_keys)
        for name, df in targets.items()
    )
    compared = audit_counts.join(
        aggregate(lineage, join_keys, rows_found="count(*)"), join_keys, "full_outer"
    ).fillna(0, "rows_found")
    verdict = """
        CASE WHEN records_read IS NULL THEN 'UNAUDITED'
             WHEN records_read = records_written AND records_written = rows_found THEN 'OK'
             WHEN rows_found = 0 THEN 'MISSING'
             ELSE 'MISMATCH' END"""
    return with_columns(compared, verdict=verdict)


def profile_columns(df: DataFrame, bytes_per_task: int = 128 << 20) -> DataFrame:
    """Profile each payload column per run: null and exact distinct counts and, for strings, padding and max length.

    The table's size is estimated first and it is split into partitions of about `bytes_per_task`, so a larger
    table uses more tasks, not larger ones. Values are pre-aggregated within each partition before the final
    shuffle, so neither a large run nor a frequent value causes skew.
    """
    payload_schema = get_payload_schema(df.schema)
    is_null = "(whole IS NULL AND fraction IS NULL AND text IS NULL)"
    is_string = f"array({string_literals(column.dataType.typeName() for column in payload_schema)})[position] = 'string'"
    return aggregate(
        _count_values(df, payload_schema, bytes_per_task),
        ["_run_id", "position"],
        column_name=f"array({string_literals(payload_schema.names)})[position]",
        row_count="sum(n)",
        null_count=f"sum(if({is_null}, n, 0))",
        distinct_count=f"count_if(NOT {is_null})",
        padded_count=f"if({is_string}, sum(if(text LIKE ' %' OR text LIKE '% ', n, 0)), NULL)",
        max_length=f"if({is_string}, max(length(text)), NULL)",
    ).drop("position")


def compute_arrival_curve(df: DataFrame, event_time_column: str) -> DataFrame:
    """Count the rows of each `event_day` by load day, with the running total and cumulative completeness."""
    days = df.selectExpr(
        f"date({quoted(event_time_column)}) AS event_day",
        "date(_ingestion_timestamp) AS load_day",
    )
    counts = aggregate(
        days.dropna(),
        days.columns,
        days_late="datediff(load_day, event_day)",
        row_count="count(*)",
    )
    running_total = "sum(row_count) OVER (PARTITION BY event_day ORDER BY load_day)"
    return with_columns(
        counts,
        rows_so_far=running_total,
        completeness=f"{running_total} / sum(row_count) OVER (PARTITION BY event_day)",
    )


def add_parent_first_load_time(
    df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Add `known_since`: when each row's key was first loaded into the parent table, or null if it is missing there."""
    return join_skewed(
        df,
        aggregate(parent_df, [quoted(key)], known_since="min(_ingestion_timestamp)"),
        [key],
    )


def find_connected_files(df: DataFrame, key: str) -> DataFrame:
    """Group the source files that share values of a key, directly or transitively.

    Each file is linked only to the minimum file path of each of its keys, so a key in n files produces n edges.
    """
    key_files = df.selectExpr(
        f"{quoted(key)} AS key", "_source_file_path AS node"
    ).filter("key IS NOT NULL")
    shared_keys = aggregate(
        key_files, ["key"], least_file="min(node)", is_shared="min(node) < max(node)"
    ).filter("is_shared")
    roots = find_connected_components(
        join_skewed(key_files, shared_keys, ["key"], "inner").select(
            "node", "least_file"
        )
    )
    files = (
        df.selectExpr("_source_file_path AS node")
        .distinct()
        .join(roots, "node", "left")
    )
    files = files.selectExpr(
        "node AS _source_file_path", "coalesce(root, node) AS group_path"
    )
    group_sizes = aggregate(roots, ["root AS group_path"], group_files="count(*) + 1")
    return join_skewed(files, group_sizes, ["group_path"]).fillna(1, "group_files")


def _count_values(
    df: DataFrame, payload_schema: StructType, bytes_per_task: int
) -> DataFrame:
    """Count the occurrences (`n`) of each value per run and column `position`."""
    value_exprs = [_comparison_key_exprs(column) for column in payload_schema]
    size_exprs = [
        f"zeroifnull(sum({_BYTES_PER_CELL}L + zeroifnull(octet_length({string_expr}))))"
        for *_, string_expr in value_exprs
    ]
    num_partitions = max(
        ceil(sum(df.selectExpr(*size_exprs).first()) / bytes_per_task),
        get_parallelism(df.sparkSession),
    )

    def repartition_by_hash(input_df: DataFrame, keys: str) -> DataFrame:
        """Hash-partition by run and `keys`. Grouping by `_profile_slice` then needs no shuffle and keeps the task count."""
        with_partition_id = with_columns(
            input_df,
            _profile_slice=f"int(pmod(xxhash64(_run_id, {keys}), {num_partitions}))",
        )
        return with_partition_id.repartitionById(num_partitions, "_profile_slice")

    cell_columns = "position, whole, fraction, text"
    stack_args = ", ".join(
        f"{position}, {', '.join(exprs)}" for position, exprs in enumerate(value_exprs)
    )
    unpivot_expr = f"stack({len(value_exprs)}, {stack_args}) AS ({cell_columns})"
    cells = repartition_by_hash(df, stack_args).selectExpr(
        "_profile_slice", "_run_id", unpivot_expr
    )
    return aggregate(
        repartition_by_hash(
            aggregate(cells, cells.columns, n="count(*)"), cell_columns
        ),
        cells.columns,
        n="sum(n)",
    )


def _comparison_key_exprs(column: StructField) -> tuple[str, str, str]:
    """Encode a column as a bigint, double or string, whichever is cheapest to compare; the other two are null."""
    value = quoted(column.name)
    bigint_expr = "NULL"
    double_expr = "NULL"
    string_expr = "NULL"
    match column.dataType:
        case IntegralType() | BooleanType():
            bigint_expr = value
        case DateType():
            bigint_expr = f"unix_date({value})"
        case TimestampType():
            bigint_expr = f"unix_micros({value})"
        case DoubleType() | FloatType():
            double_expr = value
        case StructType() | ArrayType() | MapType():
            string_expr = f"to_json({value})"
        case _:
            string_expr = value
    return f"bigint({bigint_expr})", f"double({double_expr})", f"string({string_expr})"
