"""Load a DataFrame of files into their target tables, audit them, and archive or quarantine them.

The steps always run in the same order so that an interrupted run can be recovered from persisted
state: write the data, write the audit rows, then move the files. Each file gets one `verdict`:

    LOADED      its rows were written
    SUPERSEDED  it is valid, but a later file in the same run overwrites the target
    RECOVERED   an interrupted run had already written all its rows
    INCOMPLETE  the target has rows from it, but their count differs from its record count
    REJECTED    it is empty or unreadable, or its values are incompatible with the target
    DEFERRED    the target could not be written, so it is retried in the next run
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wharfline.functions.paths import build_destination_path
from wharfline.functions.sql import (
    aggregate,
    with_columns,
    literal,
    string_literals,
    map_lookup,
    timestamp_literal,
)
from wharfline.model import (
    AUDIT_SCHEMA,
    LINEAGE_SCHEMA,
    LOAD_KEY,
    MAX_MESSAGE_LENGTH,
    Run,
)
from wharfline.plans.admission import TargetPlan, TypeRules, validate_and_plan_writes
from wharfline.runtime import (
    summarize_error,
    run_in_parallel,
    materialize_and_count,
    passing_scratch,
    create_small_dataframe,
    union_all,
)
from wharfline.site import Site
from wharfline.sources import deliveries
from wharfline.sources.probes import detect_corrupt_files
from wharfline.sources.scans import get_failed_file_path
from wharfline.sources.storage import move_files
from wharfline.sources.tables import TABLE_ERRORS

logger = logging.getLogger(__name__)

# File metadata columns that populate the first four lineage columns of each row.
_PROVENANCE_COLUMNS = ("source_file", "source_path", "config_id", "run_id")

_NEEDS_WRITE_EXPR = "fault IS NULL AND rows_present = 0 AND NOT is_superseded"
_OUTCOME_EXPR = """
    CASE WHEN fault IS NOT NULL THEN 'REJECTED'
         WHEN rows_present > 0 THEN if(rows_present = records, 'RECOVERED', 'INCOMPLETE')
         WHEN write_error IS NOT NULL THEN 'DEFERRED'
         WHEN is_superseded THEN 'SUPERSEDED'
         ELSE 'LOADED' END"""
_SUCCEEDED_EXPR = "verdict IN ('LOADED', 'SUPERSEDED', 'RECOVERED')"
_MESSAGE_EXPR = """
    CASE verdict
    WHEN 'INCOMPLETE'
    THEN format_string('The target has %d rows of this file, which has %d records.', rows_present, records)
    WHEN 'DEFERRED' THEN write_error
    ELSE fault END"""


class _WriteResult(NamedTuple):
    """The start and end times of a target's load, with either the written rows or the error."""

    started_at: datetime
    ended_at: datetime
    rows: DataFrame | None = None
    error: Exception | None = None


def process_files(
    site: Site, files: DataFrame, run: Run, rules: TypeRules = TypeRules()
) -> DataFrame:
    """Load, audit and move the files. Returns the `load_files` outcomes with the columns added by `route_files`."""
    outcomes = load_files(site, files, run, rules)
    # Audit a recovered file under the run that wrote its rows, and a failure under the run that detected it.
    write_audit(
        site,
        with_columns(
            outcomes, run_id=f"if(status = 'SUCCESS', run_id, {literal(run.id)})"
        ),
        run,
    )
    return route_files(site, outcomes, run)


def load_files(
    site: Site, files: DataFrame, run: Run, rules: TypeRules = TypeRules()
) -> DataFrame:
    """Write the files to their targets, as if sequentially by feed and file name, and return their outcomes.

    `files` has the columns of `claim_files`. It may also include a `run_id` override and `rows_present`,
    the number of rows already in the target. Each outcome adds the `verdict` and the counts, timestamps,
    status and message for the audit table. Files with the same target are loaded in one batch and share
    its timestamps; a rejected file gets the timestamps of the validation passes.
    """
    with passing_scratch(site.spark):
        return _load(
            site,
            _with_defaults(files, run_id=literal(run.id), rows_present="0L"),
            run,
            rules,
        )


def write_audit(site: Site, outcomes: DataFrame, run: Run) -> DataFrame:
    """Append one audit row per outcome, and read those rows back.

    The audit id is a name-based UUID derived from the run, feed and path, so a retried task writes the same id.
    """
    digest = rf"md5(concat_ws('\n', {literal(run.id)}, string(config_id), source_path))"
    audit_id = f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(...).(...)(.{{12}})', '$1-$2-3$3-8$4-$5')"
    timestamps = dict.fromkeys(
        ["start_timestamp", "end_timestamp", "processed_timestamp"],
        timestamp_literal(run.clock()),
    )
    audit_rows = _with_defaults(
        outcomes, audit_id=audit_id, run_id=literal(run.id), **timestamps
    )
    return site.audit.append(
        audit_rows.selectExpr(*AUDIT_SCHEMA.names).hint("rebalance")
    )


def route_files(site: Site, outcomes: DataFrame, run: Run) -> DataFrame:
    """Archive the loaded files and quarantine the failed ones; adds `destination`, `stored_path` and `move_error`.

    A file stays in place if it was DEFERRED or its feed does not configure the destination folder.
    """
    folder = "CASE WHEN status = 'SUCCESS' THEN archive_folder WHEN verdict != 'DEFERRED' THEN error_folder END"
    destination = build_destination_path(
        folder, timestamp_literal(run.clock()), "source_file"
    )
    return move_files(with_columns(outcomes, destination=destination), site.locate)


def count_rows_per_load(site: Site, tables: Iterable[DataFrame]) -> DataFrame:
    """Count `rows_stored` per load across the tables, using the audit table's column names for the load key."""
    key_exprs = [f"{name} AS {audit_name}" for name, audit_name in LOAD_KEY.items()]
    tables = list(tables) or [create_small_dataframe(site.spark, [], LINEAGE_SCHEMA)]
    return aggregate(
        union_all(df.selectExpr(*key_exprs) for df in tables),
        LOAD_KEY.values(),
        rows_stored="count(*)",
    )


def _with_defaults(rows: DataFrame, **defaults: str) -> DataFrame:
    existing_columns = rows.columns
    return rows.selectExpr(
        "*",
        *[
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in existing_columns
        ],
    )


def _load(site: Site, files: DataFrame, run: Run, rules: TypeRules) -> DataFrame:
    started_at = run.clock()
    checked_files, written_dfs = _write_targets(
        site, deliveries.describe(files, site.locate), run, rules
    )
    files_with_counts = checked_files.join(
        count_rows_per_load(site, written_dfs), list(LOAD_KEY.values()), "left"
    )
    outcomes = with_columns(files_with_counts, verdict=_OUTCOME_EXPR).selectExpr(
        *files.columns,
        "verdict",
        "records AS records_read",
        f"if(verdict = 'LOADED', coalesce(rows_stored, 0), if({_SUCCEEDED_EXPR}, records, 0)) AS records_written",
        f"if({_SUCCEEDED_EXPR}, 'SUCCESS', 'FAILED') AS status",
        f"left({_MESSAGE_EXPR}, {MAX_MESSAGE_LENGTH}) AS error_message",
        f"if(fault IS NULL, write_started_at, {timestamp_literal(started_at)}) AS start_timestamp",
        "if(fault IS NULL, write_ended_at, judged_at) AS end_timestamp",
    )
    outcomes, mismatch_count = materialize_and_count(
        outcomes, "status = 'SUCCESS' AND records_read != records_written"
    )
    if mismatch_count:
        logger.warning(
            "For %d files of run %s the rows written differ from the records read.",
            mismatch_count,
            run.id,
        )
    return outcomes


def _write_targets(
    site: Site, described_files: DataFrame, run: Run, rules: TypeRules
) -> tuple[DataFrame, list[DataFrame]]:
    """Write all targets in parallel. Returns the files with timestamps and any `write_error`, and the written rows.

    If a write fails, a single pass finds all of its files that have proved unreadable since they were
    described, and the write is retried without them.
    """
    checked_files, plans = validate_and_plan_writes(site, described_files, rules)
    checked_at = run.clock()
    results = run_in_parallel(
        site.spark, [partial(_write, checked_files, plan, run) for plan in plans]
    )
    results_by_target = {
        plan.table.name: result for plan, result in zip(plans, results)
    }
    written_dfs = [result.rows for result in results if result.error is None]
    errors = {
        name: result.error
        for name, result in results_by_target.items()
        if result.error is not None
    }
    checked_files = with_columns(
        checked_files,
        judged_at=timestamp_literal(checked_at),
        write_started_at=f"timestamp({_target_lookup_expr({name: result.started_at for name, result in results_by_target.items()})})",
        write_ended_at=f"timestamp({_target_lookup_expr({name: result.ended_at for name, result in results_by_target.items()})})",
        write_error=_target_lookup_expr(
            {name: summarize_error(error) for name, error in errors.items()}
        ),
    )
    if not errors:
        return checked_files, written_dfs

    failed_filter = f"target_table IN ({string_literals(errors)})"
    read_errors = _diagnose_read_errors(
        checked_files.filter(f"{failed_filter} AND {_NEEDS_WRITE_EXPR}"),
        errors.values(),
    )
    failed_files, unreadable_count = materialize_and_count(
        checked_files.filter(failed_filter).join(read_errors, "file_no", "left"),
        "damage IS NOT NULL",
    )
    if not unreadable_count:
        return checked_files, written_dfs
    retry_input = with_columns(failed_files, fault="coalesce(fault, damage)").select(
        *described_files.columns
    )
    retried_files, retry_written_dfs = _write_targets(site, retry_input, run, rules)
    return (
        union_all([retried_files, checked_files.filter(f"NOT {failed_filter}")]),
        written_dfs + retry_written_dfs,
    )


def _write(checked_files: DataFrame, plan: TargetPlan, run: Run) -> _WriteResult:
    table, started_at = plan.table, run.clock()
    try:
        if plan.error is not None:
            raise plan.error
        format_summaries, schema = plan.to_write()
        files_to_load = checked_files.filter(
            f"target_table = {literal(table.name)} AND {_NEEDS_WRITE_EXPR}"
        )
        rows = deliveries.read(
            files_to_load, format_summaries, schema, _PROVENANCE_COLUMNS
        ).selectExpr("*", timestamp_literal(started_at))
        rows = rows.toDF(*schema.names, *LINEAGE_SCHEMA.names).to(
            StructType([*schema, *LINEAGE_SCHEMA])
        )
        load_day = (
            started_at.astimezone(UTC) if started_at.tzinfo else started_at
        ).date()
        written_df = (
            table.append(rows, [load_day])
            if plan.last_overwrite is None
            else table.replace(rows)
        )
    except TABLE_ERRORS as error:
        logger.warning(
            "%s could not be written: %s", table.name, summarize_error(error)
        )
        return _WriteResult(started_at, run.clock(), error=error)
    return _WriteResult(
        started_at,
        run.clock(),
        written_df.filter(f"_ingestion_timestamp = {timestamp_literal(started_at)}"),
    )


def _diagnose_read_errors(files: DataFrame, errors: Iterable[Exception]) -> DataFrame:
    """Return each file's read error from the corruption check, falling back to the error Spark reported for it."""
    errors_by_path = {
        get_failed_file_path(error) or "": summarize_error(error) for error in errors
    }
    error_expr = f"concat({deliveries.UNREADABLE_PREFIX_SQL}, coalesce(damage, {map_lookup(errors_by_path, 'scan_path')})) AS damage"
    return detect_corrupt_files(files).selectExpr("file_no", error_expr)


def _target_lookup_expr(values: Mapping[str, object]) -> str:
    """Build an expression that looks up the value for each file's `target_table` as a string."""
    return (
        map_lookup({name: str(value) for name, value in values.items()}, "target_table")
        if values
        else "string(NULL)"
    )
