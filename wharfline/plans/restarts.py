"""Idempotent restarts for runs interrupted between the data write and the audit write.

Every job that loads files writes a status marker to the warehouse when it starts and finishes. While any
marker shows an unfinished job, targets may contain unaudited rows, so all jobs check for those first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns, literal
from wharfline.model import LOAD_KEY, Run
from wharfline.plans.admission import TypeRules
from wharfline.plans.loading import process_files
from wharfline.runtime import materialize_with_size_stats, union_all
from wharfline.site import Site
from wharfline.sources import storage

logger = logging.getLogger(__name__)

_UNSETTLED, _SETTLED = "UNSETTLED", "SETTLED"
_FILE_KEY = ["target_table", "load_type", "config_id", "source_path"]


def process_once(
    site: Site,
    files: DataFrame,
    run: Run,
    job: str,
    rules: TypeRules = TypeRules(),
    resume: bool = False,
    is_partial: bool = False,
) -> DataFrame:
    """Run `process_files` idempotently, so `job` can be restarted at any point without duplicating rows.

    With `resume`, targets are checked for unaudited rows even if no interrupted run is recorded. An `is_partial`
    run covers only some of the job's files, so it cannot mark an earlier interrupted run as finished.
    """
    job_states = {
        name: storage.read_text(f"{site.job_notes}/{name}")
        for name in storage.list_names(site.job_notes)
    }
    if unfinished_jobs := [
        name for name, state in job_states.items() if state != _SETTLED
    ]:
        logger.warning(
            "A run of %s did not finish, so run %s first looks for its rows.",
            " and ".join(unfinished_jobs),
            run.id,
        )
    if unfinished_jobs or resume:
        files = with_unaudited_row_counts(site, files, run)
    storage.write_text(f"{site.job_notes}/{job}", _UNSETTLED)
    outcomes = process_files(site, files, run, rules)
    if not (is_partial and job in unfinished_jobs):
        storage.write_text(f"{site.job_notes}/{job}", _SETTLED)
    return outcomes


def with_unaudited_row_counts(
    site: Site, files: DataFrame, run: Run, own_rows_only: bool = False
) -> DataFrame:
    """Add each APPEND file's count of unaudited target rows and the `run_id` of its latest unaudited load.

    Lineage is filtered to these files during the scan. With `own_rows_only`, only rows written
    under this run's id are counted.
    """
    append_files = materialize_with_size_stats(
        files.filter("load_type = 'APPEND'").select(*_FILE_KEY)
    )
    target_names = append_files.select("target_table").distinct().collect()
    if not (
        tables := [
            table
            for (name,) in target_names
            if (table := site.table(name)).has_lineage()
        ]
    ):
        return files
    load_key_exprs = [
        f"{name} AS {audit_column}" for name, audit_column in LOAD_KEY.items()
    ]
    lineage = union_all(
        table.read().selectExpr(
            f"{literal(table.name)} AS target_table",
            *load_key_exprs,
            "_ingestion_timestamp",
        )
        for table in tables
    )
    if own_rows_only:
        lineage = lineage.filter(f"run_id = {literal(run.id)}")
    file_lineage = with_columns(lineage, load_type="'APPEND'").join(
        append_files, _FILE_KEY, "left_semi"
    )
    audited = (
        site.audit.read()
        .filter("status = 'SUCCESS'")
        .join(append_files, ["config_id", "source_path"], "left_semi")
    )
    unaudited = (
        file_lineage.groupBy(file_lineage.columns)
        .count()
        .join(audited, list(LOAD_KEY.values()), "left_anti")
    )
    row_counts = aggregate(
        unaudited,
        _FILE_KEY,
        found="sum(count)",
        latest="max(struct(_ingestion_timestamp, run_id))",
    )
    files_with_counts = with_columns(
        files.join(row_counts, _FILE_KEY, "left"),
        rows_present="zeroifnull(found)",
        run_id=f"coalesce(latest.run_id, {literal(run.id)})",
    )
    return files_with_counts.drop("found", "latest")
