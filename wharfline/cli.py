"""Command-line interface with one subcommand per job, run against the site given by the options."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wharfline.model import Run, utc_now
from wharfline.plans import ingestion, maintenance, recovery, registration
from wharfline.plans.admission import TypeRules
from wharfline.plans.feeds import ALL_FEEDS, resolve_feeds
from wharfline.reports import archive, audit, contents, feeds, landing, targets
from wharfline.runtime import STARTUP_SETTINGS
from wharfline.site import Listing, Site
from wharfline.sources.bodies import read_chunks
from wharfline.streaming.ingestion import (
    ingest_arrivals,
    read_stream_audit,
    watch_folder,
)

REPORTS: dict[str, Callable[[Site], DataFrame]] = {
    "feeds": lambda site: feeds.list_feeds(site.config.read()),
    "settings": lambda site: feeds.validate_feed_settings(
        site.config.read(), _list_landing_folders(site)
    ),
    "unlistable": lambda site: feeds.find_unlistable_folders(
        site.config.read(), _list_landing_folders(site)
    ),
    "conflicts": lambda site: feeds.find_feed_conflicts(
        site.config.read(), _list_landing_folders(site)
    ),
    "tables": lambda site: feeds.namespace_tables(site.config.read(), site.catalog()),
    "targets": feeds.target_status,
    "files": lambda site: landing.discover_files(
        site.config.read(), _list_landing_folders(site), site.audit.read()
    ),
    "backlog": lambda site: landing.summarize_landing_backlog(
        site.config.read(), _list_landing_folders(site), site.audit.read(), utc_now()
    ),
    "unclaimed": lambda site: landing.find_unclaimed_files(
        site.config.read(), _list_landing_folders(site), utc_now()
    ),
    "records": lambda site: contents.count_records(_read_landing_chunks(site)),
    "malformed": lambda site: contents.find_malformed_lines(_read_landing_chunks(site)),
    "csv-schemas": lambda site: contents.csv_schemas(_read_landing_chunks(site)),
    "json-schemas": lambda site: contents.json_schemas(_read_landing_chunks(site)),
    "header-drift": lambda site: contents.detect_header_drift(
        _read_landing_chunks(site)
    ),
    "last-run": lambda site: audit.build_run_report(site.audit.read()),
    "runs": lambda site: audit.summarize_runs(site.audit.read()),
    "volumes": lambda site: audit.build_load_volume_rollup(site.audit.read()),
    "freshness": lambda site: audit.get_feed_freshness(
        site.config.read(), site.audit.read()
    ),
    "failures": lambda site: audit.summarize_failure_causes(site.audit.read()),
    "outages": lambda site: audit.find_failure_streaks(site.audit.read()),
    "retries": lambda site: audit.get_file_retry_history(site.audit.read()),
    "missing": lambda site: audit.find_missing_deliveries(site.audit.read()),
    "anomalies": lambda site: audit.detect_volume_anomalies(site.audit.read()),
    "moves": lambda site: archive.reconcile_moved_files(
        site.config.read(), site.audit.read(), _list_moved_files(site)
    ),
    "retention": lambda site: archive.summarize_retention(
        archive.add_expiry_status(
            site.config.read(), _list_moved_files(site), utc_now()
        )
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows of its result and optionally write the full result to Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark_conf = STARTUP_SETTINGS | dict(
        setting.split("=", 1) for setting in options.conf
    )
    spark = (
        SparkSession.builder.appName("wharfline").config(map=spark_conf).getOrCreate()
    )
    try:
        result_df = options.job(
            Site(spark, options.warehouse, options.root, options.control_schema),
            options,
        )
    except LookupError as error:
        raise SystemExit(str(error)) from error
    if options.output:
        result_df.write.parquet(options.output)
    result_df.show(options.rows, truncate=False)


def _set_up(site: Site, options: argparse.Namespace) -> DataFrame:
    """Create the control tables if they are absent, and register the feeds of config files."""
    registration.create_control_tables(site, options.reset)
    if options.config and not _register_configs(site, options):
        raise SystemExit(
            "A config file was rejected; none of its rows were registered."
        )
    return feeds.list_feeds(site.config.read())


def _ingest(site: Site, options: argparse.Namespace) -> DataFrame:
    """Load the pending files of the active feeds, and show the run's audit rows."""
    if options.config:
        _register_configs(site, options)
    run = Run(options.run_id) if options.run_id else Run()
    ingestion.ingest(
        site, run, options.only, _build_type_rules(options), options.resume
    )
    return audit.build_run_report(site.audit.read(), run.id)


def _dry_run(site: Site, options: argparse.Namespace) -> DataFrame:
    """Show what ingest would do with each pending file, changing nothing."""
    return ingestion.dry_run(site, options.only, _build_type_rules(options))


def _watch(site: Site, options: argparse.Namespace) -> DataFrame:
    """Load the files of APPEND feeds that have appeared below a folder since the checkpoint."""
    writer = ingest_arrivals(
        site, watch_folder(site, options.folder), options.checkpoint
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
    return read_stream_audit(site, options.checkpoint)


def _reload(site: Site, options: argparse.Namespace) -> DataFrame:
    """Load the files that arrived again under a name that was loaded before."""
    results_df = recovery.reload_redelivered(site, Run())
    return results_df.select(
        "config_id", "source_path", "status", "records_written", "error_message"
    )


def _replay(site: Site, options: argparse.Namespace) -> DataFrame:
    """Retry the quarantined files under the current settings."""
    return recovery.replay_quarantined(site, Run())


def _archive_loaded_files(site: Site, options: argparse.Namespace) -> DataFrame:
    """Archive the files that were loaded but never moved."""
    return recovery.finish_stalled_moves(site)


def _restore(site: Site, options: argparse.Namespace) -> DataFrame:
    """Reload from the archive the loads whose rows are gone from an appended table."""
    return recovery.restore_lost_loads(site, Run(), options.table)


def _roll_back(site: Site, options: argparse.Namespace) -> DataFrame:
    """Remove the rows of a run, by default the latest, from an appended table."""
    return maintenance.rollback_run(site.table(options.table), options.run_id)


def _purge_duplicate_loads(site: Site, options: argparse.Namespace) -> DataFrame:
    """Keep only the latest load of each file in a table."""
    return maintenance.deduplicate_loads(site.table(options.table))


def _compact(site: Site, options: argparse.Namespace) -> DataFrame:
    """Rewrite a table as few large files, laid out by load day."""
    return maintenance.summarize_files_by_day(
        maintenance.compact(site.table(options.table))
    )


def _reconcile(site: Site, options: argparse.Namespace) -> DataFrame:
    """Compare the audited counts of each load of a table with the rows that it has."""
    return targets.reconcile_counts(
        site.audit.read(), {options.table: site.table(options.table).read()}
    )


def _show(site: Site, options: argparse.Namespace) -> DataFrame:
    """Show the rows of a table."""
    return site.table(options.table).read()


def _sql(site: Site, options: argparse.Namespace) -> DataFrame:
    """Run a query in which catalog.schema.table is called catalog__schema.table."""
    site.register_tables()
    return site.spark.sql(options.query)


def _report(site: Site, options: argparse.Namespace) -> DataFrame:
    """Report on the feeds, their folders or the audit trail."""
    return REPORTS[options.name](site)


def _register_configs(site: Site, options: argparse.Namespace) -> bool:
    """Register the config files, show any validation errors and return whether all files were accepted."""
    violations_df = registration.register_feeds(
        site, registration.read_config_files(site.spark, options.config)
    )
    if violations_df.isEmpty():
        return True
    violations_df.show(options.rows, truncate=False)
    return False


def _build_type_rules(options: argparse.Namespace) -> TypeRules:
    return TypeRules(options.widen, options.same_kind, options.text)


def _list_landing_folders(site: Site) -> Listing:
    return site.list_folders(resolve_feeds(site.config.read()))


def _read_landing_chunks(site: Site) -> DataFrame:
    return read_chunks(
        ingestion.build_manifest(site).claimed.filter("settings_problem IS NULL"),
        site.locate,
    )


def _list_moved_files(site: Site) -> DataFrame:
    folders_df = resolve_feeds(site.config.read()).selectExpr(
        "explode(array(archive_folder, error_folder)) AS folder"
    )
    return site.list_folders(folders_df).files


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wharfline", description="Load file feeds into Parquet tables on Spark."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the control tables and the targets",
    )
    parser.add_argument(
        "--root", default="", help="put in front of every path from the config table"
    )
    parser.add_argument(
        "--control-schema", default="control", help="the schema of the control tables"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting as KEY=VALUE"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--output", help="a new folder in which to store the whole result as Parquet"
    )

    argument_specs = {
        "--config": {
            "help": "a config file, or a folder of them, whose feeds to register"
        },
        "--reset": {
            "action": "store_true",
            "help": "start the config and audit tables over",
        },
        "--only": {
            "default": ALL_FEEDS,
            "help": "a SQL condition that picks feeds, such as 'config_id = 7'",
        },
        "--widen": {
            "action": "store_true",
            "help": "widen declared columns where no stored value changes",
        },
        "--same-kind": {
            "action": "store_true",
            "help": "fail Parquet files with another kind of type than declared",
        },
        "--text": {
            "action": "append",
            "default": [],
            "help": "a CSV column that stays as it is written",
        },
        "--resume": {
            "action": "store_true",
            "help": "first look in the targets for rows without an audit row",
        },
        "--run-id": {"help": "the id of the run"},
        "table": {"help": "the table, as catalog.schema.table"},
        "--every": {"help": "keep watching at this interval, such as '1 minute'"},
        "folder": {"help": "a folder that holds landing folders"},
        "checkpoint": {"help": "the folder in which the stream keeps its progress"},
        "query": {"help": "a Spark SQL query"},
        "name": {"choices": REPORTS},
    }
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for name, job, *argument_names in (
        ("setup", _set_up, "--config", "--reset"),
        (
            "ingest",
            _ingest,
            "--config",
            "--only",
            "--widen",
            "--same-kind",
            "--text",
            "--resume",
            "--run-id",
        ),
        ("dry-run", _dry_run, "--only", "--widen", "--same-kind", "--text"),
        ("watch", _watch, "folder", "checkpoint", "--every"),
        ("reload", _reload),
        ("replay", _replay),
        ("finish-moves", _archive_loaded_files),
        ("restore", _restore, "table"),
        ("roll-back", _roll_back, "table", "--run-id"),
        ("purge", _purge_duplicate_loads, "table"),
        ("compact", _compact, "table"),
        ("reconcile", _reconcile, "table"),
        ("show", _show, "table"),
        ("sql", _sql, "query"),
        ("report", _report, "name"),
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **argument_specs[argument_name])
    return parser
