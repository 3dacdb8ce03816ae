"""Control table setup, feed registration and config reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharfline.plans import registration
from wharfline.queries.rehearsal import (
    ALL_TABLES,
    CONFIG,
    create_listed_targets,
    create_sandbox,
)
from wharfline.queries.snapshot import Snapshot
from wharfline.reports import feeds


def setup_control_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run first-time setup: create the control tables, load the latest valid config file, and return the config."""
    snapshot = Snapshot(spark, folder)
    site = create_sandbox(snapshot)
    registration.register_feeds(
        site, _parse_uploads(snapshot), at=snapshot.now, newest_only=True
    )
    return site.config.read()


def register_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every valid config file into the config table in upload order, and return the stored table."""
    snapshot = Snapshot(spark, folder)
    site = create_sandbox(snapshot, CONFIG)
    registration.register_feeds(site, _parse_uploads(snapshot))
    return site.config.read()


def parse_config_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return all config file rows, typed and standardised but not yet deduplicated or validated."""
    return registration.standardise_settings(
        _parse_uploads(Snapshot(spark, folder))
    ).drop("uploaded_at")


def config_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation errors of rejected config files: missing required values and unknown load types."""
    return registration.violations(
        registration.clean_uploads(_parse_uploads(Snapshot(spark, folder)))
    )


def config_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-feed changes in each accepted config file; the config table keeps only the latest state."""
    snapshot = Snapshot(spark, folder)
    accepted = registration.accepted_rows(
        registration.clean_uploads(_parse_uploads(snapshot))
    )
    return feeds.get_config_change_history(snapshot.config, accepted)


def list_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """List all feeds as stored, including inactive ones, ordered by id."""
    return feeds.list_feeds(Snapshot(spark, folder).config)


def active_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """List the active feeds in processing order."""
    return feeds.list_feeds(Snapshot(spark, folder).config, active_only=True)


def check_feed_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed with its resolved delimiter and the first setting that would prevent it from loading."""
    snapshot = Snapshot(spark, folder)
    return feeds.validate_feed_settings(snapshot.config, snapshot.listing)


def feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find active feeds whose files another feed claims, or whose rows another feed would overwrite."""
    snapshot = Snapshot(spark, folder)
    return feeds.find_feed_conflicts(snapshot.config, snapshot.listing)


def list_namespace_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List all tables in the schemas that active feeds write to, plus targets that do not exist yet."""
    snapshot = Snapshot(spark, folder)
    return feeds.namespace_tables(snapshot.config, snapshot["catalog_tables"])


def target_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each active feed's target table exists, and its row count, before any run."""
    site = create_sandbox(Snapshot(spark, folder), *ALL_TABLES)
    create_listed_targets(site)
    return feeds.target_status(site)


def _parse_uploads(snapshot: Snapshot) -> DataFrame:
    return registration.parse_uploads(snapshot["config_uploads"])
