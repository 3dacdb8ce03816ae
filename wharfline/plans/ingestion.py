"""The main ingestion job: load active feeds from their landing folders into their target tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wharfline.functions.sql import literal
from wharfline.model import MAX_MESSAGE_LENGTH, Run
from wharfline.plans.admission import TypeRules, validate_and_plan_writes
from wharfline.plans.discovery import (
    claim_files,
    get_idle_feed_outcomes,
    get_already_loaded_outcomes,
    with_load_history,
)
from wharfline.plans.feeds import ALL_FEEDS, resolve_feeds
from wharfline.plans.loading import write_audit
from wharfline.plans.restarts import process_once
from wharfline.runtime import run_in_parallel, materialize, passing_scratch
from wharfline.site import Listing, Site
from wharfline.sources.deliveries import describe


class Manifest(NamedTuple):
    """A run's resolved feeds, landing folder listing, and claimed files with their load history."""

    feeds: DataFrame
    listing: Listing
    claimed: DataFrame

    @property
    def pending(self) -> DataFrame:
        """The claimed files that their feed has never loaded."""
        return self.claimed.filter("is_pending")


def ingest(
    site: Site,
    run: Run,
    feed_filter: str = ALL_FEEDS,
    rules: TypeRules = TypeRules(),
    resume: bool = False,
) -> DataFrame:
    """Load every pending file, audit every outcome, and return one row per pending file.

    A failing feed or file does not block the others.

    Args:
        feed_filter: A SQL predicate that selects which resolved feeds to run.
        rules: How to handle types that differ from the target schema.
        resume: First check the targets for rows that were written but not audited. This scans their lineage
            columns, so by default it happens only after an interrupted run of this site.
    """
    with passing_scratch(site.spark):
        manifest = build_manifest(site, feed_filter)
        load_pending = partial(
            process_once,
            site,
            manifest.pending,
            run,
            "ingest",
            rules,
            resume,
            is_partial=feed_filter != ALL_FEEDS,
        )
        outcomes, _ = run_in_parallel(
            site.spark, [load_pending, partial(audit_skips, site, manifest, run)]
        )
    return outcomes


def dry_run(
    site: Site, feed_filter: str = ALL_FEEDS, rules: TypeRules = TypeRules()
) -> DataFrame:
    """Read and validate the pending files as `ingest` would, without loading, auditing or moving them.

    Each file's `action` is LOAD, SUPERSEDE if a later file overwrites its target, or REJECT with a `reason`.
    """
    with passing_scratch(site.spark):
        checked_files, _ = validate_and_plan_writes(
            site,
            describe(build_manifest(site, feed_filter).pending, site.locate),
            rules,
        )
    action = "CASE WHEN fault IS NOT NULL THEN 'REJECT' WHEN is_superseded THEN 'SUPERSEDE' ELSE 'LOAD' END"
    reason = f"left(fault, {MAX_MESSAGE_LENGTH}) AS reason"
    return checked_files.selectExpr(
        "config_id",
        "source_path",
        "target_table",
        "records",
        f"{action} AS action",
        reason,
    )


def build_manifest(site: Site, feed_filter: str = ALL_FEEDS) -> Manifest:
    """List the landing folders and materialize the files claimed by the selected feeds.

    Files are matched against all active feeds before filtering, so a partial run never loads a file that
    a full run would assign to another feed.
    """
    feeds = resolve_feeds(site.config.read()).filter("is_active")
    listing = site.list_folders(feeds.filter(feed_filter))
    claimed_files = with_load_history(
        claim_files(feeds, listing).filter(feed_filter), site.audit.read(), listing
    )
    return Manifest(feeds.filter(feed_filter), listing, materialize(claimed_files))


def audit_skips(site: Site, manifest: Manifest, run: Run) -> DataFrame:
    """Write and return audit rows for feeds with no files and for files that are already loaded."""
    return write_audit(
        site,
        get_idle_feed_outcomes(*manifest).union(
            get_already_loaded_outcomes(manifest.claimed)
        ),
        run,
    )


def run_audit(site: Site, run: Run) -> DataFrame:
    """Return the stored audit rows for a run."""
    return site.audit.read().filter(f"run_id = {literal(run.id)}")
