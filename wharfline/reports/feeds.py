"""Reports on the config table: invalid settings, conflicting feeds, targets and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns, literal
from wharfline.model import (
    FEED_ATTRIBUTES,
    FLAG,
    LONG,
    MAX_MESSAGE_LENGTH,
    TEXT,
    columns,
)
from wharfline.operators.keys import join_skewed
from wharfline.operators.ordering import with_adjacent_rows
from wharfline.plans.discovery import (
    UNLISTABLE_MESSAGE,
    match_files,
    with_discovery_error,
)
from wharfline.plans.feeds import resolve_feeds
from wharfline.runtime import create_small_dataframe, union_all
from wharfline.site import Listing, Site


def list_feeds(config: DataFrame, active_only: bool = False) -> DataFrame:
    """Return the feeds as stored, in execution order. A null `active_flag` counts as inactive."""
    return (config.filter("active_flag") if active_only else config).orderBy(
        "config_id"
    )


def validate_feed_settings(config: DataFrame, listing: Listing) -> DataFrame:
    """Return every feed with its resolved delimiter and the first config error that would prevent it from loading."""
    no_destination = (
        "if(archive_folder IS NULL OR error_folder IS NULL, 'NO_DESTINATION', NULL)"
    )
    problem = f"coalesce(reach_problem, settings_problem, {no_destination}) AS problem"
    feeds = with_discovery_error(resolve_feeds(config), listing)
    return feeds.selectExpr(
        "config_id", "is_active", "target_table", "delimiter", problem
    )


def find_unlistable_folders(config: DataFrame, listing: Listing) -> DataFrame:
    """Find active feeds whose landing folder could not be listed, with the `cause` and the storage error message."""
    message = f"left(concat({UNLISTABLE_MESSAGE}, ' Error: ', listing_error), {MAX_MESSAGE_LENGTH}) AS error_message"
    failed_feeds = (
        resolve_feeds(config).filter("is_active").join(listing.failures, "folder")
    )
    return failed_feeds.selectExpr(
        "config_id", "source_name", "folder", "cause", message
    )


def find_feed_conflicts(config: DataFrame, listing: Listing) -> DataFrame:
    """Find active feeds whose files another feed claims (SHADOWED) or whose rows another replaces (OVERWRITTEN)."""
    feeds = resolve_feeds(config).filter("is_active")
    target_key = ["target_table"]
    shadowed_files = match_files(feeds, listing).filter("config_id != claimed_by")
    shadowed = aggregate(
        shadowed_files, ["config_id", "claimed_by AS other_config_id"], files="count(*)"
    )
    # The highest ID among the other overwriting feeds is always in the target's top two, which avoids a pairwise join.
    overwrite_feeds = feeds.filter("load_type = 'OVERWRITE'")
    ranked = with_columns(
        overwrite_feeds,
        place="row_number() OVER (PARTITION BY target_table ORDER BY config_id DESC)",
    )
    top_two = aggregate(
        ranked.filter("place <= 2"), target_key, last_ids="collect_list(config_id)"
    )
    overwritten = join_skewed(feeds, top_two, target_key, "inner").selectExpr(
        "'OVERWRITTEN' AS conflict",
        "config_id",
        "array_max(array_remove(last_ids, config_id)) AS other_config_id",
    )
    return union_all(
        [shadowed.selectExpr("'SHADOWED' AS conflict", "*"), overwritten.dropna()]
    )


def namespace_tables(config: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the tables in the schemas that active feeds write to, including targets that do not exist yet.

    `catalog` has `table_catalog`, `table_schema` and `table_name`, as an information schema does.
    """
    table_key = ["table_catalog", "table_schema", "table_name"]
    targets = (
        config.filter("active_flag")
        .groupBy("target_catalog", "target_schema", "target_table")
        .count()
    )
    targets = targets.toDF(*table_key, "active_feeds")
    existing = catalog.join(targets, table_key[:2], "left_semi").selectExpr(
        *table_key, "true AS table_exists"
    )
    return existing.join(targets, table_key, "full_outer").fillna(
        {"table_exists": False, "active_feeds": 0}
    )


def target_status(site: Site) -> DataFrame:
    """Report whether each active feed's target table exists and, if so, its row count."""
    schema = columns(target_table=TEXT, table_exists=FLAG, row_count=LONG)
    target_names = (
        resolve_feeds(site.config.read())
        .filter("is_active")
        .select("target_table")
        .distinct()
    )
    missing, counts = [], []
    for (name,) in target_names.collect():
        if site.table(name).exists():
            counts.append(
                site.table(name)
                .read()
                .selectExpr(literal(name), "true", "count(*)")
                .toDF(*schema.names)
            )
        else:
            missing.append((name, False, None))
    return union_all([create_small_dataframe(site.spark, missing, schema), *counts])


def get_config_change_history(
    config: DataFrame, accepted_uploads: DataFrame
) -> DataFrame:
    """Return the changes that each accepted upload makes to each of its feeds, with each version's validity period."""
    stored = config.drop("created_timestamp", "updated_timestamp")
    # The stored row has no upload time, so it sorts before every upload of its feed.
    versions = with_adjacent_rows(
        union_all([accepted_uploads, stored]),
        ["config_id"],
        ["uploaded_at", "upload_id"],
    )
    change_checks = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')"
        for name in sorted(FEED_ATTRIBUTES)
    )
    changed_columns = (
        f"if(previous IS NULL, array(), array_compact(array({change_checks})))"
    )
    action = "CASE WHEN previous IS NULL THEN 'INSERT' WHEN size(changed) = 0 THEN 'UNCHANGED' ELSE 'UPDATE' END"
    return with_columns(
        versions.filter("upload_id IS NOT NULL"), changed=changed_columns
    ).selectExpr(
        "upload_id",
        "config_id",
        f"{action} AS action",
        "changed AS changed_columns",
        "uploaded_at AS valid_from",
        "next.uploaded_at AS valid_to",
    )
