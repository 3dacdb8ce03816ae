"""Streaming upserts to the config table from config files that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wharfline.functions.sql import with_columns
from wharfline.operators.keys import upsert
from wharfline.plans.registration import (
    accepted_rows,
    as_versions,
    clean_uploads,
    create_control_tables,
    latest_versions,
    parse_uploads,
    record_rejections,
)
from wharfline.runtime import run_in_parallel, materialize
from wharfline.site import Site


def register_uploads(
    site: Site, uploads_df: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Upsert a stream of uploads into the config table. A late-arriving upload never overwrites a newer one.

    The config table does not record which upload a row came from, so the `feed_versions` control table
    tracks each feed's latest upload. It is written first, and both writes are idempotent.
    """
    create_control_tables(site)
    versions_table = site.control_table("feed_versions")

    def upsert_configs(accepted_df: DataFrame) -> None:
        config_df = site.config.read()
        versions_df = as_versions(accepted_df)
        # Feeds registered before their first upload keep their creation time; others use their earliest upload time.
        registered_df = config_df.selectExpr(
            "config_id", "created_timestamp AS registered_at"
        )
        if versions_table.exists():
            existing_df = versions_table.read()
            versions_df = versions_df.unionByName(existing_df.drop("registered_at"))
            registered_df = upsert(registered_df, existing_df, ["config_id"])
        latest_df = versions_table.replace(
            latest_versions(versions_df).join(registered_df, "config_id", "left")
        )
        latest_df = with_columns(
            latest_df, created_timestamp="coalesce(registered_at, created_timestamp)"
        )
        site.config.replace(upsert(config_df, latest_df, ["config_id"]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = materialize(clean_uploads(parse_uploads(batch_df)))
        run_in_parallel(
            site.spark,
            [
                lambda: record_rejections(site, cleaned_df),
                lambda: upsert_configs(accepted_rows(cleaned_df)),
            ],
        )

    return uploads_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
