"""Predict file load durations for planning run windows.

Duration is modeled as a fixed overhead plus a per-record cost, both of which depend on the target table
and file format. One linear model is fitted per segment, using only aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns, timestamp_literal
from wharfline.operators.keys import join_skewed
from wharfline.plans.feeds import resolve_feeds
from wharfline.reports.audit import (
    LOAD_SECONDS,
    deduplicate_audit_events,
    get_successful_loads,
)

# A load's segments, from coarsest to finest. A finer segment is used once it has enough training loads.
_SEGMENTS = (
    "explode(array(array(), array(target_table), array(target_table, file_format)))"
)
_MIN_LOADS = 10


def predict_load_seconds(
    audit_df: DataFrame, config_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on loads before `train_before`; return actual and predicted seconds for each remaining load."""
    is_training = f"start_timestamp < {timestamp_literal(train_before)} AS is_earlier"
    load_columns = (
        "config_id",
        "target_table",
        "greatest(records_read, 0) AS records",
        f"{LOAD_SECONDS} AS actual_seconds",
    )
    formats_df = resolve_feeds(config_df).select("config_id", "file_format")
    loads_df = with_columns(
        deduplicate_audit_events(
            get_successful_loads(audit_df), *load_columns, is_training
        ).join(formats_df, "config_id", "left"),
        segment=_SEGMENTS,
    )

    finest_segment_prediction = "max_by(fixed + per_record * records, size(segment)) FILTER (WHERE fixed IS NOT NULL)"
    return aggregate(
        join_skewed(
            loads_df.filter("NOT is_earlier"),
            _fit_linear_models(loads_df.filter("is_earlier")),
            ["segment"],
        ),
        ["audit_id", "config_id", "actual_seconds"],
        predicted_seconds=f"round(greatest({finest_segment_prediction}, 0D), 3)",
    )


def _fit_linear_models(loads_df: DataFrame) -> DataFrame:
    """Fit least squares per segment to each size bucket's log-averaged duration, limiting the effect of outliers.

    Sums use exact decimal arithmetic, so the fit does not depend on how the rows are partitioned.
    """
    size_buckets_df = aggregate(
        loads_df,
        ["segment", "floor(log2(records + 1))"],
        n="count(*)",
        x="avg(records)",
        y="expm1(avg(CAST(log1p(greatest(actual_seconds, 0)) AS decimal(12, 8))))",
    )
    moments = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    weighted_means = {
        name: f"double(sum(try_cast(n * {term} AS decimal(38, 6)))) / sum(n)"
        for name, term in moments.items()
    }
    segments_df = aggregate(
        size_buckets_df, ["segment"], n="sum(n)", **weighted_means
    ).filter(f"n >= {_MIN_LOADS} OR size(segment) = 0")
    # The last two denominator terms regularize the slope toward zero when all files are about the same size.
    slopes_df = with_columns(
        segments_df,
        per_record="greatest((xy - x * y) / (xx - x * x + 0.001 * x * x + 1), 0)",
    )
    return slopes_df.selectExpr("segment", "per_record", "y - per_record * x AS fixed")
