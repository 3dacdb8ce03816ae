"""Predict which feeds will fail in their next run, using logistic regression on their run history."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns, timestamp_literal
from wharfline.reports.audit import summarize_feed_runs
from wharfline.runtime import materialize

_FEATURES = (
    "last_failed",
    "last_loaded_nothing",
    "second_last_failed",
    "third_last_failed",
    "log_failure_odds",
)
# Pseudocounts of failed and successful runs, which provide the prior for a feed with no history.
_ASSUMED_BAD_RUNS, _ASSUMED_GOOD_RUNS = 1, 15


def predict_feed_failure(audit_df: DataFrame, train_before: datetime) -> DataFrame:
    """Train on runs before `train_before`; return the `failed` label and predicted `risk` for each remaining feed run."""
    features_df = materialize(_with_features(summarize_feed_runs(audit_df)))
    is_training = f"at < {timestamp_literal(train_before)}"
    risk_expr = _fit_risk_model(features_df.filter(is_training))
    return features_df.filter(f"NOT {is_training}").selectExpr(
        "config_id", "run_id", "failed", f"{risk_expr} AS risk"
    )


def _with_features(runs_df: DataFrame) -> DataFrame:
    """Build point-in-time features for each run from the feed's runs that ended before it started.

    Runs may overlap, so each produces two events in the feed's timeline: a start event, where its
    features are computed, and an end event, where its outcome becomes available.
    """
    events_df = runs_df.selectExpr(
        "*",
        "stack(2, started_at, false, greatest(started_at, ended_at), true) AS (at, is_end)",
    )
    end_event_window = "OVER (PARTITION BY config_id ORDER BY is_end, at, run_id)"
    recent_outcomes = f"""
        struct(failed AS last_failed,
               failed AND NOT loaded AS last_loaded_nothing,
               lag(failed AND is_end, 1) {end_event_window} AS second_last_failed,
               lag(failed AND is_end, 2) {end_event_window} AS third_last_failed)"""
    cumulative_window = "OVER (PARTITION BY config_id ORDER BY at, is_end, run_id)"
    smoothed_failures = (
        f"count_if(is_end AND failed) {cumulative_window} + {_ASSUMED_BAD_RUNS}"
    )
    smoothed_successes = (
        f"count_if(is_end AND NOT failed) {cumulative_window} + {_ASSUMED_GOOD_RUNS}"
    )
    history_df = with_columns(
        with_columns(events_df, recent=f"if(is_end, {recent_outcomes}, NULL)"),
        recent=f"last(recent) IGNORE NULLS {cumulative_window}",
        log_failure_odds=f"round(ln(({smoothed_failures}) / ({smoothed_successes})), 1)",
    )
    features_df = history_df.filter("NOT is_end").select(
        "config_id", "run_id", "at", "failed", "recent.*", "log_failure_odds"
    )
    return features_df.fillna(False)


def _fit_risk_model(training_df: DataFrame) -> str:
    """Fit the model and return it as a SQL expression over the feature columns."""
    # Four booleans and one rounded number have few combinations, so train on a small table weighted by row count.
    weighted_df = aggregate(
        training_df, [*_FEATURES, "double(failed) AS label"], weight="count(*)"
    )
    weighted_df = materialize(
        weighted_df.coalesce(1).sortWithinPartitions(*weighted_df.columns)
    )
    if weighted_df.select("label").distinct().count() < 2:
        return f"{_ASSUMED_BAD_RUNS} / {_ASSUMED_BAD_RUNS + _ASSUMED_GOOD_RUNS}"
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        weighted_df
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(assembled_df)
    terms = " + ".join(
        f"{coefficient:e} * double({name})"
        for name, coefficient in zip(_FEATURES, model.coefficients)
    )
    return f"1 / (1 + exp(-({model.intercept:e} + {terms})))"
