"""Forecast each feed's daily record volume."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from wharfline.functions.sql import aggregate, with_columns
from wharfline.reports.audit import get_daily_volumes


def forecast_feed_volume(
    audit_df: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Return actual and predicted daily record counts from `start_date` for each feed with an earlier load.

    Volumes have weekly seasonality, with outliers from outages and backfills, so the forecast is the median
    for the same weekday in recent weeks. Days with no load after the feed's first load count as 0.
    """
    volumes_df = get_daily_volumes(audit_df)
    is_historical = f"load_day < DATE '{start_date}'"
    lookback_start = start_date - timedelta(weeks=lookback_weeks)
    end_date = start_date + timedelta(horizon_days - 1)
    date_range = (
        f"sequence(greatest(min(load_day), DATE '{lookback_start}'), DATE '{end_date}')"
    )
    date_spine_df = with_columns(
        aggregate(volumes_df.filter(is_historical), ["config_id"], span=date_range),
        load_day="explode(span)",
    )
    filled_df = (
        date_spine_df.drop("span")
        .join(volumes_df, ["config_id", "load_day"], "left")
        .fillna(0)
    )
    historical_median = f"median(if({is_historical}, records, NULL))"
    forecasts_df = with_columns(
        filled_df, any_day=f"{historical_median} OVER (PARTITION BY config_id)"
    ).selectExpr(
        "config_id",
        "load_day",
        "records AS actual_records",
        f"coalesce({historical_median} OVER (PARTITION BY config_id, weekday(load_day)), any_day) AS predicted_records",
    )
    return forecasts_df.filter(f"NOT {is_historical}").withColumnRenamed(
        "load_day", "forecast_day"
    )
