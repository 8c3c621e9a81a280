"""Forecast hourly views from daily and weekly seasonality.

A category's forecast is its mean hourly views multiplied by an hour-of-day factor and a
day-of-week factor. A few weeks of data are too sparse for a small category, so its
factors are shrunk toward the shop-wide factors until it has enough views of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty
from footfall.functions.time import HOUR, floor_div, to_micros, period_index
from footfall.models.holdout import Cutoff
from footfall.operators.counts import count_views
from footfall.operators.events import views
from footfall.storage.scratch import materialize

# Number of views in a time slot at which the observed factor and its prior have equal weight.
_SMOOTHING_PRIOR_VIEWS = 300


def forecast_views(envelopes: DataFrame, cutoff: Cutoff, hours: int = 168) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` views from the cutoff on, per known category."""
    hour, cutoff_hour = F.col("hour"), cutoff.day * 24
    views_df = views(envelopes, "category", "arrived_at").filter(non_empty("category"))
    hourly_df = count_views(
        views_df, "category", period_index("arrived_at", HOUR).alias("hour")
    )
    hourly_df = materialize(hourly_df, "hourly-views")
    history_df = hourly_df.filter(hour < cutoff_hour)

    history_days = range(cutoff.first_day, max(cutoff.day, cutoff.first_day + 1))
    hour_of_day = F.pmod(hour, 24).cast("int")
    weekday = F.pmod(floor_div(hour, 24), 7).cast("int")
    agg_exprs = [
        F.sum("cnt").alias("total"),
        _sum_views_by_slot(hour_of_day, 24).alias("by_hour"),
        _sum_views_by_slot(weekday, 7).alias("by_weekday"),
    ]
    shop_totals = history_df.agg(*agg_exprs).first()
    hour_shares = [1 / 24] * 24
    weekday_shares = [
        sum(day % 7 == slot for day in history_days) / len(history_days)
        for slot in range(7)
    ]
    forecast = (
        F.col("total")
        / (24 * len(history_days))
        * _seasonal_factor(
            "by_hour", hour_of_day, hour_shares, shop_totals.by_hour, flat_views=10
        )
        * _seasonal_factor(
            "by_weekday",
            weekday,
            weekday_shares,
            shop_totals.by_weekday,
            flat_views=_SMOOTHING_PRIOR_VIEWS,
        )
    )
    return (
        history_df.groupBy("category")
        .agg(*agg_exprs)
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(cutoff_hour), F.lit(cutoff_hour + hours - 1))),
        )
        .join(hourly_df, ["category", "hour"], "left")
        .select(
            "category",
            F.timestamp_micros(hour.cast("bigint") * to_micros(HOUR)).alias(
                "hour_start"
            ),
            forecast.alias("forecast"),
            F.coalesce("cnt", F.lit(0)).alias("actual"),
        )
    )


def _sum_views_by_slot(slot: Column, num_slots: int) -> Column:
    """Aggregate views into an array with one total per time slot of a seasonal cycle."""
    return F.array(
        *[
            F.coalesce(F.sum(F.when(slot == n, F.col("cnt"))), F.lit(0))
            for n in range(num_slots)
        ]
    )


def _seasonal_factor(
    category_views_col: str,
    slot: Column,
    time_shares: list[float],
    shop_views: list[int],
    flat_views: int,
) -> Column:
    """Return the smoothed ratio of a category's observed to expected views in a time slot.

    Expected views are proportional to the slot's share of time. The ratio is shrunk toward
    the shop-wide factor, which is itself shrunk toward 1 with a pseudocount of ``flat_views``.
    """
    shop_factors = [
        (slot_views + flat_views) / (sum(shop_views) * share + flat_views)
        for slot_views, share in zip(shop_views, time_shares)
    ]
    smoothed_views = (
        F.col(category_views_col)[slot]
        + _SMOOTHING_PRIOR_VIEWS * F.lit(shop_factors)[slot]
    )
    return smoothed_views / (
        F.col("total") * F.lit(time_shares)[slot] + _SMOOTHING_PRIOR_VIEWS
    )
