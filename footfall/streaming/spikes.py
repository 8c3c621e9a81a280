"""Alerts for products whose view rate spikes above its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import non_empty
from footfall.functions.time import format_interval, to_micros
from footfall.operators.envelopes import decode
from footfall.operators.events import views
from footfall.operators.trailing import HOUR_BY_TEN_MINUTES, TrailingWindow
from footfall.sinks.publish import Sink
from footfall.storage.scratch import cached
from footfall.streaming.stream import Queries, Stream, backlog_first


@backlog_first
def publish_spikes(
    stream: Stream,
    destination: Sink,
    baseline: TrailingWindow = HOUR_BY_TEN_MINUTES,
    factor: int = 3,
    min_views: int = 5,
) -> Queries:
    """Publish an alert when a product's view rate in a period exceeds ``factor`` times its baseline.

    A period is one slide of ``baseline``, and the baseline rate is measured over the
    window that ends where the period starts. No alert is raised for periods with fewer
    than ``min_views`` views, or until a full window has elapsed since the first message.
    """
    view_count = F.col("cnt")
    is_spike = (view_count >= min_views) & (
        view_count * baseline.size > F.col("previous_hour") * factor
    )

    def publish_batch(periods_df: DataFrame, batch_name: str) -> None:
        with cached(periods_df):
            (earliest_micros,) = periods_df.agg(
                F.unix_micros(F.min("first_arrival"))
            ).first()
            if earliest_micros is None:
                return
            # Periods close in order, so the first one contains the stream's earliest arrival.
            warmup_end = int(
                stream.remember("first-arrival", earliest_micros)
            ) + to_micros(baseline.length)
            spikes_df = periods_df.filter(
                non_empty("products")
                & is_spike
                & (F.unix_micros("period_start") >= warmup_end)
            )
            destination.publish(spikes_df.drop("first_arrival"), batch_name)

    return stream.for_each_batch(
        _count_periods_with_baseline(stream, baseline), publish_batch
    )


def _count_periods_with_baseline(stream: Stream, baseline: TrailingWindow) -> DataFrame:
    """Count each product's views per closed period and in the preceding baseline window."""
    period = format_interval(baseline.slide)
    span = format_interval(baseline.length + baseline.slide)
    views_df = views(
        decode(stream.messages(), ["products"]), "arrived_at", "products", outer=True
    )
    last_period_count = F.max_by("cnt", "period_start")
    micros_to_window_end = F.unix_micros("window.end") - F.unix_micros("period_start")
    return (
        stream.watermarked(views_df)
        .groupBy(F.window("arrived_at", period), "products")
        .agg(F.count("*").alias("cnt"), F.min("arrived_at").alias("first_arrival"))
        .withColumn("period_start", F.col("window.start"))
        .groupBy(F.window("window", span, period), "products")
        .agg(
            F.max("period_start").alias("period_start"),
            last_period_count.alias("cnt"),
            (F.sum("cnt") - last_period_count).alias("previous_hour"),
            F.min("first_arrival").alias("first_arrival"),
        )
        .filter(micros_to_window_end == to_micros(baseline.slide))
        .select("period_start", "products", "cnt", "previous_hour", "first_arrival")
    )
