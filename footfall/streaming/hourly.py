"""Jobs that incrementally maintain tables of hourly view counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import digest
from footfall.functions.time import (
    HOUR,
    MINUTE,
    declared_millis,
    format_interval,
    to_micros,
    period_start,
)
from footfall.operators.counts import count_views, sum_counts
from footfall.operators.envelopes import decode, extract_message_views
from footfall.operators.events import count_view_events, is_view, views
from footfall.schemas import GROUP, GROUP_SCHEMA
from footfall.storage.deltas import DeltaTable
from footfall.storage.files import write_batch
from footfall.storage.scratch import cached
from footfall.streaming.stream import Queries, Stream, backlog_first


def get_deduplicated_table(spark: SparkSession, path: str) -> DeltaTable:
    """Return the table maintained by ``count_without_resends``."""
    return _get_hourly_table(spark, path, ["cnt"])


def get_device_time_table(spark: SparkSession, path: str) -> DeltaTable:
    """Return the table maintained by ``count_by_device_time``."""
    return _get_hourly_table(spark, path, ["on_time", "late"])


def _get_hourly_table(
    spark: SparkSession, path: str, counters: list[str]
) -> DeltaTable:
    columns = [
        "hour_start timestamp",
        GROUP_SCHEMA,
        *[f"{name} bigint" for name in counters],
    ]
    return DeltaTable(
        spark, path, ", ".join(columns), lambda df: sum_counts(df, counters)
    )


@backlog_first
def count_without_resends(
    stream: Stream, path: str, gap: timedelta = 10 * MINUTE
) -> Queries:
    """Count hourly views per group, dropping messages that repeat a payload within ``gap``.

    Duplicates of a payload form a session window, and only the first message counts.
    Its views are added once ``gap`` has passed without another duplicate.
    """
    table = get_deduplicated_table(stream.spark, path)
    messages_df = stream.messages().withColumn("digest", digest("msg_value"))
    view_messages_df = (
        decode(messages_df, GROUP)
        .filter(count_view_events() > 0)
        .select("digest", "arrived_at", F.filter("events", is_view).alias("events"))
    )
    deduplicated_df = (
        stream.watermarked(view_messages_df)
        .groupBy("digest", F.session_window("arrived_at", format_interval(gap)))
        .agg(F.first("events").alias("events"))
        .select(
            period_start("session_window.start", HOUR).alias("hour_start"), "events"
        )
    )

    def write_counts(batch_df: DataFrame, batch_name: str) -> None:
        table.add(
            count_views(views(batch_df, "hour_start", *GROUP), "hour_start", *GROUP),
            batch_name,
        )

    return stream.for_each_batch(deduplicated_df, write_counts)


def count_by_device_time(
    stream: Stream, path: str, late_views: str, allowed_lag: timedelta = 10 * MINUTE
) -> Queries:
    """Count on-time and late views per group and hour of device time.

    An unparseable or future device time falls back to the arrival time. No watermark
    is used, so late views are added to their hour however old it is. They are
    also written to the ``late_views`` directory.
    """
    table = get_device_time_table(stream.spark, path)
    position_columns = ("log_partition", "log_offset", "event_index")
    lag_micros = F.unix_micros("arrived_at") - F.unix_micros("viewed_at")
    device_timestamp = F.timestamp_millis(declared_millis(F.col("device_time")))
    views_df = (
        extract_message_views(
            stream.messages(), *position_columns, "arrived_at", "device_time", *GROUP
        )
        .withColumn("viewed_at", F.least(device_timestamp, "arrived_at"))
        .withColumn("is_late", lag_micros > to_micros(allowed_lag))
        .drop("device_time")
    )

    def write_counts(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            write_batch(
                batch_df.filter("is_late").drop("is_late"), late_views, batch_name
            )
            hour_start = period_start("viewed_at", HOUR).alias("hour_start")
            counts_df = batch_df.groupBy(hour_start, *GROUP).agg(
                F.count_if(~F.col("is_late")).alias("on_time"),
                F.count_if("is_late").alias("late"),
            )
            table.add(counts_df, batch_name)

    return stream.for_each_batch(views_df, write_counts)
