"""Order-dependent operations per key that tolerate hot keys, such as crawlers.

A window partitioned by visitor sorts all of a visitor's rows in one task. These
operators split each timeline into time buckets instead, compute partial results
within each bucket, and combine them using one summary row per bucket. The number
of summary rows is bounded by the time span, regardless of traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.rows import stack_rows
from footfall.functions.time import (
    MINUTE,
    floor_div,
    to_micros,
    period_index,
    period_start,
)

_BUCKET_DURATION = MINUTE
_SKEW_THRESHOLD = 0.01
_ENVELOPES_PER_BUCKET = 1024


def build_history_buckets(envelopes: DataFrame) -> list[Column]:
    """Build bucket columns for ``with_previous_value``, ordered by arrival time and envelope id.

    A bucket is one minute. Skewed minutes (at most 100) that may each hold 1% of all
    envelopes, e.g. from a burst or mass duplicates, are bucketed by timestamp and id instead.
    """
    arrival_micros = F.unix_micros("arrived_at")
    minute = F.unix_micros(period_start("arrived_at", _BUCKET_DURATION))
    minutes = envelopes.select(minute.alias("minute"))
    is_skewed = minute.isin(minutes.freqItems(["minute"], _SKEW_THRESHOLD).first()[0])
    return [
        F.when(is_skewed, arrival_micros).otherwise(minute),
        F.when(
            is_skewed, floor_div(F.col("envelope_id"), _ENVELOPES_PER_BUCKET)
        ).otherwise(0),
    ]


def with_previous_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    buckets: Sequence[Column] = (),
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the key's preceding rows.

    ``order_by`` must start with a timestamp and have no ties within a key. ``buckets``
    must be non-decreasing in that order, and default to the minute of that timestamp.
    """
    bucket_cols = {
        f"slice{n}": bucket
        for n, bucket in enumerate(
            buckets or [period_index(order_by[0], _BUCKET_DURATION)]
        )
    }
    preceding_rows = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(key, *bucket_cols)
        .orderBy(*order_by)
        .rowsBetween(*preceding_rows)
    )
    cross_bucket_window = (
        Window.partitionBy(key).orderBy(*bucket_cols).rowsBetween(*preceding_rows)
    )
    bucketed = df.withColumns(bucket_cols).repartition(key, *bucket_cols)
    sort_key = F.when(value.isNotNull(), F.struct(*order_by))
    carried_forward = (
        bucketed.groupBy(key, *bucket_cols)
        .agg(F.max_by(value, sort_key).alias("closing"))
        .select(
            key,
            *bucket_cols,
            F.last("closing", True).over(cross_bucket_window).alias("inherited"),
        )
    )
    return (
        bucketed.withColumn("previous", F.last(value, True).over(bucket_window))
        .join(carried_forward, [key, *bucket_cols], "left")
        .select(*df.columns, F.coalesce("previous", "inherited").alias("previous"))
    )


def count_recent_hits(
    df: DataFrame,
    keys: Sequence[str],
    is_hit: Column,
    is_query: Column,
    lookback: timedelta,
) -> DataFrame:
    """Count a key's hits in ``[arrived_at - lookback, arrived_at]`` wherever ``is_query`` is true.

    Returns the keys, ``arrived_at``, ``hits`` and ``first_hit_at``. Unlike a range join,
    this never pairs a query row with its hits: the interval is split into the tail of one
    bucket, a run of full buckets and the head of another, each computed from a running sum.
    """
    if lookback <= _BUCKET_DURATION or lookback % _BUCKET_DURATION:
        raise ValueError("the lookback must be two or more whole minutes")

    def aggregate_hits(window: WindowSpec) -> list[Column]:
        return [
            F.sum("hits").over(window).alias("hits"),
            F.min("first").over(window).alias("first"),
        ]

    arrival_micros = F.unix_micros("arrived_at")
    at = F.col("at")
    false = F.lit(False)
    marker_rows = stack_rows(
        (arrival_micros, is_hit, false, is_query),
        (arrival_micros - to_micros(lookback), false, is_query, false),
    )
    timeline = (
        df.select(*keys, marker_rows.alias("at", "hit", "opens", "closes"))
        .filter("hit OR opens OR closes")
        .groupBy(*keys, "at")
        .agg(
            F.count_if("hit").alias("hits"),
            F.min(F.when(F.col("hit"), at)).alias("first"),
            F.some("opens").alias("opens"),
            F.some("closes").alias("closes"),
        )
        .withColumn("slice", floor_div(at, to_micros(_BUCKET_DURATION)))
    )
    hit_aggs = [F.sum("hits").alias("hits"), F.min("first").alias("first")]
    bucket_window = Window.partitionBy(*keys, "slice")
    head = F.struct(
        F.when(F.col("closes"), at).alias("at"),
        *aggregate_hits(bucket_window.orderBy(at)),
    )
    tail = F.struct(
        F.when(F.col("opens"), at + to_micros(lookback)).alias("at"),
        *aggregate_hits(bucket_window.orderBy(at.desc())),
    )
    partial_bucket_hits = (
        timeline.select(*keys, F.array(head, tail).alias("ends"))
        .select(*keys, F.inline("ends"))
        .filter(at.isNotNull())
        .groupBy(*keys, "at")
        .agg(*hit_aggs)
        .withColumn("slice", floor_div(at, to_micros(_BUCKET_DURATION)))
    )
    full_bucket_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rangeBetween(1 - lookback // _BUCKET_DURATION, -1)
    )
    full_bucket_hits = (
        timeline.groupBy(*keys, "slice")
        .agg(*hit_aggs)
        .select(
            *keys,
            "slice",
            F.struct(*aggregate_hits(full_bucket_window)).alias("middle"),
        )
    )
    return partial_bucket_hits.join(full_bucket_hits, [*keys, "slice"]).select(
        *keys,
        F.timestamp_micros(at).alias("arrived_at"),
        (F.col("hits") + F.coalesce("middle.hits", F.lit(0))).alias("hits"),
        F.timestamp_micros(F.least("first", "middle.first")).alias("first_hit_at"),
    )
