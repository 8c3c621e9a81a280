"""Jobs that write one row per period and key to a Parquet directory.

Most are plain watermarked aggregations. Those that need a lookup join or a distinct
count pre-aggregate by product or value, so hot keys are combined on the map side
and no state entry stores a set of values.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.sketches import estimate_distinct_count, hll_sketch
from footfall.functions.text import empty_to_null, non_empty
from footfall.functions.time import MINUTE, format_interval
from footfall.operators.counts import count_views, sum_counts
from footfall.operators.envelopes import decode, extract_message_views
from footfall.operators.events import explode_events
from footfall.operators.locations import (
    deduplicate_lookup,
    get_located_rows,
    with_location,
)
from footfall.operators.trailing import HOUR_BY_TEN_MINUTES, TrailingWindow
from footfall.schemas import GROUP, GROUP_SCHEMA
from footfall.storage.deltas import DeltaTable
from footfall.streaming.stream import Queries, Stream, backlog_first


def _tumbling_window(length: timedelta) -> Column:
    return F.window("arrived_at", format_interval(length))


def _start_parquet_append(stream: Stream, df: DataFrame, path: str) -> Queries:
    return stream.run({"query": df.writeStream.format("parquet").option("path", path)})


def get_increments_table(spark: SparkSession, path: str) -> DeltaTable:
    """Return the table maintained by ``write_increments``."""
    schema = f"interval_end timestamp, {GROUP_SCHEMA}, cnt bigint"
    return DeltaTable(
        spark, path, schema, lambda changes_df: sum_counts(changes_df, ["cnt"])
    )


def write_increments(
    stream: Stream, path: str, period: timedelta = timedelta(seconds=10)
) -> Queries:
    """Write incremental view counts per period and group, for downstream aggregation.

    Each batch is counted independently, and the table sums a period's partial counts. The job
    does not wait for periods to close, so late views are never dropped.
    """
    table = get_increments_table(stream.spark, path)

    def write_counts(views_df: DataFrame, batch_name: str) -> None:
        table.add(
            count_views(
                views_df, _tumbling_window(period)["end"].alias("interval_end"), *GROUP
            ),
            batch_name,
        )

    return stream.for_each_batch(
        extract_message_views(stream.messages(), "arrived_at", *GROUP), write_counts
    )


@backlog_first
def write_feed_health(
    stream: Stream, lookup: DataFrame, path: str, period: timedelta = 10 * MINUTE
) -> Queries:
    """Write message, malformed, event and view counts and the lookup match rate per period."""
    decoded_df = decode(stream.messages(), ["products"])
    events_df = explode_events(
        decoded_df,
        "arrived_at",
        "well_formed",
        "event_index",
        "is_view",
        "products",
        outer=True,
    )
    metric_conditions = {
        "messages": F.coalesce("event_index", F.lit(0)) == 0,
        "malformed": ~F.col("well_formed"),
        "events": F.col("event_index").isNotNull(),
        "views": F.col("is_view"),
    }
    product_counts_df = (
        stream.watermarked(events_df)
        .groupBy(_tumbling_window(period), "products")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )
    product_lookup_df = deduplicate_lookup(lookup).dropDuplicates(["product"])
    located_views = F.when(F.col("location").isNotNull(), F.col("views")).otherwise(0)
    health_df = (
        with_location(product_counts_df, product_lookup_df)
        .groupBy("window")
        .agg(
            *[F.sum(name).alias(name) for name in metric_conditions],
            F.sum(located_views).alias("located_views"),
        )
        .select(
            F.col("window.start").alias("period_start"),
            *metric_conditions,
            "located_views",
            F.try_divide("located_views", "views").alias("located_share"),
        )
    )
    return _start_parquet_append(stream, health_df, path)


@backlog_first
def write_high_rate_addresses(
    stream: Stream, path: str, min_views: int = 10
) -> Queries:
    """Write IP addresses with at least ``min_views`` views in a minute.

    Each row includes the address's distinct visitor and product counts.
    """
    views_df = extract_message_views(
        stream.messages(), "arrived_at", "ipaddress", "visitor_id", "products"
    )
    unpivoted_df = views_df.filter(non_empty("ipaddress")).unpivot(
        ["arrived_at", "ipaddress"], ["visitor_id", "products"], "field", "value"
    )
    value_counts_df = count_views(
        stream.watermarked(unpivoted_df),
        _tumbling_window(MINUTE),
        "ipaddress",
        "field",
        "value",
    )
    is_visitor = F.col("field") == "visitor_id"
    address_stats_df = value_counts_df.groupBy("window", "ipaddress").agg(
        F.sum(F.when(is_visitor, F.col("cnt"))).alias("views"),
        F.count_if(is_visitor & non_empty("value")).alias("visitors"),
        F.count_if(~is_visitor & non_empty("value")).alias("distinct_products"),
    )
    flagged_df = address_stats_df.filter(F.col("views") >= min_views).select(
        F.col("window.start").alias("minute_start"),
        "ipaddress",
        "views",
        "visitors",
        "distinct_products",
    )
    return _start_parquet_append(stream, flagged_df, path)


@backlog_first
def write_unique_visitors(
    stream: Stream,
    lookup: DataFrame,
    path: str,
    window: TrailingWindow = HOUR_BY_TEN_MINUTES,
) -> Queries:
    """Write view counts and approximate distinct visitors per sliding window and location."""
    views_df = extract_message_views(
        stream.messages(), "arrived_at", "visitor_id", "products"
    )
    length = format_interval(window.length)
    slide = format_interval(window.slide)
    sketch = hll_sketch(empty_to_null("visitor_id"))
    product_stats_df = (
        stream.watermarked(views_df)
        .groupBy(_tumbling_window(window.slide), "products")
        .agg(F.count("*").alias("views"), sketch.alias("sketch"))
    )
    location_stats_df = (
        get_located_rows(product_stats_df, deduplicate_lookup(lookup))
        .groupBy(F.window("window", length, slide), "location")
        .agg(
            F.sum("views").alias("views"),
            estimate_distinct_count("sketch").alias("visitors_estimate"),
        )
        .select(
            F.col("window.end").alias("window_end"),
            "location",
            "views",
            "visitors_estimate",
        )
    )
    return _start_parquet_append(stream, location_stats_df, path)
