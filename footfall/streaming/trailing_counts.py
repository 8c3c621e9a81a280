"""Streaming jobs that publish trailing-window aggregates at every slide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import to_micros
from footfall.operators.envelopes import decode, extract_message_views
from footfall.operators.events import count_view_events
from footfall.operators.locations import deduplicate_lookup, get_located_rows
from footfall.operators.trailing import (
    TRAILING_HOUR,
    TrailingWindow,
    explode_steps,
    top_k_per_window,
    filter_nonzero_steps,
)
from footfall.schemas import GROUP
from footfall.session import can_broadcast
from footfall.sinks.publish import Sink
from footfall.streaming.sliding import compute_sliding_steps
from footfall.streaming.stream import (
    MAX_TIMESTAMP_MICROS,
    Queries,
    Stream,
    backlog_first,
)


def compute_view_steps(
    stream: Stream, keys: Sequence[str], window: TrailingWindow
) -> DataFrame:
    """Count views per ``keys`` and window, in the output format of ``compute_sliding_steps``."""
    views_df = extract_message_views(stream.messages(), "arrived_at", *keys).withColumn(
        "cnt", F.lit(1)
    )
    return compute_sliding_steps(stream, views_df, keys, window)


@backlog_first
def publish_trailing_counts(
    stream: Stream,
    destination: Sink,
    keys: Sequence[str] = GROUP,
    window: TrailingWindow = TRAILING_HOUR,
) -> Queries:
    """Publish view counts per window and ``keys``, for example per genre."""
    counts_df = explode_steps(
        filter_nonzero_steps(compute_view_steps(stream, keys, window)), window
    )
    return stream.for_each_batch(counts_df, destination.publish)


@backlog_first
def publish_view_totals(
    stream: Stream, destination: Sink, window: TrailingWindow = TRAILING_HOUR
) -> Queries:
    """Publish total views for every window since the first message, including empty windows."""
    # Messages without views are kept with a count of 0 so the series starts at the first message.
    counts_df = decode(stream.messages(), []).select(
        "arrived_at", count_view_events().alias("cnt")
    )
    steps_df = compute_sliding_steps(stream, counts_df, [], window, keep_idle=True)
    # Exclude the idle period between the end of the input and the closing tick.
    max_window = window.pane_at(MAX_TIMESTAMP_MICROS - to_micros(stream.delay)) - 1
    totals_df = explode_steps(
        steps_df.filter(F.col("last_window") < max_window), window
    ).select(
        "window_end", F.col("cnt").alias("views"), (F.col("cnt") > 0).alias("has_data")
    )
    return stream.for_each_batch(totals_df, destination.publish)


@backlog_first
def publish_changed_counts(
    stream: Stream,
    lookup: DataFrame,
    destination: Sink,
    window: TrailingWindow = TRAILING_HOUR,
) -> Queries:
    """Publish the count of each group with a location when it changes, including drops to 0."""
    changes_df = compute_view_steps(stream, GROUP, window).filter(F.col("change") != 0)
    # Spark estimates the size of the changes from a batch's new messages. A batch that only closes
    # windows has none, so all its changes would be broadcast. Pick the join by lookup size instead.
    locations_df = deduplicate_lookup(lookup)
    located_df = get_located_rows(
        changes_df,
        locations_df.hint("broadcast" if can_broadcast(locations_df) else "merge"),
    ).select(window.end("first_window").alias("window_end"), *GROUP, "location", "cnt")
    return stream.for_each_batch(located_df, destination.publish)


@backlog_first
def publish_top_products(
    stream: Stream,
    lookup: DataFrame,
    destination: Sink,
    k: int = 3,
    window: TrailingWindow = TRAILING_HOUR,
) -> Queries:
    """Publish the ``k`` most viewed products per window and location, breaking ties by product."""
    steps_df = get_located_rows(
        filter_nonzero_steps(compute_view_steps(stream, ["products"], window)),
        deduplicate_lookup(lookup),
    )

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        destination.publish(
            top_k_per_window(batch_df, "location", "products", k, window), batch_name
        )

    return stream.for_each_batch(steps_df, publish_batch)
