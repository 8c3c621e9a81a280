"""Per-visitor streaming jobs: sessions, views before purchases and abandoned carts.

All state lives in Spark's built-in aggregations and joins, so a batch touches only the
visitors it has rows or timeouts for. Each job pre-aggregates before the shuffle, so a
crawler's traffic does not skew a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import empty_to_null, non_empty
from footfall.functions.time import HOUR, MINUTE, format_interval, to_micros
from footfall.operators.envelopes import decode, may_contain_word
from footfall.operators.events import ADD_TO_CART, PURCHASE, explode_events, views
from footfall.operators.timelines import count_recent_hits
from footfall.session import default_settings
from footfall.sinks.publish import Sink
from footfall.storage.scratch import cached
from footfall.streaming.stream import Mode, Queries, Stream, backlog_first

_JOIN_KEYS = ("visitor_id", "products")
_EVENT_ID_COLUMNS = ("log_partition", "log_offset", "event_index")


@backlog_first
def publish_sessions(
    stream: Stream, destination: Sink, gap: timedelta = 30 * MINUTE
) -> Queries:
    """Publish each session once its visitor has been inactive for more than ``gap``.

    An open session stores its totals and distinct products, so catalogue size bounds its state.
    """
    decoded_df = decode(stream.messages(), _JOIN_KEYS)
    activity_df = views(
        decoded_df, *_JOIN_KEYS, "arrived_at", "event_index", outer=True
    )
    arrival_micros = F.unix_micros("arrived_at")
    products = F.collect_set(empty_to_null("products"))
    sessions_df = (
        stream.watermarked(activity_df.filter(non_empty("visitor_id")))
        .groupBy("visitor_id", F.session_window("arrived_at", format_interval(gap)))
        .agg(
            F.timestamp_micros(F.min(arrival_micros)).alias("session_start"),
            F.timestamp_micros(F.max(arrival_micros)).alias("session_end"),
            F.count_if(F.coalesce("event_index", F.lit(0)) == 0).alias("messages"),
            F.count("event_index").alias("views"),
            F.size(products).cast("bigint").alias("distinct_products"),
        )
    )
    return stream.for_each_batch(
        sessions_df.drop("session_window"), destination.publish
    )


@backlog_first
def publish_abandoned_carts(
    stream: Stream, destination: Sink, gap: timedelta = 30 * MINUTE
) -> Queries:
    """Publish an alert when a product added to the cart is not purchased within ``gap``.

    Adding it again resets the timeout. Cart and purchase events are sessionized per visitor and
    product, and a session that ends in an add-to-cart is abandoned. In a final run, a cart whose
    timeout extends past the end of the input is still open and raises no alert.
    """
    event_name = F.col("event_name")
    arrival_micros = F.unix_micros("arrived_at")
    events_df = _extract_keyed_events(stream).filter(
        event_name.isin(ADD_TO_CART, PURCHASE)
    )
    carted_micros = F.col("carted")
    deadline = F.col("carted") + to_micros(gap)
    abandoned_df = (
        stream.watermarked(events_df)
        .groupBy(*_JOIN_KEYS, F.session_window("arrived_at", format_interval(gap)))
        .agg(
            F.max(F.when(event_name == ADD_TO_CART, arrival_micros)).alias("carted"),
            F.max(F.when(event_name == PURCHASE, arrival_micros)).alias("bought"),
        )
        .filter(F.isnull("bought") | (F.col("bought") < carted_micros))
    )
    if stream.mode is Mode.FINAL:
        (end_of_input,) = (
            stream.source.read(stream.spark).agg(F.max(arrival_micros)).first()
        )
        abandoned_df = abandoned_df.filter(deadline < (end_of_input or 0))
    alerts_df = abandoned_df.select(
        *_JOIN_KEYS,
        F.timestamp_micros(carted_micros).alias("carted_at"),
        F.timestamp_micros(deadline).alias("abandoned_at"),
    )
    return stream.for_each_batch(alerts_df, destination.publish)


@backlog_first
def publish_views_before_purchases(
    stream: Stream, destination: Sink, lookback: timedelta = HOUR
) -> Queries:
    """Publish each purchase with its visitor's views of that product within ``lookback``.

    Events are grouped into *cells* by visitor, product and minute, which also deduplicates
    redeliveries. When a cell with purchases closes, it is joined to the cells in its lookback.
    Each view is therefore stored once and is never joined to individual purchases.
    """
    events_df = _extract_keyed_events(stream, may_buy=may_contain_word(PURCHASE))
    events_df = events_df.withColumn(
        "is_purchase", F.col("event_name").eqNullSafe(PURCHASE)
    )
    watermarked_df = stream.watermarked(events_df.filter("is_view OR is_purchase"))
    event_struct = F.struct(
        *_EVENT_ID_COLUMNS,
        F.unix_micros("arrived_at").alias("at"),
        "is_view",
        "is_purchase",
    )

    def aggregate_cells(df: DataFrame, time_col: str) -> DataFrame:
        by_minute = df.groupBy(
            F.window("arrived_at", format_interval(MINUTE)), *_JOIN_KEYS
        )
        cells_df = by_minute.agg(F.collect_set(event_struct).alias("events"))
        return cells_df.select(
            *_JOIN_KEYS, F.window_time("window").alias(time_col), "events"
        )

    # Both sides of the join read the topic. This side decodes only messages that may be purchases.
    purchase_cells_df = aggregate_cells(
        watermarked_df.filter("may_buy AND is_purchase"), "due"
    ).drop("events")
    event_cells_df = aggregate_cells(watermarked_df, "closed").toDF(
        "viewer", "viewed", "closed", "events"
    )
    joined_df = purchase_cells_df.join(
        event_cells_df,
        F.expr(
            "visitor_id = viewer AND products = viewed "
            f"AND closed <= due AND closed >= due - INTERVAL {format_interval(lookback)}"
        ),
    )
    is_due = (F.unix_micros("closed") == F.unix_micros("due")).alias("is_due")
    # Nest the join keys in a struct. With them as top-level columns, a self-join on the batch
    # would miss the cache and rerun the stateful join for each of its sides.
    cell_struct = F.struct(*_JOIN_KEYS, "events").alias("cell")

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        deduplicated_df = batch_df.groupBy("cell").agg(F.some("is_due").alias("is_due"))
        # Partition by the join keys so that the running sums need no further shuffle.
        partitioned_df = deduplicated_df.select("cell.*", "is_due").repartition(
            *_JOIN_KEYS
        )
        with cached(
            partitioned_df.select(*_JOIN_KEYS, "is_due", F.inline("events"))
        ) as batch_events_df:
            # count() consumes the whole batch, which the state store requires.
            if batch_events_df.count():
                destination.publish(
                    _with_prior_views(batch_events_df, lookback), batch_name
                )

    with default_settings(stream.spark, _get_join_conf(stream.spark)):
        return stream.for_each_batch(
            joined_df.select(cell_struct, is_due), publish_batch
        )


def _get_join_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep join state in one store per partition instead of four.

    This requires RocksDB. An existing checkpoint keeps its original state format.
    """
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    uses_rocksdb = provider is None or provider.endswith(".RocksDBStateStoreProvider")
    return {"spark.sql.streaming.join.stateFormatVersion": "3"} if uses_rocksdb else {}


def _extract_keyed_events(stream: Stream, **flags: Column) -> DataFrame:
    """Return events that have a visitor and a product, with ``flags`` from the raw message."""
    decoded_df = decode(
        stream.messages().withColumns(flags), [*_JOIN_KEYS, "event_name"]
    )
    events_df = explode_events(
        decoded_df,
        *_EVENT_ID_COLUMNS,
        *_JOIN_KEYS,
        "arrived_at",
        "is_view",
        "event_name",
        *flags,
    )
    return events_df.filter(non_empty("visitor_id") & non_empty("products"))


def _with_prior_views(events_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Return each due purchase with its view count and first view time within ``lookback``."""
    events_df = events_df.withColumn("arrived_at", F.timestamp_micros("at")).drop("at")
    is_due_purchase = F.col("is_due") & F.col("is_purchase")
    view_counts_df = count_recent_hits(
        events_df, _JOIN_KEYS, F.col("is_view"), is_due_purchase, lookback
    )
    purchases_df = events_df.filter(is_due_purchase).join(
        view_counts_df, [*_JOIN_KEYS, "arrived_at"]
    )
    return purchases_df.select(
        *_EVENT_ID_COLUMNS,
        *_JOIN_KEYS,
        F.col("arrived_at").alias("purchased_at"),
        F.col("hits").alias("views"),
        F.col("first_hit_at").alias("first_view_at"),
    )
