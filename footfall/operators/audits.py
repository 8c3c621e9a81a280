"""Data quality checks on the inputs to the published counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import count_distinct_non_empty, digest, non_empty
from footfall.functions.time import declared_millis, floor_div, to_micros, period_index
from footfall.operators.counts import count_views
from footfall.operators.envelopes import message_key
from footfall.operators.events import context_field, views
from footfall.operators.timelines import with_previous_value
from footfall.schemas import GROUP

_QUOTED_OR_PADDED = r'"|\A | \z'


def find_lookup_issues(lookup: DataFrame) -> DataFrame:
    """Find products whose lookup rows would duplicate, drop or corrupt published messages."""
    is_quoted_or_padded = F.col("product").rlike(_QUOTED_OR_PADDED) | F.col(
        "location"
    ).rlike(_QUOTED_OR_PADDED)
    return (
        lookup.groupBy("product")
        .agg(
            F.count("*").alias("lines"),
            count_distinct_non_empty("location").alias("locations"),
            F.count_if(~non_empty("location")).alias("empty_lines"),
            (F.count_if(is_quoted_or_padded) > 0).alias("suspect_text"),
        )
        .filter("lines > 1 OR empty_lines > 0 OR suspect_text")
    )


def audit_offset_coverage(messages: DataFrame) -> DataFrame:
    """Count redelivered messages, missing offsets and offset gaps per log partition.

    Sorting a log partition would run in a single task, so its offsets are stored in a
    bitmap of 64-bit words instead. Runs of consecutive offsets are counted within each
    word, excluding runs that continue from the previous word.
    """
    bitmap_words = messages.groupBy(
        "log_partition", F.shiftright("log_offset", 6).alias("word")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, int(log_offset & 63))")).alias("bits"),
        F.count("*").alias("deliveries"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    bits, word_index = F.col("bits"), F.col("word")
    word_stats = F.struct("bits", "deliveries", "first_offset", "last_offset")
    word_and_carry = F.array(
        F.struct(word_index.alias("word"), word_stats.alias("own")),
        F.when(
            bits < 0, F.struct((word_index + 1).alias("word"), F.lit(None).alias("own"))
        ),
    )
    words_with_carry = (
        bitmap_words.select("log_partition", F.inline(F.array_compact(word_and_carry)))
        .groupBy("log_partition", "word")
        .agg(
            *[F.max(f"own.{name}").alias(name) for name in bitmap_words.columns[2:]],
            F.count_if(F.col("own").isNull()).alias("bit_before"),
        )
    )
    run_starts = bits.bitwiseAND(
        F.bitwise_not(F.shiftleft(bits, 1).bitwiseOR(F.col("bit_before")))
    )
    deliveries = F.sum("deliveries")
    distinct_offsets = F.sum(F.bit_count(bits))
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    return words_with_carry.groupBy("log_partition").agg(
        deliveries.alias("deliveries"),
        distinct_offsets.alias("messages"),
        (deliveries - distinct_offsets).alias("redelivered"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - distinct_offsets + 1).alias("missing"),
        (F.sum(F.bit_count(run_starts)) - 1).alias("gaps"),
    )


def measure_key_skew(messages: DataFrame) -> DataFrame:
    """Find each log partition's hottest message key and that key's share of deliveries.

    Messages with a null key count as deliveries, but null is never reported as the hottest key.
    """
    key_counts = count_views(messages, "log_partition", message_key())
    key, count = F.col("message_key"), F.col("cnt")
    hottest_key = F.min(F.when(key.isNotNull(), F.struct((-count).alias("fewer"), key)))
    return key_counts.groupBy("log_partition").agg(
        F.sum(count).alias("deliveries"),
        F.count(key).alias("distinct_keys"),
        hottest_key["message_key"].alias("busiest_key"),
        (-hottest_key["fewer"] / F.sum(count)).alias("busiest_share"),
    )


def find_arrival_gaps(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Find intervals longer than ``gap`` between consecutive messages in a log partition.

    Such an interval cannot fit inside a time bucket of length ``gap``, so only the first
    and last arrival of each bucket need to be sorted.
    """
    arrival_window = Window.partitionBy("log_partition").orderBy("first")
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (
        messages.groupBy("log_partition", period_index("arrived_at", gap))
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        .select(
            "log_partition",
            F.lag("last").over(arrival_window).alias("silent_from"),
            F.col("first").alias("silent_until"),
        )
        .filter(gap_micros > to_micros(gap))
    )


def count_resends_by_delay(messages: DataFrame, period: timedelta) -> DataFrame:
    """Count message values resent at a later time, bucketed by the delay since the previous copy.

    Delays are rounded up to whole periods, so deduplicating with a gap of
    ``within_seconds`` removes the resends in that bucket and in all shorter ones.
    """
    arrivals = messages.filter(F.col("msg_value").isNotNull()).select(
        digest("msg_value").alias("digest"), "arrived_at"
    )
    with_previous = with_previous_value(
        arrivals.distinct(), "digest", ["arrived_at"], F.col("arrived_at")
    )
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("previous")
    delay_bucket = (floor_div(delay_micros - 1, to_micros(period)) + 1) * int(
        period.total_seconds()
    )
    resends = with_previous.filter(F.col("previous").isNotNull())
    return resends.groupBy(delay_bucket.alias("within_seconds")).agg(
        F.count("*").alias("resends")
    )


def profile_map_keys(envelopes: DataFrame) -> DataFrame:
    """Profile each context and properties key: frequency, completeness and first and last seen."""

    def tag_map(name: str, mapping: Column) -> Column:
        return F.struct(F.lit(name).alias("map_name"), mapping.alias("mapping"))

    properties = F.transform(
        "events", lambda event: tag_map("properties", event["properties"])
    )
    maps = F.concat(
        F.array(tag_map("context", F.col("context"))), F.coalesce(properties, F.array())
    )
    value_stats = (
        envelopes.select("arrived_at", F.inline(maps))
        .select(
            "arrived_at", "map_name", F.explode("mapping").alias("map_key", "value")
        )
        .groupBy("map_name", "map_key", "value")
        .agg(
            F.count("*").alias("entries"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    value, entries = F.col("value"), F.col("entries")
    return value_stats.groupBy("map_name", "map_key").agg(
        F.sum(entries).alias("entries"),
        F.sum(F.when(value.isNull(), entries).otherwise(0)).alias("null_values"),
        F.sum(F.when(value == "", entries).otherwise(0)).alias("empty_values"),
        F.count_if(non_empty(value)).alias("distinct_values"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def find_genre_conflicts(envelopes: DataFrame) -> DataFrame:
    """Find products whose views are split across several genres, with the most viewed genre."""
    genre_counts = count_views(
        views(envelopes, *GROUP).filter(non_empty("products")), *GROUP
    )
    top_genre = F.min(
        F.struct((-F.col("cnt")).alias("fewer_views"), "genre_id", "genre")
    )
    return (
        genre_counts.groupBy("products")
        .agg(
            F.count("*").alias("variants"),
            F.sum("cnt").alias("views"),
            top_genre["genre_id"].alias("genre_id"),
            top_genre["genre"].alias("genre"),
            F.max("cnt").alias("top_views"),
        )
        .filter("variants > 1")
    )


def compute_lag_quantiles(envelopes: DataFrame) -> DataFrame:
    """Compute per-account quantiles of arrival lag relative to collector and device timestamps.

    Each quantile is an observed lag with a rank error of at most 0.01%.
    """

    def tag_timestamp(clock: str, raw_timestamp: Column) -> Column:
        return F.struct(
            F.lit(clock).alias("clock"),
            declared_millis(raw_timestamp).alias("declared"),
        )

    device_times = F.transform(
        "events", lambda event: tag_timestamp("device", event["timestamp"])
    )
    collector_time = F.array(
        tag_timestamp("collector", context_field("collector_time"))
    )
    timestamps = envelopes.select(
        "account",
        "arrived_at",
        F.inline(F.concat(collector_time, F.coalesce(device_times, F.array()))),
    ).filter(F.col("declared").isNotNull())
    lag_ms = F.unix_millis("arrived_at") - F.col("declared")
    quantiles = F.percentile_approx(lag_ms, [0.5, 0.95, 0.99], 10_000)
    return timestamps.groupBy("account", "clock").agg(
        F.count("*").alias("lags"),
        *[
            quantiles[i].alias(name)
            for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
        ],
    )
