"""Test reports and side outputs not covered by the reference SQL comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from footfall.operators.timelines import build_history_buckets
from footfall.plans import demand, visitors
from footfall.sources.topic import ParquetMessageSource
from footfall.streaming.hourly import count_by_device_time
from footfall.streaming.stream import Mode, Stream
from tests.builders import (
    timestamp_at,
    make_payload,
    make_envelope,
    make_event,
    message,
    view,
    write_tables,
)
from tests.comparing import collect_multiset


def test_views_by_device(spark, tmp_path):
    phone_agent = "Glide/1.0 (Pebble 13; Mobile)"
    newer_phone_agent = "Glide/2.0 (Pebble 14; Mobile)"
    history = [
        make_envelope(
            1, 0, view("p1"), view(None), visitorId="v1", userAgent=phone_agent
        ),
        make_envelope(
            2, 0, view("p1"), None, visitorId="v1", userAgent=newer_phone_agent
        ),
        make_envelope(3, 0, view("p1"), visitorId="", userAgent=phone_agent),
        make_envelope(
            4, 0, make_event("search"), visitorId="v2", userAgent=phone_agent
        ),
        make_envelope(5, 0, view("p1")),
    ]
    result = demand.views_by_device(
        spark, write_tables(tmp_path, envelope_history=history)
    )
    assert collect_multiset(result) == Counter(
        [("Glide", "Pebble", "mobile", 4, 1), ("unknown", "unknown", "unknown", 1, 0)]
    )


def test_held_out_locations_are_recovered_when_visitors_prefer_local_products(
    spark, tmp_path
):
    rng = Random(2)
    town_by_product = {f"p{n}": f"Town {n % 6}" for n in range(180)}
    held_out = set(rng.sample(sorted(town_by_product), 40))
    history = [make_envelope(-1, 0, *map(view, town_by_product), visitorId="crawler")]
    for n in range(300):
        weights = [
            12 if town == f"Town {n % 6}" else 1 for town in town_by_product.values()
        ]
        viewed = rng.choices(list(town_by_product), weights, k=8)
        history.append(make_envelope(n, 0, *map(view, viewed), visitorId=f"v{n}"))
    lines = [
        f"{product},{town}"
        for product, town in town_by_product.items()
        if product not in held_out
    ]
    data_dir = write_tables(
        tmp_path, envelope_history=history, location_lines=list(enumerate(lines))
    )

    suggestions = visitors.location_suggestions(spark, data_dir).collect()
    assert {row.products for row in suggestions} == held_out
    assert (
        sum(
            row.suggested_location == town_by_product[row.products]
            for row in suggestions
        )
        >= 36
    )


def test_late_views_are_written_to_side_output(spark, tmp_path):
    arrival_ms = int(timestamp_at(0).timestamp()) * 1000
    lags_ms = {"on the limit": 600_000, "late": 600_001, "from the future": -600_001}
    views = [
        view(product) | {"timestamp": str(arrival_ms - lag)}
        for product, lag in lags_ms.items()
    ]
    write_tables(tmp_path, tracking_messages=[message(7, 0, make_payload(*views))])
    source = ParquetMessageSource(f"{tmp_path}/tracking_messages.parquet")
    stream = Stream(spark, source, f"{tmp_path}/checkpoint", Mode.CATCH_UP)
    count_by_device_time(stream, f"{tmp_path}/counts", f"{tmp_path}/late")
    late_df = spark.read.parquet(f"{tmp_path}/late").select(
        "log_offset", "event_index", "products"
    )
    assert late_df.collect() == [(7, 1, "late")]


def test_skewed_timestamp_is_split_into_small_buckets(spark):
    seconds = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    history_df = spark.range(90_000).select(
        F.col("id").alias("envelope_id"),
        F.timestamp_seconds(seconds).alias("arrived_at"),
    )
    bucket_sizes_df = history_df.groupBy(*build_history_buckets(history_df)).count()
    max_bucket_size, num_buckets = bucket_sizes_df.agg(
        F.max("count"), F.count("*")
    ).first()
    assert max_bucket_size <= 1024
    assert num_buckets < 6000
