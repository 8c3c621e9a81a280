"""Test that batch and streaming trailing counts match Spark's built-in sliding window."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.functions.time import format_interval
from footfall.operators.envelopes import extract_message_views
from footfall.operators.trailing import TrailingWindow, compute_trailing_counts
from footfall.sinks.publish import ParquetSink
from footfall.sources.topic import ParquetMessageSource
from footfall.streaming.stream import Mode, Stream
from footfall.streaming.trailing_counts import publish_trailing_counts
from tests.builders import START_TIME, make_payload, message, view, write_rows
from tests.comparing import collect_multiset

SECOND = timedelta(seconds=1)
PRODUCTS = ["p1", "p1", "p1", "", None, "a\0b", "a\0c", "null", "\U0001f3ab"]


@pytest.mark.parametrize(
    ("window", "origin"),
    [
        (TrailingWindow(60 * SECOND, 10 * SECOND), 0),
        (TrailingWindow(7 * SECOND, 7 * SECOND), 0),
        (TrailingWindow(2 * SECOND, SECOND / 4), -START_TIME.timestamp()),
    ],
    ids=["sliding", "tumbling", "around the epoch"],
)
def test_trailing_counts_match_builtin_window_aggregation(
    spark, tmp_path, window, origin
):
    rng = Random(3)
    times = [
        origin + rng.randrange(-30, 30) * 5 - rng.choice([0, 0.001]) for _ in range(200)
    ]
    messages = [
        message(n, time, make_payload(view(rng.choice(PRODUCTS))))
        for n, time in enumerate(times)
    ]
    write_rows(tmp_path / "topic.parquet", "tracking_messages", messages)
    source = ParquetMessageSource(str(tmp_path / "topic.parquet"))
    views_df = extract_message_views(source.read(spark), "arrived_at", "products")

    window_col = F.window(
        "arrived_at", format_interval(window.length), format_interval(window.slide)
    )
    expected = collect_multiset(views_df.groupBy(window_col.end, "products").count())
    assert (
        collect_multiset(compute_trailing_counts(views_df, ["products"], window))
        == expected
    )

    sink = ParquetSink(str(tmp_path / "output"))
    stream = Stream(spark, source, str(tmp_path / "checkpoint"), Mode.FINAL)
    publish_trailing_counts(stream, sink, ["products"], window)
    assert (
        collect_multiset(
            sink.read(spark, "window_end timestamp, products string, cnt bigint")
        )
        == expected
    )


def test_filter_after_watermark_does_not_keep_last_window_open(spark, tmp_path):
    write_rows(
        tmp_path / "topic.parquet",
        "tracking_messages",
        [message(0, 0, make_payload(view("p1")))],
    )
    source = ParquetMessageSource(str(tmp_path / "topic.parquet"))
    stream = Stream(spark, source, str(tmp_path / "checkpoint"), Mode.FINAL)
    views_df = stream.watermarked(
        extract_message_views(stream.messages(), "arrived_at", "products")
    )
    counts_df = (
        views_df.filter("products = 'p1'")
        .groupBy(F.window("arrived_at", "1 minute"))
        .count()
    )
    sink = ParquetSink(str(tmp_path / "output"))
    stream.for_each_batch(counts_df, sink.publish)
    assert sink.read(spark, "count bigint").collect() == [(1,)]


@pytest.mark.parametrize(("length", "slide"), [(60, 0), (60, -10), (10, 60), (60, 7)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="multiple"):
        TrailingWindow(length * SECOND, slide * SECOND)
