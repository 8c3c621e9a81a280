"""Test that a small batch's writes do not grow with retained state. All IDs are synthetic."""

from __future__ import annotations

import pytest

from footfall.sinks.publish import ParquetSink
from footfall.sources.topic import ParquetMessageSource
from footfall.streaming import hourly, serving, trailing_counts, visitors
from footfall.streaming.stream import Mode, Stream
from tests.builders import make_payload, make_event, message, view, write_rows

RETAINED = 1000


def serve(stream: Stream, path: str):
    lookup_df = stream.spark.range(RETAINED).selectExpr(
        "string(id) AS product", "'Hall' AS location"
    )
    return serving.upsert_latest_counts(stream, lookup_df, path)


def with_parquet_sink(job):
    return lambda stream, path: job(stream, ParquetSink(path))


JOBS = {
    "sessions": with_parquet_sink(visitors.publish_sessions),
    "purchases": with_parquet_sink(visitors.publish_views_before_purchases),
    "trailing": with_parquet_sink(trailing_counts.publish_trailing_counts),
    "deduplicated": hourly.count_without_resends,
    "serving": serve,
}


@pytest.mark.parametrize("name", JOBS)
def test_single_message_batch_updates_few_state_rows(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    source = ParquetMessageSource(str(tmp_path / "topic"))
    output_path = str(tmp_path / "output")
    rows_updated = []
    for offsets in (range(RETAINED), [RETAINED]):
        messages = [
            message(
                n,
                0,
                make_payload(
                    view(str(n % RETAINED)),
                    make_event("purchase", "p"),
                    visitorId=f"v{n}",
                ),
            )
            for n in offsets
        ]
        write_rows(
            tmp_path / f"topic/{len(messages)}.parquet", "tracking_messages", messages
        )
        stream = Stream(session, source, str(tmp_path / "checkpoint"), Mode.CATCH_UP)
        (query,) = JOBS[name](stream, output_path)
        operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        rows_updated.append(sum(operator.numRowsUpdated for operator in operators))
    assert rows_updated[0] >= RETAINED and 1 <= rows_updated[1] <= 3
    if name == "serving":
        assert session.read.parquet(output_path).count() == RETAINED + 1
