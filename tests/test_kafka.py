"""Test the options and record conversions for Spark's Kafka connector. The hosts are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.cli import options
from footfall.schemas import MESSAGE_SCHEMA
from footfall.sinks.publish import to_kafka_records
from footfall.sources.topic import from_kafka_records
from tests.builders import timestamp_at


def test_parses_source_uri_into_reader_options():
    source = options.source(
        "kafka://a.example:9092,b.example:9092?maxOffsetsPerTrigger=500"
    )
    assert source.throttled
    assert source.reader_options() == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "tracking_events",
        "maxOffsetsPerTrigger": "500",
    }
    assert not source.unthrottled().throttled


def test_parses_destination_uri_into_writer_options():
    assert options.destination("kafka://a.example:9092").writer_options() == {
        "kafka.bootstrap.servers": "a.example:9092",
        "topic": "tracking_events_location",
        "kafka.acks": "1",
    }
    custom_options = options.destination(
        "kafka://a.example:9092/counts?kafka.acks=all"
    ).writer_options()
    assert (custom_options["topic"], custom_options["kafka.acks"]) == ("counts", "all")


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.createDataFrame(
        [(b"key", b"value", "tracking_events", 3, 17, timestamp_at(0), 1)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema == StructType.fromDDL(MESSAGE_SCHEMA)
    assert messages_df.drop("arrived_at").collect() == [(3, 17, b"key", b"value")]
    with pytest.raises(PySparkException, match="LogAppendTime"):
        from_kafka_records(records_df.withColumn("timestampType", F.lit(0))).collect()


def test_output_record_has_window_end_header_and_no_key(spark):
    published_df = spark.sql(
        "SELECT timestamp_seconds(20) AS window_end, 5 AS cnt, '{}' AS message"
    )
    (record,) = to_kafka_records(published_df).collect()
    assert record.asDict() == {"value": "{}", "headers": [("window_end_ms", b"20000")]}


def test_rows_without_message_column_are_serialized_as_json(spark):
    (record,) = to_kafka_records(
        spark.sql("SELECT 'p1' AS products, 5 AS cnt")
    ).collect()
    assert json.loads(record.value) == {"products": "p1", "cnt": 5}
