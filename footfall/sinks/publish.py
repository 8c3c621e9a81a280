"""Kafka and file sinks for published rows. All writes run on the executors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import JSON_TIMESTAMP_OPTIONS
from footfall.storage import files

# Output topic for location-enriched counts.
LOCATED_TOPIC = "tracking_events_location"


class Sink(Protocol):
    """Interface for publishing rows in named batches."""

    def publish(self, df: DataFrame, batch_name: str) -> None:
        """Publish a batch of rows. The same batch may be retried after a failure."""


def _message_column(df: DataFrame) -> Column:
    """Return the ``message`` column if present, otherwise the whole row serialized as JSON."""
    if "message" in df.columns:
        return F.col("message")
    return F.to_json(F.struct(*df.columns), JSON_TIMESTAMP_OPTIONS)


@dataclass(frozen=True)
class ParquetSink:
    """Sink that writes all columns to a Parquet directory, exactly once per batch."""

    path: str

    def publish(self, df: DataFrame, batch_name: str) -> None:
        files.write_batch(df, self.path, batch_name)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all published rows, selecting the columns in ``schema``."""
        return files.read_batches(spark, self.path, schema)


@dataclass(frozen=True)
class JsonLinesSink:
    """Sink that writes one message per line to a directory, exactly once per batch."""

    path: str

    def publish(self, df: DataFrame, batch_name: str) -> None:
        files.write_batch(df.select(_message_column(df)), self.path, batch_name, "text")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages into a single ``message`` column."""
        return files.read_batches(spark, self.path, "message string", "text")


@dataclass(frozen=True)
class KafkaSink:
    """Sink that writes unkeyed messages to a Kafka topic with at-least-once delivery.

    Requires the ``spark-sql-kafka-0-10`` package.
    """

    servers: str
    topic: str = LOCATED_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        """Return the write options for Spark's Kafka connector."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "1",
        }
        return {**defaults, **self.options}

    def publish(self, df: DataFrame, batch_name: str) -> None:
        to_kafka_records(df).write.save(format="kafka", **self.writer_options())


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Convert rows to unkeyed Kafka records, with any window end in a ``window_end_ms`` header."""
    value = _message_column(df).alias("value")
    if "window_end" not in df.columns:
        return df.select(value)
    window_end_ms = F.unix_millis("window_end").cast("string").cast("binary")
    header = F.struct(F.lit("window_end_ms").alias("key"), window_end_ms.alias("value"))
    return df.select(value, F.array(header).alias("headers"))
