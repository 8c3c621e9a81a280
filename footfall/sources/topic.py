"""Read the tracking topic from Kafka or from messages stored as Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.schemas import MESSAGE_SCHEMA
from footfall.storage import files

# Input topic that trackers send envelopes to.
TRACKING_TOPIC = "tracking_events"

# Kafka timestampType value for broker-assigned timestamps.
_LOG_APPEND_TIME = 1
_RATE_LIMIT_OPTION = "maxoffsetspertrigger"


class MessageSource(Protocol):
    """Interface for sources of rows matching ``footfall.schemas.MESSAGE_SCHEMA``."""

    @property
    def throttled(self) -> bool:
        """Whether a rate limit may keep a micro-batch from reading all available data."""

    @property
    def stamps_on_arrival(self) -> bool:
        """Whether messages are timestamped on ingestion, so future ones cannot be backdated."""

    def unthrottled(self) -> MessageSource:
        """Return a copy of this source with no micro-batch rate limit."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch DataFrame."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaSource:
    """Message source backed by a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    The record timestamp is used as the arrival time, so the topic must use
    ``message.timestamp.type=LogAppendTime``; producer timestamps fail the job. A new stream
    starts at the latest offsets and a batch read at the earliest, unless overridden in ``options``.
    """

    servers: str
    topic: str = TRACKING_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def throttled(self) -> bool:
        return _RATE_LIMIT_OPTION in map(str.lower, self.options)

    @property
    def stamps_on_arrival(self) -> bool:
        return True

    def unthrottled(self) -> KafkaSource:
        filtered_options = {
            name: value
            for name, value in self.options.items()
            if name.lower() != _RATE_LIMIT_OPTION
        }
        return replace(self, options=filtered_options)

    def reader_options(self) -> dict[str, str]:
        """Return the read options for Spark's Kafka connector."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka connector to ``MESSAGE_SCHEMA``."""
    type_error = F.raise_error(
        "the topic must have message.timestamp.type=LogAppendTime"
    )
    arrived_at = F.when(
        F.col("timestampType") == _LOG_APPEND_TIME, F.col("timestamp")
    ).otherwise(type_error)
    return records_df.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        arrived_at.alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class ParquetMessageSource:
    """Message source backed by a Parquet file, directory or glob.

    Messages may be in any order, and streaming reads pick up new files. Set ``partitions``
    to repartition each read when there are too few input splits for good parallelism.
    """

    path: str
    files_per_batch: int | None = None
    partitions: int | None = None

    @property
    def throttled(self) -> bool:
        return self.files_per_batch is not None

    @property
    def stamps_on_arrival(self) -> bool:
        return False

    def unthrottled(self) -> ParquetMessageSource:
        return replace(self, files_per_batch=None)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._prepared(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
        if self.throttled:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path
        if files.is_file(spark, path):
            # The streaming file source only accepts directories and glob patterns.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return self._prepared(reader.parquet(path))

    def _prepared(self, raw_df: DataFrame) -> DataFrame:
        """Drop columns added by partition discovery, and repartition if configured."""
        messages_df = raw_df.select(StructType.fromDDL(MESSAGE_SCHEMA).names)
        return (
            messages_df
            if self.partitions is None
            else messages_df.repartition(self.partitions)
        )
