"""Quarantine for malformed messages: one JSON line each, with the raw payload in Base64."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import JSON_TIMESTAMP_OPTIONS
from footfall.operators.envelopes import rejection_reason
from footfall.storage import files

QUARANTINE_SCHEMA = "log_partition bigint, log_offset bigint, arrived_at timestamp, msg_value binary, reason string"


def build_quarantine_record() -> Column:
    """Build the JSON quarantine record for a decoded message, or null if it is well-formed."""
    record = F.struct(
        "log_partition",
        "log_offset",
        "arrived_at",
        F.col("rejected_value").alias("msg_value"),
        rejection_reason().alias("reason"),
    )
    return F.when(
        ~F.col("well_formed"), F.to_json(record, JSON_TIMESTAMP_OPTIONS)
    ).alias("rejection")


def write_quarantine(rejected_df: DataFrame, path: str, batch_name: str) -> None:
    """Append a single-column DataFrame of ``rejection`` records. Idempotent per batch name."""
    files.write_batch(rejected_df, path, batch_name, "text")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read each rejected message's partition, offset, arrival time, raw payload and reason."""
    return files.read_batches(
        spark, path, QUARANTINE_SCHEMA, "json", **JSON_TIMESTAMP_OPTIONS
    )
