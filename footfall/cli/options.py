"""Command-line option definitions and parsers for job parameters."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.trailing import TrailingWindow
from footfall.sinks.publish import (
    LOCATED_TOPIC,
    Sink,
    JsonLinesSink,
    KafkaSink,
    ParquetSink,
)
from footfall.sources.lookup import LookupSnapshots, LookupFile
from footfall.sources.topic import (
    TRACKING_TOPIC,
    KafkaSource,
    MessageSource,
    ParquetMessageSource,
)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a whole number of seconds, minutes, hours or days, such as ``10s`` or ``1h``."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ValueError(f"not a duration: {text!r}")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def window(text: str) -> TrailingWindow:
    """Parse a window length and slide interval, such as ``1h/10s``."""
    length, _, slide = text.partition("/")
    return TrailingWindow(duration(length), duration(slide))


def source(text: str) -> MessageSource:
    """Parse ``kafka://<servers>[/<topic>][?<option>=<value>&...]`` or a path to stored messages."""
    if text.startswith("kafka://"):
        return KafkaSource(*_parse_kafka_url(text, TRACKING_TOPIC))
    return ParquetMessageSource(text)


def destination(text: str) -> Sink:
    """Parse a Kafka URL (see ``source``), ``jsonl:<folder>`` or a Parquet directory into a sink."""
    if text.startswith("kafka://"):
        return KafkaSink(*_parse_kafka_url(text, LOCATED_TOPIC))
    if text.startswith("jsonl:"):
        return JsonLinesSink(text.removeprefix("jsonl:"))
    return ParquetSink(text)


def _parse_kafka_url(text: str, default_topic: str) -> tuple[str, str, dict[str, str]]:
    url = urlsplit(text)
    return url.netloc, url.path.strip("/") or default_topic, dict(parse_qsl(url.query))


@dataclass(frozen=True)
class Option:
    """A CLI option. ``parse`` validates it before Spark starts; ``load`` builds the job argument."""

    help: str
    parse: Callable[[str], Any] = str
    load: Callable[[Any, SparkSession], Any] = lambda value, spark: value


def _read_parquet(path: str, spark: SparkSession) -> DataFrame:
    return spark.read.parquet(path)


SOURCE_HELP = (
    "kafka://SERVERS[/TOPIC][?OPTION=VALUE], or a Parquet file or folder of messages"
)

# Maps each job parameter name to its CLI option.
OPTIONS = {
    # Inputs
    "messages": Option(
        SOURCE_HELP, source, lambda message_source, spark: message_source.read(spark)
    ),
    "envelopes": Option("Parquet table of decoded envelopes", load=_read_parquet),
    "records": Option("Parquet table of records", load=_read_parquet),
    "requests": Option(
        "Parquet table with the user_id of each request", load=_read_parquet
    ),
    "lookup": Option(
        "text file of product,location lines", LookupFile, LookupFile.snapshot
    ),
    "lookup_file": Option("text file of product,location lines", LookupFile),
    "editions": Option("folder of later editions of the lookup file", LookupSnapshots),
    "data_dir": Option("folder of Parquet tables"),
    "archive": Option("folder of the daily archive"),
    # Outputs
    "destination": Option(
        "kafka://SERVERS[/TOPIC], jsonl:FOLDER or a Parquet folder", destination
    ),
    "path": Option("folder of the output"),
    "quarantine": Option("folder for malformed messages"),
    "unrepairable": Option("folder for messages that cannot be repaired"),
    "skipped": Option("folder for groups without a location"),
    "late_views": Option("folder for views that came late"),
    "broken_lines": Option("folder for lines that are not whole"),
    "batch": Option("name of this run; a repeated run writes only what is missing"),
    "load": Option("name of this load; a repeated load changes nothing"),
    # Time
    "window": Option("length and slide of the window, as 1h/10s", window),
    "baseline": Option("length of the baseline and of a period, as 1h/10m", window),
    "length": Option("length of the window, as 1h", duration),
    "slide": Option("time between two windows, as 10s", duration),
    "period": Option("length of a period, as 10m", duration),
    "gap": Option("longest pause that still links two messages", duration),
    "lookback": Option("how far back views count", duration),
    "allowed_lag": Option("lag beyond which a view is late", duration),
    "first_day": Option("first day to cover, as yyyyMMdd"),
    "last_day": Option("last day to cover, as yyyyMMdd"),
    "published_micros": Option(
        "publication time in epoch microseconds; none at first", int
    ),
    "held_out_from": Option("time from which verdicts are not learned from", instant),
    # Miscellaneous
    "keys": Option(
        "flat columns to count by, as genre_id,genre", lambda text: text.split(",")
    ),
    "k": Option("how many to report", int),
    "loads": Option("into how many loads to cut the history", int),
    "factor": Option("how many times the earlier rate a spike exceeds", int),
    "min_views": Option("fewest views worth reporting", int),
    "statement": Option("Spark SQL to run"),
    "own_host": Option("the shop's own host name"),
    "delimiter": Option("text between two fields"),
}
