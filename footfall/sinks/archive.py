"""Append flattened events to the daily JSON Lines archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import format_archive_date
from footfall.operators.envelopes import decode
from footfall.operators.events import flat_event_json, flatten_views
from footfall.schemas import FLAT_EVENT_FIELDS
from footfall.sinks.quarantine import build_quarantine_record
from footfall.sources.archive import DAY_COLUMN
from footfall.storage import files

_REJECTED_PARTITION = "rejected"


def _day_partition() -> Column:
    return format_archive_date(F.timestamp_millis("server_timestamp"))


def append_to_archive(events_df: DataFrame, path: str, batch_name: str) -> None:
    """Append one line per flattened event, partitioned by UTC day. Idempotent per batch name."""
    lines_df = events_df.select(_day_partition().alias(DAY_COLUMN), flat_event_json())
    files.write_partitioned_batch(lines_df, path, DAY_COLUMN, batch_name, "text")


def archive_messages(
    messages_df: DataFrame, path: str, quarantine_path: str, batch_name: str
) -> None:
    """Archive the view events in raw messages and quarantine malformed messages.

    Both outputs come from a single write, so messages are parsed once and nothing is
    cached. The two directories must be on the same file system.
    """
    decoded_df = decode(messages_df, FLAT_EVENT_FIELDS).withColumn(
        "rejection", build_quarantine_record()
    )
    is_rejected = F.col("rejection").isNotNull()
    lines_df = (
        flatten_views(decoded_df, "is_view", "rejection", outer=True)
        .filter(F.col("is_view") | is_rejected)
        .select(
            F.when(is_rejected, _REJECTED_PARTITION)
            .otherwise(_day_partition())
            .alias(DAY_COLUMN),
            F.coalesce("rejection", flat_event_json()),
        )
    )
    files.write_partitioned_batch(
        lines_df,
        path,
        DAY_COLUMN,
        batch_name,
        "text",
        elsewhere={_REJECTED_PARTITION: quarantine_path},
    )
