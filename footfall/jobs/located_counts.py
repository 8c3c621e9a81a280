"""Batch version of the main job: located view counts over all stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.envelopes import decode
from footfall.operators.events import views
from footfall.operators.locations import (
    format_count_message,
    get_located_rows,
    get_unlocated_rows,
)
from footfall.schemas import GROUP
from footfall.sinks.publish import Sink
from footfall.sinks.quarantine import build_quarantine_record, write_quarantine
from footfall.sources.lookup import LookupFile
from footfall.storage.files import write_batch
from footfall.storage.scratch import cached


def publish_located_totals(
    messages: DataFrame,
    lookup_file: LookupFile,
    destination: Sink,
    quarantine: str,
    skipped: str,
    batch: str,
) -> None:
    """Publish one view-count message per viewed group and matching lookup row.

    Malformed messages are written to ``quarantine``, with redeliveries deduplicated,
    and groups with no matching location to ``skipped``. Rerunning with the same
    ``batch`` name writes only the outputs that an interrupted run did not complete.

    Rejected records go through the same aggregation as the counts, so messages are
    parsed once and only the counts and rejected records are cached.
    """
    lookup_df = lookup_file.read(messages.sparkSession)
    decoded_df = decode(messages, GROUP).withColumn(
        "rejection", build_quarantine_record()
    )
    summary_df = (
        views(decoded_df, *GROUP, "is_view", "rejection", outer=True)
        .groupBy(*GROUP, "rejection")
        .agg(F.count_if("is_view").alias("cnt"))
    )
    with cached(summary_df):
        counts_df = summary_df.filter(F.col("cnt") > 0).drop("rejection")
        destination.publish(
            get_located_rows(counts_df, lookup_df).withColumn(
                "message", format_count_message()
            ),
            batch,
        )
        write_batch(get_unlocated_rows(counts_df, lookup_df), skipped, batch)
        write_quarantine(summary_df.select("rejection").dropna(), quarantine, batch)


def quarantine_messages(messages: DataFrame, quarantine: str, batch: str) -> None:
    """Write every malformed delivery, with its raw payload, to the ``quarantine`` directory."""
    rejected_df = (
        decode(messages, []).filter("NOT well_formed").select(build_quarantine_record())
    )
    # Rejected records are rare, so rebalance to avoid writing one small file per task.
    write_quarantine(rejected_df.hint("rebalance"), quarantine, batch)
