"""Reprocess quarantined messages."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.repair import recover_views, with_envelopes
from footfall.schemas import GROUP_SCHEMA
from footfall.sinks.quarantine import QUARANTINE_SCHEMA, read_quarantine
from footfall.storage.files import read_batches, write_batch
from footfall.storage.scratch import cached

_OFFSET_COLUMNS = ["log_partition", "log_offset"]
_RECOVERED_SCHEMA = (
    "log_partition bigint, log_offset bigint, envelope_index int, event_index int, "
    f"arrived_at timestamp, visitor_id string, {GROUP_SCHEMA}"
)


def replay_quarantine(
    spark: SparkSession, quarantine: str, path: str, unrepairable: str
) -> None:
    """Recover views from quarantined messages that were rejected only for a schema mismatch.

    Recovered views are written to ``path``. Messages that are not a single JSON object or array
    are written to ``unrepairable`` with their raw payload. Messages already in the target output
    are skipped, so the job is idempotent and can be rerun as the quarantine grows.
    """
    with cached(
        read_quarantine(spark, quarantine).dropDuplicates(_OFFSET_COLUMNS)
    ) as rejected_df:
        parsed_df = with_envelopes(rejected_df)
        unrepairable_df = parsed_df.filter("envelopes IS NULL").drop("envelopes")
        for new_df, existing_df, output_path in (
            (recover_views(parsed_df), read_recovered_views(spark, path), path),
            (
                unrepairable_df,
                read_batches(spark, unrepairable, QUARANTINE_SCHEMA),
                unrepairable,
            ),
        ):
            write_batch(
                new_df.join(existing_df, _OFFSET_COLUMNS, "anti"),
                output_path,
                uuid4().hex,
            )


def read_recovered_views(spark: SparkSession, path: str) -> DataFrame:
    """Read the views recovered by ``replay_quarantine``."""
    return read_batches(spark, path, _RECOVERED_SCHEMA)
