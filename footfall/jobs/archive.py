"""Jobs that populate and maintain the daily archive. Existing lines are never modified.

Compaction and erasure operate on either the archive files or a DataFrame of their
lines with the columns ``line_id``, ``file_day`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.archive import (
    count_daily_views,
    deduplicate_lines,
    parse_lines,
    drop_user_lines,
)
from footfall.operators.events import flatten_views
from footfall.operators.locations import get_located_rows
from footfall.schemas import FLAT_EVENT_FIELDS, GROUP_SCHEMA
from footfall.sinks.archive import append_to_archive
from footfall.sources.archive import DAY_COLUMN, list_archived_days, read_archive
from footfall.storage import files
from footfall.storage.scratch import temporary_tables
from footfall.storage.versioned import VersionedTable

_LINEAGE_SCHEMA = "line_id bigint, file_day string, copies bigint"


def _require_archive_exists(spark: SparkSession, archive: str) -> None:
    """Raise if the archive is missing, so a mistyped path is not treated as an empty archive."""
    if not files.exists(spark, archive):
        raise FileNotFoundError(f"no archive at {archive}")


def archive_history(envelopes: DataFrame, archive: str, batch: str) -> None:
    """Append views from stored envelopes to the archive, e.g. to backfill days the stream missed."""
    append_to_archive(flatten_views(envelopes), archive, batch)


def backfill_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of daily located counts written by ``backfill_counts``."""
    schema = f"file_day string, {GROUP_SCHEMA}, cnt bigint, location string"
    return VersionedTable(spark, path, schema, "file_day")


def backfill_counts(
    archive: str,
    lookup: DataFrame,
    path: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> None:
    """Recompute and overwrite the located counts for a range of archived days (default: all).

    Days before ``first_day`` are also read, so that a duplicate of an earlier line
    is not counted as a view on the later day.
    """
    spark = lookup.sparkSession
    _require_archive_exists(spark, archive)
    days = [
        day
        for day in list_archived_days(spark, archive)
        if not last_day or day <= last_day
    ]
    counts_df = count_daily_views(read_archive(spark, archive, days))
    if first_day:
        counts_df = counts_df.filter(F.col("file_day") >= first_day)
        days = [day for day in days if day >= first_day]
    backfill_table(spark, path).replace(get_located_rows(counts_df, lookup), days=days)


def compacted_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of typed views written by compaction, partitioned by day."""
    event_schema = ", ".join(
        f"{name} {'bigint' if name == 'server_timestamp' else 'string'}"
        for name in FLAT_EVENT_FIELDS
    )
    return VersionedTable(spark, path, f"{_LINEAGE_SCHEMA}, {event_schema}", "file_day")


def malformed_lines_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of malformed lines rejected by compaction."""
    return VersionedTable(spark, path, f"{_LINEAGE_SCHEMA}, line string")


def compact_lines(lines_df: DataFrame, path: str, broken_lines: str) -> None:
    """Write deduplicated valid lines to a typed table partitioned by day. Reruns overwrite it."""
    spark = lines_df.sparkSession
    is_valid = F.col("whole")
    parsed_df = parse_lines(deduplicate_lines(lines_df)).withColumn(
        "line", F.when(~is_valid, F.col("line"))
    )
    with temporary_tables(spark) as write_temp_table:
        parsed_df = write_temp_table(parsed_df)
        compacted_table(spark, path).replace(parsed_df.filter(is_valid))
        malformed_lines_table(spark, broken_lines).replace(parsed_df.filter(~is_valid))


def compact_archive(
    spark: SparkSession, archive: str, path: str, broken_lines: str
) -> None:
    """Compact the archive into a typed, day-partitioned table without duplicate or malformed lines."""
    _require_archive_exists(spark, archive)
    lines_df = read_archive(spark, archive).withColumn(
        "line_id", F.lit(None).cast("bigint")
    )
    compact_lines(lines_df, path, broken_lines)


def erase_users_from_lines(
    lines_df: DataFrame, requests: DataFrame, path: str
) -> DataFrame:
    """Write and return a day-partitioned table of lines, excluding users who requested erasure.

    ``path`` must not already exist, which guarantees that it contains no erased lines.
    """
    drop_user_lines(lines_df, requests).write.partitionBy("file_day").parquet(path)
    retained_df = lines_df.sparkSession.read.schema(lines_df.schema).parquet(path)
    # Spark reads an empty-string partition value back as null.
    return retained_df.select(lines_df.columns).fillna("", ["file_day"])


def erase_from_archive(archive: str, requests: DataFrame, path: str) -> None:
    """Copy the archive to a new directory, excluding the lines of users who requested erasure.

    The caller is responsible for replacing the original archive with the copy.
    """
    _require_archive_exists(requests.sparkSession, archive)
    retained_df = drop_user_lines(
        read_archive(requests.sparkSession, archive), requests
    )
    retained_df.withColumnRenamed("file_day", DAY_COLUMN).write.partitionBy(
        DAY_COLUMN
    ).text(path)
