"""The main job: publish trailing-hour view counts for each product with a known location."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.located_counts import quarantine_messages
from footfall.operators.locations import (
    format_count_message,
    get_located_rows,
    get_unlocated_rows,
)
from footfall.operators.trailing import (
    TRAILING_HOUR,
    TrailingWindow,
    explode_steps,
    filter_nonzero_steps,
    clip_steps,
)
from footfall.schemas import GROUP, GROUP_SCHEMA
from footfall.sinks.archive import archive_messages
from footfall.sinks.publish import Sink
from footfall.sources.lookup import LookupSnapshots, LookupFile
from footfall.storage.files import read_batches, write_batch
from footfall.storage.scratch import cached
from footfall.streaming.stream import Queries, Stream, backlog_first
from footfall.streaming.trailing_counts import compute_view_steps

log = logging.getLogger(__name__)

_ROWS_PER_FILE = 100_000


@backlog_first
def publish_located_counts(
    stream: Stream,
    lookup_file: LookupFile,
    destination: Sink,
    quarantine: str,
    skipped: str,
    archive: str | None = None,
    editions: LookupSnapshots | None = None,
    window: TrailingWindow = TRAILING_HOUR,
) -> Queries:
    """At every slide, publish one message per viewed group and matching lookup row.

    A window without views publishes nothing. Malformed messages go to the ``quarantine``
    directory. Groups without a location go to the ``skipped`` directory, one row per range
    of consecutive windows with the same count. If ``archive`` is set, every view is appended
    to the daily archive in that directory. The quarantine and the archive share a second query.

    The lookup file is read once, at job start. If ``editions`` is set, each window is
    joined to the lookup snapshot in effect at its end. Locations are not stored in the
    state, so a new snapshot applies to the whole trailing hour immediately.
    """
    initial_lookup_df = lookup_file.snapshot(stream.spark)

    def publish_batch(steps_df: DataFrame, batch_name: str) -> None:
        with cached(steps_df):
            step_count, due_windows = _summarize_steps(steps_df)
            log.info("batch %s: %d windows due", batch_name, len(due_windows))
            if due_windows:
                lookups = _split_windows_by_snapshot(
                    initial_lookup_df, editions, window, due_windows
                )
                messages_df, unmatched_df = _join_locations(steps_df, lookups, window)
                destination.publish(messages_df, batch_name)
                write_batch(
                    _limit_output_files(unmatched_df, step_count), skipped, batch_name
                )

    def write_side_outputs(messages_df: DataFrame, batch_name: str) -> None:
        if archive:
            archive_messages(messages_df, archive, quarantine, batch_name)
        else:
            quarantine_messages(messages_df, quarantine, batch_name)

    counts_writer = stream.writer(
        filter_nonzero_steps(compute_view_steps(stream, GROUP, window)), publish_batch
    )
    return stream.run(
        {
            "counts": counts_writer,
            "messages": stream.writer(stream.messages(), write_side_outputs),
        }
    )


def read_skipped_groups(spark: SparkSession, skipped: str) -> DataFrame:
    """Read the groups skipped by the main job, with their window ranges and skip reasons."""
    bounds_schema = "first_window_end timestamp, last_window_end timestamp"
    return read_batches(
        spark, skipped, f"{bounds_schema}, {GROUP_SCHEMA}, cnt bigint, reason string"
    )


def _summarize_steps(steps_df: DataFrame) -> tuple[int, range]:
    """Return the number of steps in a batch and the range of windows they cover."""
    summary_df = steps_df.agg(F.count("*"), F.min("first_window"), F.max("last_window"))
    step_count, first_window, last_window = summary_df.first()
    return step_count, range(first_window, last_window + 1) if step_count else range(0)


def _split_windows_by_snapshot(
    initial_lookup_df: DataFrame,
    editions: LookupSnapshots | None,
    window: TrailingWindow,
    due_windows: range,
) -> Iterator[tuple[range, DataFrame]]:
    """Split the due windows into ranges that use the same lookup snapshot, latest first."""
    spark = initial_lookup_df.sparkSession
    stop = due_windows.stop
    for effective_time, snapshot in reversed(
        editions.published(spark) if editions else []
    ):
        start = max(window.pane_at(effective_time - 1), due_windows.start)
        if start < stop:
            yield range(start, stop), snapshot.read(spark)
            stop = start
    if due_windows.start < stop:
        yield range(due_windows.start, stop), initial_lookup_df


def _join_locations(
    steps_df: DataFrame,
    lookups: Iterable[tuple[range, DataFrame]],
    window: TrailingWindow,
) -> tuple[DataFrame, DataFrame]:
    """Join steps to their lookups and return the per-window messages and the unmatched steps."""
    join_inputs = [
        (clip_steps(steps_df, window_range), lookup_df)
        for window_range, lookup_df in lookups
    ]
    matched_df = reduce(
        DataFrame.union, [get_located_rows(*pair) for pair in join_inputs]
    )
    unmatched_df = reduce(
        DataFrame.union, [get_unlocated_rows(*pair) for pair in join_inputs]
    ).select(
        window.end("first_window").alias("first_window_end"),
        window.end("last_window").alias("last_window_end"),
        *GROUP,
        "cnt",
        "reason",
    )
    return (
        explode_steps(matched_df.withColumn("message", format_count_message()), window),
        unmatched_df,
    )


def _limit_output_files(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a side output to avoid one file per task; AQE is disabled in stateful streams."""
    return df.coalesce(math.ceil(max_rows / _ROWS_PER_FILE))
