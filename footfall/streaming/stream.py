"""Source, trigger, checkpoint and watermark handling for streaming jobs."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from enum import Enum
from functools import cached_property, partial, wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType

from footfall.functions.time import epoch_micros, format_interval, to_micros
from footfall.schemas import MESSAGE_SCHEMA
from footfall.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from footfall.sources.topic import MessageSource
from footfall.storage import files

log = logging.getLogger(__name__)

# 9000-01-01 in epoch microseconds. A tick with this value closes every window.
MAX_TIMESTAMP_MICROS = 221_845_392_000_000_000

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise RocksDB preallocates 4 MB of disk per partition and operator, even for tiny state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge sessions before the shuffle so that a hot key cannot overload a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_LATE_DATA_QUERY_NAME = "late-watch"

Queries = list[StreamingQuery]
Writers = Mapping[str, DataStreamWriter]
BatchAction = Callable[[DataFrame, str], None]


class Mode(Enum):
    """Execution mode of a streaming job.

    ``LIVE`` runs until it is stopped. ``CATCH_UP`` processes the available data and stops,
    leaving open windows for the next run. ``FINAL`` treats the available data as the end
    of the input and closes every window, after which the checkpoint cannot be resumed.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    FINAL = "final"


@dataclass(frozen=True)
class Stream:
    """The source and checkpoint of one streaming job.

    Windows use arrival time and close ``delay`` after their end. Messages never advance the
    watermark, so out-of-order data, batch boundaries and bad timestamps cannot close a window
    early. Only *ticks* advance it. A tick is a timestamp up to which all input has been read:

    - ``LIVE``: the wall-clock time, in every batch, even while the topic is idle;
    - ``CATCH_UP``, after the backlog: ``complete_until`` if set, otherwise the start of the
      run if the source timestamps messages on arrival, otherwise no tick;
    - ``FINAL``, after the backlog: ``MAX_TIMESTAMP_MICROS``.

    A message that arrives behind the watermark may miss its windows. It is stored
    unchanged in ``late_messages``, and each batch with late messages logs a warning.
    """

    spark: SparkSession
    source: MessageSource
    checkpoint: str
    mode: Mode = Mode.LIVE
    delay: timedelta = timedelta(seconds=10)
    interval: timedelta = timedelta(seconds=10)
    complete_until: datetime | None = None

    def messages(self) -> DataFrame:
        """Return the raw messages as a streaming DataFrame."""
        return self.source.read_stream(self.spark)

    def late_messages(self) -> DataFrame:
        """Return the raw messages that arrived behind the watermark."""
        return files.read_batches(self.spark, self._late_folder, MESSAGE_SCHEMA)

    def watermarked(self, df: DataFrame, time_col: str = "arrived_at") -> DataFrame:
        """Add a watermark on ``time_col`` that is advanced only by ticks."""
        ticks_df = (
            self._ticks()
            .toDF(time_col)
            .withWatermark(time_col, format_interval(self.delay))
        )
        # Spark pushes filters below a watermark, even those inferred from a join, where they
        # would remove the ticks. A generator drops the ticks and blocks predicate pushdown.
        array_type = ArrayType(df.drop(time_col).schema.toNullable())
        empty_array = F.when(F.isnull(time_col), F.array().cast(array_type))
        return ticks_df.select(time_col, F.inline(empty_array)).unionByName(df)

    def next_watermark(self) -> Column:
        """Return the watermark after the next tick, or null if this run has no tick."""
        tick = F.lit(self._closing_tick).cast("bigint")
        if self.mode is Mode.LIVE:
            tick = F.unix_micros(F.current_timestamp())
        return F.timestamp_micros(tick - to_micros(self.delay))

    def remember(self, name: str, value: object) -> str:
        """Store ``value`` under ``name`` in the checkpoint if absent; return the stored string."""
        files.write_text_if_absent(self.spark, self.checkpoint, name, str(value))
        return files.read_text(self.spark, f"{self.checkpoint}/{name}")

    def writer(self, df: DataFrame, action: BatchAction) -> DataStreamWriter:
        """Build a writer that calls ``action(batch_df, batch_name)`` on every micro-batch.

        Batch names are stable across retries after a failure, and are unique
        across checkpoints.
        """
        checkpoint_id = self.remember("identity", uuid4().hex[:12])
        return df.writeStream.foreachBatch(
            lambda batch_df, batch_id: action(
                batch_df, files.format_batch_name(checkpoint_id, batch_id)
            )
        )

    def for_each_batch(self, df: DataFrame, action: BatchAction) -> Queries:
        """Run a single query with ``writer(df, action)``."""
        return self.run({"query": self.writer(df, action)})

    def run(self, writers: Writers) -> Queries:
        """Start one query per named writer and, unless the mode is ``LIVE``, await termination.

        If the watermark can advance before all input is read, an extra query captures late data.
        """
        stored_ticks = files.list_names(self.spark, self._tick_folder)
        if self.mode is not Mode.FINAL and str(MAX_TIMESTAMP_MICROS) in stored_ticks:
            raise RuntimeError(
                f"a final run has used up the checkpoint {self.checkpoint}"
            )
        uses_ticks = files.exists(self.spark, self._tick_folder)
        allows_late_data = self.mode is Mode.LIVE or self._closing_tick not in (
            None,
            MAX_TIMESTAMP_MICROS,
        )
        has_late_data_query = files.exists(
            self.spark, f"{self.checkpoint}/{_LATE_DATA_QUERY_NAME}"
        )
        if has_late_data_query or (uses_ticks and allows_late_data):
            late_data_writer = self.writer(
                self.watermarked(self.messages()), self._set_late_aside
            )
            writers = {**writers, _LATE_DATA_QUERY_NAME: late_data_writer}
        start_queries = partial(self._start, writers)
        if self.mode is Mode.LIVE:
            return start_queries(processingTime=format_interval(self.interval))
        if uses_ticks and self._closing_tick is not None:
            # Drain a throttled source first: the closing tick must not precede the last batch.
            if self.source.throttled:
                await_all(start_queries(availableNow=True))
            tick = str(self._closing_tick)
            files.write_text_if_absent(self.spark, self._tick_folder, tick, tick)
        return await_all(start_queries(availableNow=True))

    def _start(self, writers: Writers, **trigger: object) -> Queries:
        """Start all queries. If one fails to start, stop those already started."""
        queries = []
        settings = {
            **_ROCKSDB_STATE_CONF,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
        }
        with default_settings(self.spark, settings), ExitStack() as on_error:
            for name, writer in writers.items():
                checkpoint_path = f"{self.checkpoint}/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
                )
                on_error.callback(queries[-1].stop)
            on_error.pop_all()
        return queries

    def _ticks(self) -> DataFrame:
        if self.mode is Mode.LIVE and self.source.throttled:
            raise ValueError(
                "the wall clock would overtake a throttled source; see backlog_first"
            )
        files.make_dirs(self.spark, self._tick_folder)
        tick_files_df = self.spark.readStream.text(self._tick_folder)
        heartbeats_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        # A checkpoint needs the same sources in every mode, so heartbeats are only filtered out.
        # They are also filtered when replaying a batch of an earlier, possibly throttled, run.
        now = F.current_timestamp()
        heartbeats_df = heartbeats_df.filter(
            F.lit(self.mode is Mode.LIVE) & (now >= F.lit(datetime.now(UTC)))
        )
        ticks_df = tick_files_df.select(
            F.timestamp_micros(F.col("value").cast("bigint"))
        )
        return ticks_df.union(heartbeats_df.select(now))

    @cached_property
    def _closing_tick(self) -> int | None:
        if self.mode is not Mode.CATCH_UP:
            return MAX_TIMESTAMP_MICROS if self.mode is Mode.FINAL else None
        if self.complete_until is None and not self.source.stamps_on_arrival:
            return None
        # Spark stores watermarks with millisecond precision.
        return epoch_micros(self.complete_until or datetime.now(UTC)) // 1000 * 1000

    def _set_late_aside(self, messages_df: DataFrame, batch_name: str) -> None:
        # Only the offset log exposes a batch's watermark while the batch is still running.
        offset_path = f"{self.checkpoint}/{_LATE_DATA_QUERY_NAME}/offsets/{files.parse_batch_number(batch_name)}"
        metadata = json.loads(files.read_text(self.spark, offset_path).split("\n")[1])
        is_late = F.unix_millis("arrived_at") < F.lit(
            metadata["batchWatermarkMs"] or None
        )
        # Aggregating over all rows evaluates the whole batch, which the watermark needs to advance.
        (late_count,) = messages_df.agg(F.count_if(is_late)).first()
        if late_count:
            files.write_batch(
                messages_df.filter(is_late), self._late_folder, batch_name
            )
            log.warning(
                "batch %s: %d late messages are in %s",
                batch_name,
                late_count,
                self._late_folder,
            )

    @property
    def _tick_folder(self) -> str:
        return f"{self.checkpoint}/ticks"

    @property
    def _late_folder(self) -> str:
        return f"{self.checkpoint}/late-messages"


def backlog_first(job: Callable[..., Queries]) -> Callable[..., Queries]:
    """Decorate a windowed job so that it can run live on a throttled source.

    The job first processes the backlog in throttled batches with the watermark held. It then
    runs live and unthrottled, so the watermark never advances past an unread message.
    """

    @wraps(job)
    def wrapper(stream: Stream, *args: object, **kwargs: object) -> Queries:
        if stream.mode is Mode.LIVE and stream.source.throttled:
            job(replace(stream, mode=Mode.CATCH_UP), *args, **kwargs)
            stream = replace(stream, source=stream.source.unthrottled())
        return job(stream, *args, **kwargs)

    return wrapper


def await_all(queries: Queries) -> Queries:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
    return queries
