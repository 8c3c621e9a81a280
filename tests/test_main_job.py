"""Test the main streaming job's outputs, window timing and failure recovery."""

from __future__ import annotations

import json
import time
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from footfall.operators.trailing import TrailingWindow
from footfall.sinks.publish import ParquetSink
from footfall.sinks.quarantine import read_quarantine
from footfall.sources.archive import read_archive
from footfall.sources.lookup import LookupSnapshots, LookupFile
from footfall.sources.topic import ParquetMessageSource
from footfall.streaming.archiving import land_messages
from footfall.streaming.located_counts import publish_located_counts
from footfall.streaming.stream import Mode, Stream
from tests.builders import (
    START_TIME,
    timestamp_at,
    make_payload,
    make_df,
    message,
    view,
    write_rows,
)
from tests.comparing import collect_multiset

SECOND = timedelta(seconds=1)
HALF_MINUTE_WINDOW = TrailingWindow(30 * SECOND, 10 * SECOND)


def seconds_since_start(column: str):
    return F.unix_seconds(column) - int(START_TIME.timestamp())


@dataclass
class JobHarness:
    """Runs a job under one root directory, defaulting to a 30-second window and no delay."""

    spark: SparkSession
    root: Path

    def send(self, *messages: tuple) -> None:
        staging_path = self.root / f"{time.time_ns()}.parquet"
        write_rows(staging_path, "tracking_messages", list(messages))
        staging_path.rename(self.root / "topic" / staging_path.name)

    def stream(
        self, mode: Mode, files_per_batch: int | None = None, **timing_options
    ) -> Stream:
        source = ParquetMessageSource(self.path("topic"), files_per_batch)
        timing_options = {"delay": timedelta(0), **timing_options}
        return Stream(
            self.spark, source, self.path("checkpoint"), mode, **timing_options
        )

    def run(self, stream: Stream, **overrides):
        defaults = {
            "lookup_file": LookupFile(self.path("lookup.txt")),
            "destination": ParquetSink(self.path("output")),
            "quarantine": self.path("quarantine"),
            "skipped": self.path("skipped"),
            "window": HALF_MINUTE_WINDOW,
        }
        return publish_located_counts(stream, **{**defaults, **overrides})

    def path(self, name: str) -> str:
        return str(self.root / name)

    def published(self) -> list[tuple]:
        """Return the published messages as sorted (window end in seconds, location, count) tuples."""
        schema = "window_end timestamp, location string, cnt bigint"
        messages_df = ParquetSink(self.path("output")).read(self.spark, schema)
        return sorted(
            collect_multiset(
                messages_df.select(seconds_since_start("window_end"), "location", "cnt")
            ).elements()
        )


@pytest.fixture
def job(spark, tmp_path) -> JobHarness:
    (tmp_path / "topic").mkdir()
    (tmp_path / "lookup.txt").write_text("p1,Hall\r\np2,\n")
    return JobHarness(spark, tmp_path)


def test_routes_each_message_to_correct_output(job):
    # The last payload is intentionally truncated.
    job.send(
        message(0, 0, make_payload(view("p1"), view("p2"), view("p3"))),
        message(1, 10, make_payload(view("p1"))),
        message(2, 500, make_payload()),
        message(3, 501, b'{"events":[\xff'),
    )
    job.run(job.stream(Mode.FINAL), archive=job.path("archive"))

    assert job.published() == [
        (10, "Hall", 1),
        (20, "Hall", 2),
        (30, "Hall", 2),
        (40, "Hall", 1),
    ]
    output_df = job.spark.read.parquet(job.path("output")).filter("cnt = 2")
    assert json.loads(output_df.first().message) == {
        "genreId": "7",
        "genre": "Jazz",
        "products": "p1",
        "count": "2",
        "location": "Hall",
    }
    skipped_df = job.spark.read.parquet(job.path("skipped")).select(
        "products",
        "reason",
        seconds_since_start("first_window_end"),
        seconds_since_start("last_window_end"),
    )
    assert collect_multiset(skipped_df) == Counter(
        [("p2", "empty_location", 10, 30), ("p3", "not_listed", 10, 30)]
    )
    (rejected,) = read_quarantine(job.spark, job.path("quarantine")).collect()
    assert (rejected.log_offset, rejected.msg_value) == (3, b'{"events":[\xff')
    assert read_archive(job.spark, job.path("archive")).count() == 4


def test_window_is_published_after_delay(job):
    job.send(message(0, 0, make_payload(view("p1"))))
    job.run(
        job.stream(Mode.CATCH_UP, delay=5 * SECOND, complete_until=timestamp_at(24.999))
    )
    assert job.published() == [(10, "Hall", 1)]
    job.run(
        job.stream(Mode.CATCH_UP, delay=5 * SECOND, complete_until=timestamp_at(25))
    )
    assert job.published() == [(10, "Hall", 1), (20, "Hall", 1)]


def test_multi_batch_replay_keeps_out_of_order_views(job):
    job.send(
        message(0, 0, make_payload(view("p1"))), message(1, 86_400, make_payload())
    )
    job.send(
        message(2, 1, make_payload(view("p1"))),
        message(3, -600, make_payload(view("p1"))),
    )
    job.run(job.stream(Mode.FINAL, files_per_batch=1))
    earlier_windows = [(end, "Hall", 1) for end in (-590, -580, -570)]
    assert job.published() == [
        *earlier_windows,
        (10, "Hall", 2),
        (20, "Hall", 2),
        (30, "Hall", 2),
    ]


def test_late_view_is_counted_in_open_windows_and_stored_and_logged(job, caplog):
    job.send(message(0, 0, make_payload(view("p1"))))
    job.run(job.stream(Mode.CATCH_UP, complete_until=timestamp_at(15)))
    late_messages = [
        message(1, 1, make_payload(view("p1"))),
        message(2, -600, make_payload(view("p1"))),
    ]
    job.send(*late_messages, message(3, 15, make_payload()))
    job.run(stream := job.stream(Mode.FINAL))
    assert job.published() == [(10, "Hall", 1), (20, "Hall", 2), (30, "Hall", 2)]
    assert collect_multiset(stream.late_messages()) == collect_multiset(
        make_df(job.spark, "tracking_messages", late_messages)
    )
    assert "2 late messages" in caplog.text


@dataclass(frozen=True)
class FailAfterPublishSink(ParquetSink):
    def publish(self, df, batch):
        super().publish(df, batch)
        raise OSError("connection lost")


def test_restart_with_more_partitions_after_failure_writes_no_duplicates(job):
    job.send(message(0, 0, make_payload(view("p1"))))
    catch_up_stream = job.stream(Mode.CATCH_UP, complete_until=timestamp_at(15))
    with pytest.raises(StreamingQueryException, match="connection lost"):
        job.run(catch_up_stream, destination=FailAfterPublishSink(job.path("output")))

    job.spark = job.spark.newSession()
    job.spark.conf.set("spark.sql.shuffle.partitions", "13")
    job.send(message(2, 16, make_payload(view("p1"))))
    job.run(job.stream(Mode.FINAL))
    assert job.published() == [
        (10, "Hall", 1),
        (20, "Hall", 2),
        (30, "Hall", 2),
        (40, "Hall", 1),
    ]

    with pytest.raises(RuntimeError, match="used up"):
        job.run(job.stream(Mode.CATCH_UP))


@dataclass(frozen=True)
class CacheEvictingSink(ParquetSink):
    def publish(self, df, batch):
        for rdd in df.sparkSession.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        super().publish(df, batch)


def test_batch_is_recomputed_from_same_state_after_cache_eviction(job):
    sink = CacheEvictingSink(job.path("output"))
    job.send(message(0, 0, make_payload(view("p1"))))
    catch_up_stream = job.stream(Mode.CATCH_UP, complete_until=timestamp_at(15))
    job.run(catch_up_stream, destination=sink)
    job.send(message(2, 16, make_payload(view("p1"))))
    job.run(job.stream(Mode.FINAL), destination=sink)
    assert job.published() == [
        (10, "Hall", 1),
        (20, "Hall", 2),
        (30, "Hall", 2),
        (40, "Hall", 1),
    ]


def test_new_lookup_snapshot_applies_to_earlier_views(job):
    snapshots = LookupSnapshots(job.path("editions"))
    job.send(message(0, 0, make_payload(view("p1"))))
    catch_up_stream = job.stream(Mode.CATCH_UP, complete_until=timestamp_at(15))
    job.run(catch_up_stream, editions=snapshots)
    (job.root / "editions").mkdir()
    snapshot_name = f"published_micros={int(timestamp_at(30).timestamp()) * 10**6}"
    (job.root / "editions" / snapshot_name).write_text("p1,Arena")
    job.run(job.stream(Mode.FINAL), editions=snapshots)
    assert job.published() == [(10, "Hall", 1), (20, "Hall", 1), (30, "Arena", 1)]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_live_job_publishes_while_source_is_idle_despite_far_future_timestamp(
    job, files_per_batch
):
    now = (datetime.now(UTC) - START_TIME) // SECOND
    job.send(message(8, now + 86_400, b"malformed on purpose, and a day ahead"))
    job.send(message(9, now, make_payload()))
    job.send(message(0, now, make_payload(view("p1"))))
    stream = job.stream(Mode.LIVE, files_per_batch, interval=SECOND)
    window = TrailingWindow(3 * SECOND, SECOND)
    queries = job.run(stream, window=window)
    (job.root / "lookup.txt").write_text("p1,Arena")
    try:
        deadline = time.monotonic() + 120
        while len(job.published()) < 3 and time.monotonic() < deadline:
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    assert stream.late_messages().isEmpty()
    assert job.published() == [(now + seconds, "Hall", 1) for seconds in (1, 2, 3)]

    job.send(message(1, now + 600, make_payload(view("p1"))))
    job.run(job.stream(Mode.FINAL), window=window)
    assert job.published()[3:] == [
        (now + seconds, "Arena", 1) for seconds in (601, 602, 603)
    ]


def test_cannot_resume_checkpoint_with_different_window(job):
    job.run(job.stream(Mode.CATCH_UP))
    with pytest.raises(ValueError, match="the checkpoint holds"):
        job.run(
            job.stream(Mode.CATCH_UP), window=TrailingWindow(30 * SECOND, 5 * SECOND)
        )


def test_job_can_be_replayed_from_landing_table(job):
    redelivered = message(0, 0, make_payload(view("p1")))
    for messages in (
        [redelivered],
        [redelivered, message(1, 86_400, make_payload(view("p1")))],
    ):
        job.send(*messages)
        land_messages(job.stream(Mode.CATCH_UP), job.path("landed"))
    job.run(
        Stream(
            job.spark,
            ParquetMessageSource(job.path("landed")),
            job.path("replay"),
            Mode.FINAL,
        )
    )
    window_ends = [day_start + end for day_start in (0, 86_400) for end in (10, 20, 30)]
    assert job.published() == [(end, "Hall", 1) for end in window_ends]
