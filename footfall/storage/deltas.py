"""A merge-on-read Parquet table that a stream updates by appending each batch's changes.

To avoid reading one directory per batch, the writer applies tiered compaction, merging
every ``fan_in`` of its own same-level directories into one at the next level. Each change
is therefore rewritten only a logarithmic number of times, and no full copy is ever made.
A ``batch=<stream>-<first>-<last>`` directory holds that range and supersedes its subranges.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.session import create_empty_df
from footfall.storage import files

_BATCH_PREFIX = "batch="


class _BatchRange(NamedTuple):
    stream: str
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{_BATCH_PREFIX}{self.stream}-{self.first:010d}-{self.last:010d}"

    def covers(self, other: _BatchRange) -> bool:
        return (
            self.stream == other.stream
            and self.first <= other.first <= other.last <= self.last
        )


class DeltaTable:
    """Merge-on-read table at ``path``. ``merge_fn`` reduces any set of changes to one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._combine = merge_fn
        self._fan_in = fan_in
        self._empty = create_empty_df(spark, schema)
        self._own: list[tuple[int, _BatchRange, files.ManagedDirectory]] = []
        self._hidden: list[files.ManagedDirectory] = []

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if no batch has been written."""
        return self._combined(self._runs())

    def add(self, changes_df: DataFrame, batch_name: str) -> None:
        """Append a micro-batch's changes, unless that batch has already been committed.

        The changes are evaluated either way, because a stateful stream only commits its
        state when the batch is consumed.
        """
        batch_id = files.parse_batch_number(batch_name)
        batch_range = _BatchRange(
            files.parse_batch_stream(batch_name), batch_id, batch_id
        )
        if any(existing.covers(batch_range) for existing in self._runs()):
            changes_df.write.save(format="noop", mode="append")
            return
        self._write(changes_df, batch_range, level=0)
        while len(candidates := self._own[-self._fan_in :]) == self._fan_in:
            levels, ranges, directories = zip(*candidates)
            if levels[0] != levels[-1]:
                break
            if levels[0] == 0:
                self._remove_hidden()
            del self._own[-self._fan_in :]
            self._write(
                self._combined(ranges), ranges[0]._replace(last=batch_id), levels[0] + 1
            )
            self._hidden += directories

    def _remove_hidden(self) -> None:
        """Delete superseded directories, kept until the next compaction for in-flight readers."""
        while self._hidden:
            self._hidden.pop().remove()

    def _write(self, df: DataFrame, batch_range: _BatchRange, level: int) -> None:
        directory = files.ManagedDirectory(self._spark, self._path, "_staging")
        df.select(*self._empty.columns).write.mode("append").parquet(directory.path)
        directory.move_to(f"{self._path}/{batch_range.name}")
        self._own.append((level, batch_range, directory))

    def _runs(self) -> list[_BatchRange]:
        """List the batch ranges that are not superseded by a wider range."""
        names = files.list_names(self._spark, self._path, _BATCH_PREFIX)
        parts = (name.removeprefix(_BATCH_PREFIX).rsplit("-", 2) for name in names)
        all_ranges = [
            _BatchRange(stream, int(first), int(last)) for stream, first, last in parts
        ]
        active_ranges = []
        for batch_range in sorted(
            all_ranges, key=lambda r: (r.stream, r.first, -r.last)
        ):
            if not active_ranges or not active_ranges[-1].covers(batch_range):
                active_ranges.append(batch_range)
        return active_ranges

    def _combined(self, ranges: list[_BatchRange]) -> DataFrame:
        if not ranges:
            return self._empty
        paths = [f"{self._path}/{batch_range.name}" for batch_range in ranges]
        changes_df = self._spark.read.schema(self._empty.schema).parquet(*paths)
        return self._combine(changes_df).select(*self._empty.columns)
