"""Read the product-to-location lookup file and its later snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.locations import parse_lookup
from footfall.storage import files
from footfall.storage.scratch import materialize

SNAPSHOT_PREFIX = "published_micros="


@dataclass(frozen=True)
class LookupFile:
    """A text file, or directory of text files, with one ``product,location`` per line.

    Lines are split on ``line_end`` if set, and otherwise on LF, CR or CRLF.
    """

    path: str
    line_end: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Parse each line into ``product`` and ``location`` columns."""
        return parse_lookup(
            spark.read.text(self.path, lineSep=self.line_end).toDF("line")
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Materialize the current rows so that later changes to the file do not affect them."""
        return materialize(self.read(spark), "lookup")


@dataclass(frozen=True)
class LookupSnapshots:
    """A directory of snapshots, each replacing the full lookup as of its publication time.

    A snapshot is a file or directory named ``published_micros=<epoch microseconds>``.
    It must be moved into place atomically, before its publication time.
    """

    folder: str
    line_end: str | None = None

    def published(self, spark: SparkSession) -> list[tuple[int, LookupFile]]:
        """List the available snapshots as (publication time, file) pairs, oldest first."""
        names = files.list_names(spark, self.folder, SNAPSHOT_PREFIX)
        snapshots = sorted(
            (int(name.removeprefix(SNAPSHOT_PREFIX)), name) for name in names
        )
        return [
            (micros, LookupFile(f"{self.folder}/{name}", self.line_end))
            for micros, name in snapshots
        ]
