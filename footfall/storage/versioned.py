"""A versioned Parquet table that supports safe, idempotent merges.

Plain Parquet cannot be overwritten while it is being read, and does not track which
loads it contains. Each load therefore adds a ``version=<number>-<load_id>`` directory
that supersedes earlier versions: entirely or, in a table partitioned by day, for the
partitions it contains. A load whose ID is already committed is skipped. Concurrent
writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.session import create_empty_df
from footfall.storage import files
from footfall.storage.scratch import cached

_VERSION_PREFIX = "version="


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by ``day_column``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.day_column = day_column
        self._empty = create_empty_df(spark, schema)

    def holds(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return any(version.split("-", 1)[1] == load_id for version in self._versions())

    def read(self, days: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``days``; empty before the first load."""
        current_dirs = self._current_folders()
        if days is not None:
            partitions = {self._day_folder(day) for day in days}
            current_dirs = {
                name: path for name, path in current_dirs.items() if name in partitions
            }
        if not current_dirs:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        df = reader.parquet(*current_dirs.values()).select(*self._empty.columns)
        # Spark reads an empty-string partition value as null.
        return df.fillna("", [self.day_column]) if self.day_column else df

    def replace(
        self, df: DataFrame, load_id: str | None = None, days: Iterable[object] = ()
    ) -> None:
        """Overwrite the table with ``df``; if partitioned, only the days in ``df`` and ``days``."""
        load_id = load_id or uuid4().hex
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"a load is named with letters, digits, '_', '.' and '-': {load_id!r}"
            )
        if self.holds(load_id):
            return
        versions = self._versions()
        next_version = (
            int(versions[-1].removeprefix(_VERSION_PREFIX).split("-")[0]) + 1
            if versions
            else 0
        )
        staging_dir = files.ManagedDirectory(self.spark, self.path, "_staging")
        df = df.select(*self._empty.columns)
        if self.day_column:
            writer = df.hint("rebalance", self.day_column).write.partitionBy(
                self.day_column
            )
        else:
            writer = df.write
        writer.mode("append").parquet(staging_dir.path)
        for day in days:
            files.make_dirs(self.spark, f"{staging_dir.path}/{self._day_folder(day)}")
        staging_dir.move_to(
            f"{self.path}/{_VERSION_PREFIX}{next_version:010d}-{load_id}"
        )

    def merge(
        self,
        load_id: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the table with ``merge_fn(current_df, changes_df)``, once per load ID.

        In a partitioned table, only the days in ``changes_df`` are read and rewritten.
        """
        if self.holds(load_id):
            return
        if self.day_column is None or not self._versions():
            self.replace(merge_fn(self.read(), changes_df), load_id)
            return
        with cached(changes_df):
            days = [
                row[0]
                for row in changes_df.select(self.day_column).distinct().collect()
            ]
            self.replace(merge_fn(self.read(days), changes_df), load_id)

    def _versions(self) -> list[str]:
        return files.list_names(self.spark, self.path, _VERSION_PREFIX)

    def _day_folder(self, day: object) -> str:
        return f"{self.day_column}={day}"

    def _current_folders(self) -> dict[str, str]:
        version_dirs = [f"{self.path}/{version}" for version in self._versions()]
        if self.day_column is None:
            return {"": version_dirs[-1]} if version_dirs else {}
        return {
            partition: f"{version_dir}/{partition}"
            for version_dir in version_dirs
            for partition in files.list_names(
                self.spark, version_dir, f"{self.day_column}="
            )
        }
