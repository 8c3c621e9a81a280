"""Run a streaming job to completion over a stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks.publish import ParquetSink
from footfall.sources.tables import Tables
from footfall.storage.scratch import new_folder
from footfall.streaming.stream import Mode, Stream


class ReplayContext:
    """Provides a stored topic as ``stream`` and a scratch ``output`` sink for a single job."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.tables = Tables(spark, data_dir)
        self._folder = new_folder(spark, "replay")
        self.stream = Stream(
            spark, self.tables.topic(), self.path("checkpoint"), Mode.FINAL
        )
        self.output = ParquetSink(self.path("output"))

    def path(self, name: str) -> str:
        """Return the path for the named output in the scratch directory."""
        return f"{self._folder}/{name}"

    def published(self, schema: str) -> DataFrame:
        """Read the records that the job has published to ``output``."""
        return self.output.read(self.tables.spark, schema)
