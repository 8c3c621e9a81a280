"""Read tracking data from a directory of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.locations import parse_lookup
from footfall.schemas import MESSAGE_SCHEMA
from footfall.sources.archive import DAY_COLUMN
from footfall.sources.lookup import SNAPSHOT_PREFIX, LookupSnapshots, LookupFile
from footfall.sources.topic import ParquetMessageSource
from footfall.storage.scratch import new_folder

TABLE_SCHEMAS = {
    "tracking_messages": MESSAGE_SCHEMA,
    "envelope_history": (
        "envelope_id bigint, arrived_at timestamp, account string, "
        "events array<struct<name string, properties map<string, string>, timestamp string>>, "
        "context map<string, string>"
    ),
    "location_lines": "line_no bigint, line string",
    "location_editions": "published_at timestamp, line_no bigint, line string",
    "archive_lines": "line_id bigint, file_day string, line string",
    "visitor_labels": "visitor_id string, is_bot boolean, reviewed_at timestamp",
    "erasure_requests": "request_id bigint, user_id string, requested_at timestamp",
    "person_records": "record_id bigint, load_no int, name string, age int, gender string",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the Parquet tables in ``folder``.

    Three of the tables store text files as one row per line. The ``export_*`` methods
    write those lines back out, unchanged, for jobs that take files as input.
    """

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a table using its schema from ``TABLE_SCHEMAS``."""
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def topic(self) -> ParquetMessageSource:
        """Return a message source for the stored tracking topic."""
        return ParquetMessageSource(f"{self.folder}/tracking_messages.parquet")

    def messages(self) -> DataFrame:
        """Read the raw messages of the tracking topic."""
        return self.topic().read(self.spark)

    def history(self) -> DataFrame:
        """Read the decoded historical envelopes."""
        return self.read("envelope_history")

    def lookup(self) -> DataFrame:
        """Parse each line of the lookup file into ``product`` and ``location`` columns."""
        return parse_lookup(self.read("location_lines").select("line"))

    def export_lookup(self) -> LookupFile:
        """Export the lookup as text to a scratch directory."""
        path = f"{new_folder(self.spark, 'lookup')}/lines"
        self.read("location_lines").select("line").write.text(path)
        return LookupFile(path, line_end="\n")

    def export_editions(self) -> LookupSnapshots:
        """Export the later lookup snapshots as text files to a scratch directory."""
        path = f"{new_folder(self.spark, 'editions')}/lines"
        partition_column = SNAPSHOT_PREFIX.removesuffix("=")
        lines_df = self.read("location_editions").select(
            F.unix_micros("published_at").alias(partition_column), "line"
        )
        lines_df.write.partitionBy(partition_column).text(path)
        return LookupSnapshots(path, line_end="\n")

    def export_archive(self) -> str:
        """Export the archive to a scratch directory as daily JSON Lines and return its path."""
        path = f"{new_folder(self.spark, 'archive')}/lines"
        lines_df = self.read("archive_lines").select(
            F.col("file_day").alias(DAY_COLUMN), "line"
        )
        lines_df.write.partitionBy(DAY_COLUMN).text(path)
        return path
