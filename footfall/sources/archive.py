"""Read the daily JSON Lines archive of flattened view events.

The archive is partitioned into ``dt=<yyyyMMdd>`` directories. Legacy writers appended to one
file per day, such as ``person_<yyyyMMdd>.nb``; any such files in the archive are read too.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import create_empty_df
from footfall.storage import files

DAY_COLUMN = "dt"

_DAY_DIR_PATTERN = rf"^{DAY_COLUMN}=(.*)$"
_DAY_FILE_PATTERN = r"^[A-Za-z]\w*_([0-9]{8})\.\w+$"


def read_archive(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read each archived ``line`` with its ``file_day``, optionally filtered to ``days``."""
    partition_dirs, legacy_files = (
        [
            day_path
            for day_path, day in _list_day_paths(spark, path, pattern).items()
            if days is None or day in days
        ]
        for pattern in (_DAY_DIR_PATTERN, _DAY_FILE_PATTERN)
    )
    lines_df = create_empty_df(spark, "file_day string, line string")
    if partition_dirs:
        reader = spark.read.schema(f"value string, {DAY_COLUMN} string").option(
            "basePath", path
        )
        # Spark reads an empty-string partition value as null.
        day = F.coalesce(DAY_COLUMN, F.lit(""))
        lines_df = lines_df.union(
            reader.text(partition_dirs, lineSep="\n").select(day, "value")
        )
    if legacy_files:
        day = F.regexp_extract("_metadata.file_name", _DAY_FILE_PATTERN, 1)
        lines_df = lines_df.union(
            spark.read.text(legacy_files, lineSep="\n").select(day, "value")
        )
    return lines_df


def list_archived_days(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted days that have a partition directory or legacy file in the archive."""
    patterns = (_DAY_DIR_PATTERN, _DAY_FILE_PATTERN)
    return sorted(
        {
            day
            for pattern in patterns
            for day in _list_day_paths(spark, path, pattern).values()
        }
    )


def _list_day_paths(spark: SparkSession, path: str, pattern: str) -> dict[str, str]:
    """Map the path of each entry whose name matches ``pattern`` to its day."""
    matches = (re.match(pattern, name) for name in files.list_names(spark, path))
    return {f"{path}/{match[0]}": match[1] for match in matches if match}
