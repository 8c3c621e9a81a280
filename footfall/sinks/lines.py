"""Append records to a delimited text dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_lines(records: DataFrame, path: str, delimiter: str = ",") -> None:
    """Append one UTF-8 line per record, creating the dataset if it does not exist.

    Values are neither quoted nor escaped. Nulls are written as empty fields, and line
    breaks within a value are replaced with spaces so that each record stays on one line.
    """
    fields = [
        F.coalesce(records[name].cast("string"), F.lit("")) for name in records.columns
    ]
    line = F.translate(F.concat_ws(delimiter, *fields), "\r\n", "  ")
    records.select(line).write.mode("append").text(path)


def append_loads(records: DataFrame, path: str, load_column: str) -> None:
    """Append the records in one write per ``load_column`` value, in ascending order."""
    load_ids = sorted(
        row[0] for row in records.select(load_column).distinct().collect()
    )
    for load_id in load_ids:
        append_lines(
            records.filter(F.col(load_column) == load_id).drop(load_column), path
        )
    if not load_ids:
        append_lines(records.drop(load_column), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset into a single ``line`` column."""
    return spark.read.text(path).toDF("line")
