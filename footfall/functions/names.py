"""Helpers for generating collision-free column names and quoting identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
